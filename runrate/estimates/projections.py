"""Subscription survival analysis and MRR forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    product,
    sequence,
    when,
)

from runrate.functions.billing import is_annual
from runrate.functions.money import safe_ratio, total
from runrate.functions.periods import (
    last_closed_month,
    month_key,
    month_number,
    month_start,
)
from runrate.operators.balances import PERIOD, Span, compute_balances
from runrate.operators.frames import filter_not_null


def survival(subscriptions_df: DataFrame, report_date: date) -> DataFrame:
    """Compute the Kaplan-Meier curve per segment and billing type. Live subscriptions are right-censored.

    Subscriptions are pre-aggregated by tenure, so each window partition holds one row per day.
    """
    group_cols = ["customer_segment", "is_annual"]
    start = col("start_date")
    cancelled = col("cancelled_date")
    observed_df = subscriptions_df.where(
        (start <= report_date) & (cancelled.isNull() | (cancelled >= start))
    )
    tenure = datediff(least(cancelled, lit(report_date)), start).alias("tenure_days")
    tenure_counts_df = observed_df.groupBy(
        "customer_segment", is_annual().alias("is_annual"), tenure
    ).agg(
        count("*").alias("last_seen"), count_if(cancelled <= report_date).alias("ended")
    )
    window = Window.partitionBy(*group_cols)
    at_risk = (
        F.sum("last_seen").over(window.orderBy(desc("tenure_days"))).alias("at_risk")
    )
    events_df = tenure_counts_df.select(
        *group_cols, "tenure_days", at_risk, "ended"
    ).where(col("ended") > 0)
    conditional_survival = safe_ratio(col("at_risk") - col("ended"), "at_risk")
    return events_df.withColumn(
        "survival", product(conditional_survival).over(window.orderBy("tenure_days"))
    )


def linear_forecast(
    df: DataFrame, report_date: date, fitted_months: int = 24, horizon: int = 12
) -> DataFrame:
    """Forecast month-end MRR per tier and country from a least-squares fit to recent months, floored at 0.

    Time is measured in half-months from the midpoint of the fitted range. This makes the slope a ratio
    of exact sums, so a constant series has a slope of exactly 0.
    """
    group_cols = ["plan_tier", "country_code"]
    last = last_closed_month(report_date)
    first = last - fitted_months + 1
    start = greatest(month_number("start_date"), lit(first))
    live_span = Span(
        start,
        month_number("cancelled_date"),
        {"subscriptions": lit(1), "mrr": col("mrr_amount")},
    )
    balances_df = compute_balances(
        filter_not_null(df, "start_date"), group_cols, live_span, last=last
    ).where(col("subscriptions") > 0)

    centred_period = 2 * col(PERIOD) - (first + last)
    sum_of_squares = sum(
        (2 * month - first - last) ** 2 for month in range(first, last + 1)
    )
    fit_stats_df = balances_df.groupBy(*group_cols).agg(
        total(when(col(PERIOD) == last, col("mrr"))).alias("last_mrr_usd"),
        total("mrr").alias("level"),
        total(col("mrr") * centred_period).alias("moment"),
    )
    numerator = (
        col("level") * sum_of_squares + col("moment") * centred_period * fitted_months
    )
    return fit_stats_df.withColumn(
        PERIOD, explode(sequence(lit(last + 1), lit(last + horizon)))
    ).select(
        *group_cols,
        month_key(month_start(PERIOD)).alias("month_key"),
        "last_mrr_usd",
        safe_ratio(col("moment") * 2, lit(sum_of_squares)).alias("monthly_trend_usd"),
        safe_ratio(
            greatest(numerator, lit(0)), lit(sum_of_squares * fitted_months)
        ).alias("forecast_mrr_usd"),
    )
