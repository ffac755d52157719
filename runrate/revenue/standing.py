"""Point-in-time recurring revenue, computed from the subscription book.

A subscription is active from its start date (inclusive) to its cancellation date (exclusive).
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    unix_date,
    when,
    year,
)

from runrate.functions.billing import (
    anniversary,
    full_years,
    is_annual,
    is_live,
    annualize,
)
from runrate.functions.money import cast_to_totals, divide_to_cents, total
from runrate.functions.periods import day_number, last_closed_year, month_key, year_end
from runrate.operators import balances
from runrate.operators.balances import PERIOD, Span
from runrate.operators.frames import filter_not_null


def year_end_arr(book: DataFrame, report_date: date) -> DataFrame:
    """Compute the ARR of annual subscriptions active on each 31 December, by plan and country."""
    group_cols = ["plan_id", "country_code"]
    measures = {"live_subscriptions": lit(1), "arr_usd": col("annual_price_usd")}
    active_span = Span(year("start_date"), year("cancelled_date"), measures)
    yearly_df = balances.compute_balances(
        filter_not_null(book, "annual_price_usd"),
        group_cols,
        active_span,
        last=last_closed_year(report_date),
    )
    return (
        yearly_df.where(col("live_subscriptions") > 0)
        .select(
            year_end(PERIOD).alias("snapshot_date"),
            *group_cols,
            "live_subscriptions",
            *cast_to_totals("arr_usd"),
        )
        .withColumn("avg_arr_usd", divide_to_cents("arr_usd", "live_subscriptions"))
    )


def compute_daily_balance(book: DataFrame, report_date: date) -> DataFrame:
    """Compute daily active subscriptions, customers, MRR and ARR from the earliest start through the report date.

    The customer count changes only when a customer's active subscription count rises from or falls to zero.
    """
    last_day = day_number(report_date)
    measures = {
        "live_subscriptions": lit(1),
        "mrr_usd": col("mrr_amount"),
        "arr_usd": col("annual_price_usd"),
    }
    active_span = Span(unix_date("start_date"), unix_date("cancelled_date"), measures)
    active_count = F.sum("live_subscriptions").over(
        balances.cumulative_window("customer_id")
    )
    customer_count_change = (active_count > 0).cast("int") - (
        active_count - col("live_subscriptions") > 0
    ).cast("int")
    changes_df = (
        balances.compute_net_changes(book, ["customer_id"], active_span, last=last_day)
        .withColumn(
            "live_customers",
            when(col("customer_id").isNotNull(), customer_count_change),
        )
        .drop("customer_id")
    )
    daily_df = balances.forward_fill(
        balances.compute_running_totals(balances.sum_per_period(changes_df, []), []),
        [],
        last_day,
    )
    return daily_df.select(
        date_from_unix_date(PERIOD).alias("balance_date"),
        "live_subscriptions",
        "live_customers",
        *cast_to_totals("mrr_usd", "arr_usd"),
    )


def run_rate(book: DataFrame, report_date: date) -> DataFrame:
    """Compute annualized active MRR, contracted ARR and the difference due to MRR rounding for each plan."""
    annualized_mrr = annualize(col("mrr_amount"))
    return (
        filter_not_null(book, "mrr_amount")
        .where(is_live(report_date))
        .groupBy("plan_id")
        .agg(
            count("*").alias("subscriptions"),
            count_if(is_annual()).alias("annual_subscriptions"),
            total(annualized_mrr).alias("normalized_arr_usd"),
            total("annual_price_usd").alias("contracted_arr_usd"),
            total(annualized_mrr - col("annual_price_usd")).alias("rounding_gap_usd"),
        )
    )


def renewals(book: DataFrame, report_date: date) -> DataFrame:
    """Aggregate active annual subscriptions, their ARR and unearned revenue by next renewal month and segment."""
    completed_terms = full_years(lit(report_date))
    terms_df = (
        filter_not_null(book, "annual_price_usd")
        .where(is_live(report_date))
        .withColumns(
            {
                "term_start": anniversary(completed_terms),
                "renewal": anniversary(completed_terms + 1),
            }
        )
    )
    remaining_days = datediff("renewal", lit(report_date)) - 1
    unearned_revenue = divide_to_cents(
        col("annual_price_usd") * remaining_days, datediff("renewal", "term_start")
    )
    return terms_df.groupBy(
        month_key("renewal").alias("renewal_month"), "customer_segment"
    ).agg(
        count("*").alias("subscriptions"),
        count_distinct("customer_id").alias("customers"),
        total("annual_price_usd").alias("renewing_arr_usd"),
        total(unearned_revenue).alias("unearned_usd"),
    )
