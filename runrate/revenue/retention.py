"""Monthly MRR movements, retention and churn, computed from the subscription book.

A subscription is active at each month end from its start month (inclusive) to its cancellation month (exclusive).
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, least, lit, when

from runrate.functions.billing import is_annual
from runrate.functions.money import cast_to_totals, safe_ratio
from runrate.functions.periods import (
    last_closed_month,
    month_key,
    month_number,
    month_start,
)
from runrate.operators.balances import (
    PERIOD,
    Span,
    compute_balances,
    compute_net_changes,
    cumulative_window,
    compute_running_totals,
    sum_per_period,
)
from runrate.operators.frames import filter_not_null


def movements(book: DataFrame, report_date: date) -> DataFrame:
    """Build the monthly MRR bridge: opening MRR, customer-level movements and closing MRR."""
    last_month = last_closed_month(report_date)
    customer_window = cumulative_window("customer_id")
    mrr_change = col("change")
    closing_mrr = col("after")
    customer_changes_df = (
        compute_net_changes(
            _filter_paying_subscriptions(book),
            ["customer_id"],
            _build_active_span({"change": col("mrr_amount")}),
            last=last_month,
        )
        .withColumn("after", F.sum(mrr_change).over(customer_window))
        .withColumn("rises_so_far", count_if(mrr_change > 0).over(customer_window))
    )
    is_activation = (mrr_change > 0) & (closing_mrr == mrr_change)
    is_first_increase = col("rises_so_far") == 1
    movement_exprs = {
        "new_usd": when(is_activation & is_first_increase, mrr_change),
        "reactivation_usd": when(is_activation & ~is_first_increase, mrr_change),
        "expansion_usd": when((mrr_change > 0) & ~is_activation, mrr_change),
        "contraction_usd": when((mrr_change < 0) & (closing_mrr > 0), -mrr_change),
        "churn_usd": when(closing_mrr == 0, -mrr_change),
    }
    monthly_df = sum_per_period(
        customer_changes_df.select(
            PERIOD,
            mrr_change,
            *(expr.alias(name) for name, expr in movement_exprs.items()),
        ),
        [],
    )
    month = col(PERIOD)
    spans = (
        Span.from_then_on(month + 1, {"opening_usd": mrr_change}),
        Span(month, month + 1, {name: col(name) for name in movement_exprs}),
        Span.from_then_on(month, {"closing_usd": mrr_change}),
    )
    bridge_df = compute_balances(monthly_df, [], *spans, last=last_month)
    return bridge_df.select(
        _month_key(PERIOD),
        *cast_to_totals("opening_usd", *movement_exprs, "closing_usd"),
    )


def revenue_retention(book: DataFrame, report_date: date) -> DataFrame:
    """Compute net and gross MRR retention by month and segment for customers paying twelve months earlier."""
    last_month = last_closed_month(report_date)
    customer_keys = ["customer_id", "customer_segment"]
    mrr = col("mrr_amount")
    current_mrr = col("now")
    base_mrr = col("base")
    spans = (
        _build_active_span({"now": mrr}),
        _build_active_span({"base": mrr}, months_later=12),
    )
    customer_mrr_df = compute_running_totals(
        compute_net_changes(
            _filter_paying_subscriptions(book), customer_keys, *spans, last=last_month
        ),
        customer_keys,
    )
    base_customers_df = customer_mrr_df.withColumn(
        "until", lead(PERIOD).over(cumulative_window(*customer_keys))
    ).where(base_mrr > 0)
    measures = {
        "base_customers": lit(1),
        "retained_customers": (current_mrr > 0).cast("int"),
        "base_mrr_usd": base_mrr,
        "current_mrr_usd": current_mrr,
        "kept_mrr_usd": least(base_mrr, current_mrr),
    }
    monthly_df = compute_balances(
        base_customers_df,
        ["customer_segment"],
        Span(col(PERIOD), col("until"), measures),
        last=last_month,
    )
    return monthly_df.where(col("base_customers") > 0).select(
        _month_key(PERIOD),
        "customer_segment",
        "base_customers",
        "retained_customers",
        *cast_to_totals("base_mrr_usd", "current_mrr_usd"),
        safe_ratio("current_mrr_usd", "base_mrr_usd").alias("net_retention"),
        safe_ratio("kept_mrr_usd", "base_mrr_usd").alias("gross_retention"),
    )


def churn_rates(book: DataFrame, report_date: date) -> DataFrame:
    """Compute churn as a share of opening subscriptions and opening MRR, by month, tier and billing cycle."""
    group_cols = ["plan_tier", "billing_cycle"]
    mrr = col("mrr_amount")
    opening_span = _build_active_span(
        {"opening_subscriptions": lit(1), "opening_mrr_usd": mrr}, months_later=1
    )
    churn_month = when(
        opening_span.until > opening_span.since, month_number("cancelled_date")
    )
    churn_span = Span(
        churn_month,
        churn_month + 1,
        {"churned_subscriptions": lit(1), "churned_mrr_usd": mrr},
    )
    monthly_df = compute_balances(
        book, group_cols, opening_span, churn_span, last=last_closed_month(report_date)
    )
    return monthly_df.where(col("opening_subscriptions") > 0).select(
        _month_key(PERIOD),
        *group_cols,
        "opening_subscriptions",
        "churned_subscriptions",
        *cast_to_totals("opening_mrr_usd", "churned_mrr_usd"),
        safe_ratio("churned_subscriptions", "opening_subscriptions").alias(
            "churn_rate"
        ),
        safe_ratio("churned_mrr_usd", "opening_mrr_usd").alias("mrr_churn_rate"),
    )


def cohorts(book: DataFrame, report_date: date) -> DataFrame:
    """Compute month-end retention for each start-month cohort, split by annual and non-annual billing."""
    subscriptions_df = book.withColumns(
        {"cohort": month_number("start_date"), "is_annual": is_annual()}
    )
    spans = (
        Span.from_then_on(col("cohort"), {"cohort_size": lit(1)}),
        _build_active_span({"retained": lit(1), "retained_mrr_usd": col("mrr_amount")}),
    )
    return compute_balances(
        subscriptions_df,
        ["cohort", "is_annual"],
        *spans,
        last=last_closed_month(report_date),
    ).select(
        _month_key("cohort", "cohort_month"),
        "is_annual",
        (col(PERIOD) - col("cohort")).alias("age_months"),
        "cohort_size",
        "retained",
        *cast_to_totals("retained_mrr_usd"),
        safe_ratio("retained", "cohort_size").alias("retention"),
    )


def _filter_paying_subscriptions(book: DataFrame) -> DataFrame:
    return filter_not_null(book, "customer_id").where(col("mrr_amount") > 0)


def _build_active_span(measures: Mapping[str, Column], months_later: int = 0) -> Span:
    return Span(
        month_number("start_date") + months_later,
        month_number("cancelled_date") + months_later,
        measures,
    )


def _month_key(month_number_col: str, alias: str = "month_key") -> Column:
    return month_key(month_start(month_number_col)).alias(alias)
