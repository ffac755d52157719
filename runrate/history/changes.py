"""Plan, billing cycle and status changes between consecutive subscription versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from runrate.functions.billing import is_annual
from runrate.functions.money import MONEY, zero_if_null, safe_ratio, total
from runrate.functions.periods import month_key, seconds_between
from runrate.model import BILLING_CYCLES, TIERS
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.operators.timeline import Timeline

SECONDS_PER_DAY = 86_400


def classify_plan_changes(versions: Timeline, plans: DataFrame) -> DataFrame:
    """Classify each plan change as an upgrade, a downgrade or a switch (same or unknown tier)."""
    tier_rank = nullif(array_position(lit(list(TIERS)), col("plan_tier")), lit(0))
    plan_ranks = plans.groupBy("plan_id").agg(F.max(tier_rank))
    versions_with_plan = versions.where(col("plan_code").isNotNull())
    plan_changes = (
        versions_with_plan.with_earlier("before", struct("plan_code", "mrr_amount"))
        .frame()
        .where(col("plan_code") != col("before.plan_code"))
        .withColumns(
            {"from_plan": col("before.plan_code"), "to_plan": col("plan_code")}
        )
    )
    for prefix in ("from", "to"):
        plan_changes = skew_aware_join(
            plan_changes,
            plan_ranks.toDF(f"{prefix}_plan", f"{prefix}_level"),
            [f"{prefix}_plan"],
        )
    tier_delta = col("to_level") - col("from_level")
    return plan_changes.select(
        "subscription_id",
        col("load_dts").alias("changed_at"),
        when(tier_delta > 0, "plan_upgrade")
        .when(tier_delta < 0, "plan_downgrade")
        .otherwise("plan_switch")
        .alias("event_type"),
        "from_plan",
        "to_plan",
        (col("mrr_amount") - col("before.mrr_amount")).cast(MONEY).alias("mrr_delta"),
    )


def summarize_cycle_switches(versions: Timeline) -> DataFrame:
    """Aggregate billing cycle switches of active subscriptions by month and new cycle, with MRR and ARR impact."""
    active_versions = versions.where(
        (col("status") == "active") & col("billing_cycle").isin(*BILLING_CYCLES)
    )
    arr_change = when(is_annual(), col("annual_price_usd")).otherwise(
        -col("before.annual_price_usd")
    )
    return (
        active_versions.with_earlier(
            "before", struct("billing_cycle", "mrr_amount", "annual_price_usd")
        )
        .frame()
        .where(col("billing_cycle") != col("before.billing_cycle"))
        .groupBy(
            month_key("load_dts").alias("month_key"),
            col("billing_cycle").alias("to_cycle"),
        )
        .agg(
            count("*").alias("switches"),
            count_distinct("subscription_id").alias("subscriptions"),
            total(zero_if_null("mrr_amount") - zero_if_null("before.mrr_amount")).alias(
                "mrr_change_usd"
            ),
            total(arr_change).alias("arr_change_usd"),
        )
    )


def summarize_status_transitions(versions: Timeline) -> DataFrame:
    """Compute the transition count and the time spent in the previous status for each pair of statuses."""
    status = col("status")
    status_changes = (
        versions.where(status.isNotNull())
        .with_earlier("from_status", status)
        .where(~status.eqNullSafe(col("from_status")))
        .with_earlier("stayed_since", col("load_dts"))
    )
    duration_seconds = seconds_between(col("stayed_since"), col("load_dts"))
    transition_stats = (
        filter_not_null(status_changes.frame(), "from_status")
        .groupBy("from_status", status.alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("subscription_id").alias("subscriptions"),
            F.sum(duration_seconds).alias("all_seconds"),
            F.max(duration_seconds).alias("most_seconds"),
        )
    )
    total_exits = F.sum("transitions").over(Window.partitionBy("from_status"))
    return transition_stats.withColumns(
        {
            "exit_share": safe_ratio("transitions", total_exits),
            "avg_days": safe_ratio("all_seconds", col("transitions") * SECONDS_PER_DAY),
            "max_days": safe_ratio("most_seconds", lit(SECONDS_PER_DAY)),
        }
    ).drop("all_seconds", "most_seconds")


def summarize_trial_outcomes(versions: Timeline) -> DataFrame:
    """Count converted, lapsed and undecided trials by the month and plan of each subscription's first trial."""
    is_trialing, is_active, is_cancelled = (
        col("status") == status for status in ("trialing", "active", "cancelled")
    )
    flagged_versions = versions.where(
        is_trialing | is_active | is_cancelled
    ).with_earlier("after_trial", when(is_trialing, True))
    is_after_trial = col("after_trial")
    subscriptions = (
        flagged_versions.frame()
        .groupBy("subscription_id")
        .agg(
            F.min(when(is_trialing, struct("load_dts", "plan_code"))).alias("trial"),
            F.min(
                when(is_active & is_after_trial, struct("load_dts", "mrr_amount"))
            ).alias("conversion"),
            (count_if(is_cancelled & is_after_trial) > 0).alias("ended"),
        )
    )
    is_unconverted = col("conversion").isNull()
    return (
        filter_not_null(subscriptions, "trial")
        .groupBy(
            month_key("trial.load_dts").alias("trial_month"),
            col("trial.plan_code").alias("plan_code"),
        )
        .agg(
            count("*").alias("trials"),
            count("conversion").alias("converted"),
            count_if(is_unconverted & col("ended")).alias("lapsed"),
            count_if(is_unconverted & ~col("ended")).alias("undecided"),
            safe_ratio(count("conversion"), count("*")).alias("conversion_rate"),
            total("conversion.mrr_amount").alias("converted_mrr_usd"),
        )
    )
