"""Change feed audits: merge conflicts within a delivery, changes the vault does not detect, and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    last_day,
    lit,
    struct,
    to_date,
    when,
)

from runrate.functions.money import zero_if_null
from runrate.functions.periods import month_key
from runrate.operators.counted import COPIES, count_by
from runrate.operators.frames import filter_not_null
from runrate.operators.ranking import with_cumulative_counts, quantile
from runrate.operators.timeline import Timeline
from runrate.vault.records import EVENT_KEY, state_hash

# All columns that describe a subscription's state, whether or not they are included in the hash diff.
STATE_ATTRIBUTES = (
    "annual_price_usd",
    "billing_cycle",
    "cancelled_date",
    "country_code",
    "mrr_amount",
    "plan_code",
    "start_date",
    "status",
    "user_id",
)


def find_merge_conflicts(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the duplicate merge keys in a delivery's events, flagging those that already exist in ``stored``."""
    variants = (
        filter_not_null(events, *EVENT_KEY)
        .groupBy(*EVENT_KEY, "plan_code", "country_code", "mrr_amount", "arr_amount")
        .agg(count("*").alias("rows"), F.max("load_dts").alias("load_dts"))
    )
    key_counts = variants.groupBy(*EVENT_KEY).agg(
        F.sum("rows").alias("source_rows"),
        count("*").alias("variants"),
        F.max("load_dts").alias("last_load_dts"),
    )
    stored_keys = (
        stored.select(*EVENT_KEY).distinct().withColumn("is_stored", lit(True))
    )
    return (
        key_counts.where(col("source_rows") > 1)
        .join(stored_keys, list(EVENT_KEY), "left")
        .fillna({"is_stored": False})
    )


def find_undetected_changes(versions: Timeline) -> DataFrame:
    """Return the versions that differ from the previous version but have the same hash diff."""
    previous = col("before")
    state = struct("load_dts", state_hash().alias("hash_diff"), *STATE_ATTRIBUTES)
    changed_cols = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in STATE_ATTRIBUTES
    ]
    return (
        versions.with_earlier("before", state)
        .frame()
        .withColumn("changed_columns", concat_ws(",", *changed_cols))
        .where((col("changed_columns") != "") & (state_hash() == previous["hash_diff"]))
        .select(
            "subscription_id",
            "load_dts",
            previous["load_dts"].alias("previous_load_dts"),
            "before.hash_diff",
            "changed_columns",
        )
    )


def compute_cancellation_lag(feed: DataFrame) -> DataFrame:
    """Summarize cancellation arrival lag in days, by cancellation month and the first source to report each one."""
    cancelled = filter_not_null(
        feed, "subscription_id", "cancelled_date", "load_dts"
    ).where(col("status") == "cancelled")
    first_arrivals = cancelled.groupBy("subscription_id", "cancelled_date").agg(
        F.min(struct("load_dts", "record_source")).alias("first")
    )
    arrival_date = to_date("first.load_dts")
    group_cols = ["cancel_month", "record_source"]
    lag_counts = count_by(
        first_arrivals,
        month_key("cancelled_date").alias("cancel_month"),
        col("first.record_source").alias("record_source"),
        datediff(arrival_date, "cancelled_date").alias("lag"),
        (arrival_date > last_day("cancelled_date")).alias("missed_close"),
    )
    return (
        with_cumulative_counts(lag_counts, group_cols, "lag")
        .groupBy(*group_cols)
        .agg(
            F.sum(COPIES).alias("cancellations"),
            zero_if_null(F.sum(when(col("missed_close"), col(COPIES)))).alias(
                "after_close"
            ),
            quantile("lag", 50).alias("median_lag_days"),
            quantile("lag", 95).alias("p95_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
