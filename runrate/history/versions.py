"""Version history from the change feed: one state per subscription and load timestamp.

Rows with the same subscription and timestamp are deduplicated by keeping the greatest, comparing columns
in feed order. Results are therefore unaffected by duplicates or arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead

from runrate.functions.periods import month_number
from runrate.operators.frames import greatest_per_key, filter_not_null
from runrate.operators.skew import pre_deduplicate_hot_keys
from runrate.operators.timeline import Timeline
from runrate.vault.records import stage_feed


def get_timestamped_states(feed: DataFrame) -> DataFrame:
    """Return the staged rows that have a load timestamp, without the ``record_source`` column."""
    return filter_not_null(stage_feed(feed), "load_dts").drop("record_source")


def build_timeline(feed: DataFrame) -> Timeline:
    """Build a timeline of all subscription versions."""
    return Timeline.of(get_timestamped_states(feed), "subscription_id", "load_dts")


def get_current_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each subscription."""
    return greatest_per_key(
        get_timestamped_states(feed), ["subscription_id"], ["load_dts"]
    )


def get_month_end_versions(feed: DataFrame, last_month: int) -> DataFrame:
    """Return the latest version per subscription and ``month`` through ``last_month``, without filling gaps."""
    states = (
        get_timestamped_states(feed)
        .withColumn("month", month_number("load_dts"))
        .where(col("month") <= last_month)
    )
    histories = pre_deduplicate_hot_keys(
        states, "subscription_id", "month", ["load_dts"]
    ).repartition("subscription_id")
    return greatest_per_key(histories, ["subscription_id", "month"], ["load_dts"])


def next_version_value(column: str) -> Column:
    """Return the value in the subscription's next ``get_month_end_versions`` row (at most one per month)."""
    return lead(column).over(Window.partitionBy("subscription_id").orderBy("month"))


def build_scd2_history(versions: Timeline) -> DataFrame:
    """Build an SCD Type 2 history, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
    attribute_cols = [
        name
        for name in versions.whole.columns
        if name not in (versions.key, versions.time)
    ]
    history = versions.with_ranges("version_no", "valid_to").frame()
    return history.select(
        "subscription_id",
        col("version_no").cast("int"),
        col("load_dts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *attribute_cols,
    )
