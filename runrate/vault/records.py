"""Transformations from a change feed batch to the rows of each Data Vault table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when, year

from runrate.functions.billing import contracted_arr
from runrate.functions.hashing import hash_diff, hash_key, pack_hash, unpack_hash
from runrate.functions.money import round_to_cents, total
from runrate.operators.frames import greatest_per_key, select_columns, filter_not_null
from runrate.operators.skew import pre_deduplicate_hot_keys
from runrate.operators.timeline import Timeline

SATELLITE_KEY = ("subscription_hk", "load_dts")
SATELLITE_PAYLOAD = (
    "status",
    "start_date",
    "cancelled_date",
    "mrr_amount",
    "billing_cycle",
    "annual_price_usd",
)
# The attributes included in hash_diff, in the order they are hashed.
HASHED_ATTRIBUTES = ("status", "mrr_amount", "billing_cycle", "annual_price_usd")
# When only one satellite row per key can be used, the greatest by these columns is chosen.
SATELLITE_TIE_BREAKERS = ("hash_diff", "start_date", "cancelled_date")

LINK_KEYS = {
    "subscription_hk": "subscription_id",
    "customer_hk": "user_id",
    "plan_hk": "plan_code",
}

EVENT_KEY = ("subscription_id", "event_date", "event_type")
EVENT_ORDER = (
    "load_dts",
    "mrr_amount",
    "arr_amount",
    "plan_code",
    "country_code",
    "status",
)
# Stored alongside the fact table's public columns so late-arriving rows can be ranked against existing ones.
EVENT_PROVENANCE = ("load_dts", "status")

MART_GRAIN = ("year_key", "plan_key", "country_code")
MART_MEASURES = ("arr", "active_annual_subscriptions")

LayoutTransform = Callable[[DataFrame], DataFrame]


def stage_feed(feed: DataFrame) -> DataFrame:
    """Drop rows with a null business key and round amounts to exact cents. String columns are unchanged."""
    amounts = {
        name: round_to_cents(name) for name in ("annual_price_usd", "mrr_amount")
    }
    return filter_not_null(feed, "subscription_id").withColumns(amounts)


def build_hub_rows(staged: DataFrame) -> DataFrame:
    """Return one row per subscription, with the load timestamp and record source of its earliest record."""
    load_metadata = struct(
        col("load_dts").isNull().alias("unstamped"), "load_dts", "record_source"
    )
    first_seen = staged.groupBy(col("subscription_id").alias("subscription_bk")).agg(
        F.min(load_metadata).alias("first")
    )
    key = hash_key("subscription_bk").alias("subscription_hk")
    return first_seen.select(
        key, "subscription_bk", "first.load_dts", "first.record_source"
    )


def build_link_rows(staged: DataFrame) -> DataFrame:
    """Return one row per (subscription, customer, plan) combination, with its earliest load timestamp."""
    business_keys = LINK_KEYS.values()
    combinations = (
        filter_not_null(staged, *business_keys)
        .groupBy(*business_keys)
        .agg(F.min("load_dts").alias("load_dts"))
    )
    return combinations.select(
        *(hash_key(source).alias(name) for name, source in LINK_KEYS.items()),
        "load_dts",
    )


def state_hash(payload: Sequence[str] = SATELLITE_PAYLOAD) -> Column:
    """Return the expression that computes the satellite's ``hash_diff`` for a staged row."""
    return hash_diff(*(name for name in HASHED_ATTRIBUTES if name in payload))


def select_satellite_states(staged: DataFrame) -> DataFrame:
    """Select the satellite's source columns, which are smaller to shuffle than the two hashes derived from them."""
    return staged.select("subscription_id", "load_dts", *_get_payload_columns(staged))


def satellite_columns(states: DataFrame) -> dict[str, Column]:
    """Return the satellite's column expressions, including the payload columns present in ``states``."""
    payload = _get_payload_columns(states)
    key_columns = {
        "subscription_hk": hash_key("subscription_id"),
        "load_dts": col("load_dts"),
    }
    return (
        key_columns
        | {"hash_diff": state_hash(payload)}
        | {name: col(name) for name in payload}
    )


def build_satellite_rows(staged: DataFrame) -> DataFrame:
    """Return one satellite row per staged row, including the payload columns present in the batch."""
    return select_columns(staged, satellite_columns(staged))


def detect_state_changes(satellite: DataFrame, arrange: LayoutTransform) -> DataFrame:
    """Return each subscription's first satellite row and every row whose hash differs from the previous row's.

    The full hash strings are computed only after ``arrange`` has applied the write layout.
    """
    states = satellite.withColumn("subscription_hk", pack_hash("subscription_hk")).drop(
        "hash_diff"
    )
    columns = satellite_columns(states) | {
        "subscription_hk": unpack_hash("subscription_hk")
    }
    return select_columns(
        arrange(_filter_changed_states(states, "subscription_hk")), columns
    )


def detect_staged_state_changes(
    staged: DataFrame, arrange: LayoutTransform
) -> DataFrame:
    """Detect changes within a staged batch as ``detect_state_changes`` does, using the shorter business key."""
    return build_satellite_rows(
        arrange(
            _filter_changed_states(select_satellite_states(staged), "subscription_id")
        )
    )


def build_status_events(staged: DataFrame) -> DataFrame:
    """Return one event per staged row with a start date, which is the event date even for cancellations."""
    status = col("status")
    event_type = (
        when(status == "active", "activated")
        .when(status == "trialing", "trial_start")
        .otherwise(status)
    )
    return filter_not_null(staged, "start_date").select(
        "subscription_id",
        "plan_code",
        "country_code",
        col("start_date").alias("event_date"),
        event_type.alias("event_type"),
        "mrr_amount",
        col("mrr_amount").alias("mrr_delta"),
        contracted_arr().alias("arr_amount"),
        (status == "cancelled").alias("is_churn"),
        (status == "active").alias("is_new_business"),
        *EVENT_PROVENANCE,
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per merge key. Events with a null type have no key and are all retained."""
    latest = greatest_per_key(
        filter_not_null(events, "event_type"), EVENT_KEY, EVENT_ORDER
    )
    return latest.unionByName(events.where(col("event_type").isNull()))


def arranged_latest_events(
    events: DataFrame, arrange: LayoutTransform, stored: DataFrame | None = None
) -> DataFrame:
    """Deduplicate new and ``stored`` events as ``get_latest_events`` does, reusing the shuffle for the write layout.

    Range partitioning by date and subscription keeps each key in one task and gives each task few months.
    """
    with_dedup_key = filter_not_null(events, "event_type").withColumn(
        "occasion", struct("event_date", "event_type")
    )
    keyed = pre_deduplicate_hot_keys(
        with_dedup_key, "subscription_id", "occasion", EVENT_ORDER
    ).drop("occasion")
    if stored is not None:
        keyed = keyed.unionByName(filter_not_null(stored, "event_type"))
        events = events.unionByName(stored)
    latest = greatest_per_key(
        keyed.repartitionByRange("event_date", "subscription_id"),
        EVENT_KEY,
        EVENT_ORDER,
    )
    return latest.unionByName(arrange(events.where(col("event_type").isNull())))


def compute_annual_revenue(
    fact: DataFrame, group_by: Sequence[str] = MART_GRAIN
) -> DataFrame:
    """Aggregate the mart's ARR and subscription counts from annual events whose ``is_churn`` is false (not null)."""
    annual_events = filter_not_null(fact, "arr_amount").where(~col("is_churn"))
    keyed = annual_events.withColumns(
        {"year_key": year("event_date"), "plan_key": col("plan_code")}
    )
    return keyed.groupBy(*group_by).agg(
        total("arr_amount").alias("arr"),
        count_distinct("subscription_id").alias("active_annual_subscriptions"),
    )


def _get_payload_columns(df: DataFrame) -> list[str]:
    return [name for name in SATELLITE_PAYLOAD if name in df.columns]


def _filter_changed_states(states: DataFrame, key: str) -> DataFrame:
    hash_column = state_hash(states.columns).alias("hash_diff")
    history = Timeline.of(
        states, key, "load_dts", order=SATELLITE_TIE_BREAKERS, derived=[hash_column]
    )
    with_previous_hash = history.with_earlier("earlier_hash", col("hash_diff")).frame()
    return with_previous_hash.where(
        ~col("hash_diff").eqNullSafe(col("earlier_hash"))
    ).select(*states.columns)
