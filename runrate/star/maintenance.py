"""Incremental upserts and backfills of the star schema tables as new extracts arrive."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from runrate.model import DIM_CUSTOMERS, DIM_PLANS, FCT_EVENTS
from runrate.operators.counted import COPIES, count_by
from runrate.operators.frames import union_all, filter_not_null
from runrate.operators.joins import skew_aware_join, split_by_bloom_filter
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Table, Warehouse
from runrate.star.book import get_latest_states
from runrate.star.dimensions import with_countries
from runrate.star.staging import stage_customers, stage_plans

log = logging.getLogger(__name__)


def get_current_subscriptions_table(warehouse: Warehouse) -> Table:
    """Return the SCD Type 1 subscription dimension: one row per id, overwritten by each newer state.

    It is unpartitioned because the ids in a single extract would touch every partition.
    """
    return warehouse.table("dimensions", "dim_subscriptions_current")


def find_newer_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming states to upsert, with the superseded stored row, if any, in ``replaces``."""
    upserts = _join_stored_states(incoming, stored).where(_should_apply_update())
    return upserts.select("delivered.*", col("stored").alias("replaces"))


def merge_subscriptions(warehouse: Warehouse, billing: DataFrame) -> DataFrame:
    """Upsert a raw billing extract into the dimension, and return all dimension rows with their ``change_type``.

    Only inserted and updated rows are materialized in scratch storage. The dimension is written once.
    """
    table = get_current_subscriptions_table(warehouse)
    key = "subscription_id"
    incoming = get_latest_states(billing)
    if not table.exists():
        return table.replace(incoming).read().withColumn("change_type", lit("inserted"))
    candidates, unaffected = split_by_bloom_filter(
        table.read(), billing.select(col("id").alias(key)), [key]
    )
    change_type = when(col("replaces").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        find_newer_states(candidates, incoming).select(
            *incoming.columns, change_type.alias("change_type")
        )
    )
    merged = union_all(
        [
            unaffected,
            candidates.join(changes, key, "left_anti"),
            changes.drop("change_type"),
        ]
    )
    return with_change_types(
        table.replace(merged).read(), changes.select(key, "change_type"), key
    )


def merge_customers(warehouse: Warehouse, raw_customers: DataFrame) -> DataFrame:
    """Upsert a raw customer extract into the dimension, and return the ``change_type`` of each upserted id."""
    quarantine = warehouse.table("quarantine", "customer_updates")
    return _upsert_master(
        warehouse.declared(DIM_CUSTOMERS),
        stage_customers(raw_customers),
        "customer_id",
        quarantine,
    )


def merge_plans(warehouse: Warehouse, raw_plans: DataFrame) -> DataFrame:
    """Upsert a raw plan extract into the dimension, and return the ``change_type`` of each upserted id."""
    quarantine = warehouse.table("quarantine", "plan_updates")
    return _upsert_master(
        warehouse.declared(DIM_PLANS), stage_plans(raw_plans), "plan_id", quarantine
    )


def with_change_types(dimension: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add the merge ``change_type`` to each dimension row: inserted, updated or kept."""
    return skew_aware_join(dimension, changes, [key]).fillna({"change_type": "kept"})


def backfill_countries(warehouse: Warehouse, raw_customers: DataFrame) -> DataFrame:
    """Backfill null countries in the event fact table from a late-arriving raw customer extract.

    Only month partitions with backfilled rows are rewritten. Events that had a null country are
    saved as a report and returned; ``resolved`` is false where the country is still null.
    """
    fact = warehouse.declared(FCT_EVENTS)
    incoming = filter_not_null(
        stage_customers(raw_customers), "customer_id", "country_code"
    )
    countries = incoming.groupBy("customer_id").agg(
        F.max("country_code").alias("country_code")
    )
    events_without_country = fact.read().where(col("country_code").isNull())
    results = with_countries(events_without_country, countries).select(
        "event_id", "customer_id", "event_date", "mrr_delta", "country_code"
    )
    results = results.withColumn("resolved", col("country_code").isNotNull())
    report = warehouse.table("quality", "country_backfill").replace(results).read()
    months = fact.partitions_of(report.where("resolved"))
    if months:
        fact.replace(with_countries(fact.read(months), countries), months)
    log.info("filled in countries in %d months of %s", len(months), FCT_EVENTS.name)
    return report


def _upsert_master(
    table: Table, updates: DataFrame, key: str, quarantine: Table
) -> DataFrame:
    """Upsert staged updates, overwriting all stored rows with a matching key and inserting new keys.

    Updates with duplicate keys are quarantined because there is no way to tell which is the latest.
    Updates with a null key are also quarantined.
    """
    stored = table.read()
    reject_reason = when(col(key).isNull(), "missing_id").when(
        col(COPIES) > 1, "repeated_id"
    )
    validated = skew_aware_join(updates, count_by(updates, key), [key]).withColumn(
        "reason", reject_reason
    )
    quarantine.replace(filter_not_null(validated, "reason").drop(COPIES))

    accepted = validated.where(col("reason").isNull()).select(
        key, struct(*stored.columns).alias("new")
    )
    existing_keys = stored.select(key, lit("updated").alias("change_type")).distinct()
    changes = materialize(
        accepted.join(existing_keys, key, "left").fillna({"change_type": "inserted"})
    )
    updated = skew_aware_join(stored, changes, [key]).select(
        coalesce("new", struct(*stored.columns)).alias("new")
    )
    inserted = changes.where(col("change_type") == "inserted").select("new")
    table.replace(updated.unionByName(inserted).select("new.*"))
    return changes.drop("new")


def _join_stored_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join incoming states to stored states, as the structs ``delivered`` and ``stored`` (null if unmatched)."""
    key = "subscription_id"
    state = struct(*incoming.columns)
    return incoming.select(key, state.alias("delivered")).join(
        stored.select(key, state.alias("stored")), key, "left"
    )


def _should_apply_update() -> Column:
    """Return whether the incoming state is at least as recent as the stored one. A null ``updated_at`` is oldest."""
    stored_updated_at = col("stored.updated_at")
    return stored_updated_at.isNull() | (
        col("delivered.updated_at") >= stored_updated_at
    )
