"""Incremental refresh of a star schema with one row per subscription, rewriting only the affected month partitions.

After each delivery the stored tables match a full rebuild. An interrupted run is recovered by rerunning it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from runrate import model
from runrate.concurrency import run_concurrently
from runrate.errors import RefusedError
from runrate.operators.frames import join_before_after
from runrate.operators.joins import split_by_bloom_filter, semi_join, anti_join
from runrate.operators.merge import upsert
from runrate.sources.partitioning import UNDATED, year_of
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Load, Release, Snapshot, Warehouse
from runrate.star import marts
from runrate.star.book import get_latest_records, build_priced_states
from runrate.star.fact import (
    build_events_from_unique_subscriptions,
    build_lifecycle_events,
)
from runrate.star.maintenance import (
    get_current_subscriptions_table,
    merge_customers,
    merge_plans,
    find_newer_states,
)
from runrate.star.staging import current_time, stage_billing, with_loaded_at
from runrate.star.tables import Star

# Marks a fact table as built from the stored SCD Type 1 dimension. Cleared when any other job rebuilds the table.
_INITIAL_LOAD = Load("incremental_star", "built")
_KEY = ["subscription_id"]


def build_star(
    warehouse: Warehouse, billing: DataFrame, customers: DataFrame, plans: DataFrame
) -> None:
    """Write staged billing, the three dimensions, the fact table and both marts from the initial raw extracts."""
    star = Star(billing, customers, plans)
    with (
        materialized(get_latest_records(billing)) as latest,
        Release(warehouse) as release,
    ):
        *dimensions, _ = run_concurrently(
            warehouse.spark,
            lambda: release.replace(
                get_current_subscriptions_table(warehouse), build_priced_states(latest)
            ).read(),
            lambda: release.replace(
                warehouse.declared(model.DIM_CUSTOMERS), star.dim_customers
            ).read(),
            lambda: release.replace(
                warehouse.declared(model.DIM_PLANS), star.dim_plans
            ).read(),
            lambda: release.replace(
                warehouse.declared(model.STG_BILLING), _stage_records(latest)
            ),
        )
        fact = warehouse.declared(model.FCT_EVENTS)
        events = release.replace(
            fact,
            build_events_from_unique_subscriptions(*dimensions),
            load=_INITIAL_LOAD,
        ).read()
        run_concurrently(
            warehouse.spark,
            lambda: release.replace(
                warehouse.declared(model.MART_ARR), marts.build_arr_mart(events)
            ),
            lambda: release.replace(
                warehouse.declared(model.MART_REVENUE), marts.revenue_summary(events)
            ),
        )


def apply_billing(warehouse: Warehouse, billing: DataFrame) -> DataFrame:
    """Apply an incremental raw billing extract and return the resulting diff (see ``diff_revenue_summary``).

    The subscription dimension drives change detection, so it is written last. Once it is committed,
    reapplying the extract restates nothing.
    """
    before = _read_incremental_summary(warehouse)
    dimension = get_current_subscriptions_table(warehouse)
    with (
        materialized(get_latest_records(billing)) as latest,
        materialized(
            find_newer_states(dimension.read(), build_priced_states(latest))
        ) as updates,
    ):
        changes = updates.where(
            ~col("replaces").eqNullSafe(struct(*updates.drop("replaces").columns))
        )
        new_states = changes.drop("replaces")
        old_states = changes.where(col("replaces").isNotNull()).select("replaces.*")
        rewritten_months, _ = run_concurrently(
            warehouse.spark,
            lambda: _replace_events(warehouse, new_states, old_states),
            lambda: upsert(
                warehouse.declared(model.STG_BILLING),
                semi_join(_stage_records(latest), updates, _KEY),
                _KEY,
            ),
        )
        if rewritten_months:
            upsert(dimension, new_states, _KEY)
    return diff_revenue_summary(before, _read_incremental_summary(warehouse))


def apply_customers(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Merge raw customer updates, propagate the new attributes to their events, and return the summary diff."""
    before = _read_incremental_summary(warehouse)
    return _restate_affected_events(
        warehouse, merge_customers(warehouse, delivery), "customer_id", before
    )


def apply_plans(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Merge raw plan updates, propagate the new tier and category to their events, and return the summary diff."""
    before = _read_incremental_summary(warehouse)
    return _restate_affected_events(
        warehouse, merge_plans(warehouse, delivery), "plan_id", before
    )


def is_incremental(warehouse: Warehouse) -> bool:
    """Return whether the stored fact table was built for incremental refresh."""
    return warehouse.declared(model.FCT_EVENTS).has_applied(_INITIAL_LOAD)


def diff_revenue_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two snapshots of the revenue summary."""
    measures = {
        "active_subscriptions": "subscriptions",
        "total_mrr_usd": "mrr",
        "total_arr_usd": "arr",
    }
    sides = ("before", "after")
    old, new = map(col, sides)
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    measure_cols = [
        col(side)[name].alias(f"{prefix}_{side}")
        for name, prefix in measures.items()
        for side in sides
    ]
    changes = join_before_after(before, after, marts.SUMMARY_GRAIN).where(
        ~old.eqNullSafe(new)
    )
    return changes.select(
        *marts.SUMMARY_GRAIN, change_type.alias("change_type"), *measure_cols
    )


def _stage_records(records: DataFrame) -> DataFrame:
    return with_loaded_at(stage_billing(records), current_time())


def _restate_affected_events(
    warehouse: Warehouse, changed_keys: DataFrame, key: str, before: DataFrame
) -> DataFrame:
    with materialized(
        semi_join(
            get_current_subscriptions_table(warehouse).read(), changed_keys, [key]
        )
    ) as states:
        _replace_events(warehouse, states, states)
    return diff_revenue_summary(before, _read_incremental_summary(warehouse))


def _read_incremental_summary(warehouse: Warehouse) -> DataFrame:
    if not is_incremental(warehouse):
        raise RefusedError(
            f"{warehouse.location} has no incremental star, or another job has rebuilt its fact"
        )
    return warehouse.declared(model.MART_REVENUE).read()


def _replace_events(
    warehouse: Warehouse, new_states: DataFrame, old_states: DataFrame
) -> set[str]:
    """Rebuild the stored events of the subscriptions in ``new_states`` and return the rewritten month partitions."""
    fact = warehouse.declared(model.FCT_EVENTS)
    months = fact.partitions_of(
        build_lifecycle_events(new_states.unionByName(old_states))
    )
    if months:
        dimensions = [
            warehouse.declared(table).read()
            for table in (model.DIM_CUSTOMERS, model.DIM_PLANS)
        ]
        candidates, unaffected = split_by_bloom_filter(
            fact.read(months), new_states, _KEY
        )
        merged = anti_join(candidates, new_states, _KEY).unionByName(
            build_events_from_unique_subscriptions(new_states, *dimensions)
        )
        partition_rows = unaffected.unionByName(fact.partitioning.arrange(merged))
        with Release(warehouse) as release:
            events = release.replace(fact, partition_rows, months, arranged=True)
            _restate_marts(release, warehouse, events, months)
    return months


def _restate_marts(
    release: Release, warehouse: Warehouse, events: Snapshot, months: set[str]
) -> None:
    """Recompute the revenue summary for the changed months and the ARR mart for their years; keep all other rows."""
    years = set(map(year_of, months))

    def restate(
        mart: model.TableModel,
        period_key: str,
        periods: set[str],
        recomputed: DataFrame,
    ) -> None:
        table = warehouse.declared(mart)
        unchanged = table.read().where(
            ~coalesce(period_key, lit(UNDATED)).isin(periods)
        )
        release.replace(table, unchanged.unionByName(recomputed))

    run_concurrently(
        warehouse.spark,
        lambda: restate(
            model.MART_ARR,
            "year_key",
            years,
            marts.build_arr_mart(events.read_years(years)),
        ),
        lambda: restate(
            model.MART_REVENUE,
            "month_key",
            months,
            marts.revenue_summary(events.read(months)),
        ),
    )
