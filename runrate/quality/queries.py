"""Checks, audits and reconciliations on the input tables in ``data_dir``."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from runrate import model
from runrate.concurrency import run_concurrently
from runrate.history.versions import get_current_versions, build_timeline
from runrate.operators.assertions import find_violations
from runrate.operators.frames import union_all
from runrate.quality import (
    feed_audits,
    model_audits,
    reconciliation,
    source_audits,
    suite,
    vault_checks,
)
from runrate.sources.inputs import EXTRACTS, read_deliveries, read_extracts, read_input
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse
from runrate.star import book, marts
from runrate.star.dimensions import with_amounts
from runrate.star.fact import build_lifecycle_events
from runrate.star.staging import stage_billing
from runrate.star.tables import Star
from runrate.vault.records import get_latest_events, stage_feed, build_status_events
from runrate.vault.store import Vault

# Fact columns that affect no check result. They only describe a violation, yet make up most of the fact's size.
_UNCHECKED_COLUMNS = ("event_id", "subscription_id", "mrr_amount", "mrr_delta")


def quality_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run all sixteen checks on the star schema, record the overall result, and return each check's outcome.

    They cover unique keys, required values, the billing cycle, orphans and the summary's grain. One row
    per check with its violation count; a failure does not stop the other checks.
    """
    store = Warehouse(spark, warehouse)
    star = Star(*read_extracts(spark, data_dir))
    null_columns = {
        name: lit(None).cast(model.FCT_EVENTS.columns[name])
        for name in _UNCHECKED_COLUMNS
    }
    events_df = materialize(
        star.fct_subscription_events.drop(*null_columns)
    ).withColumns(null_columns)
    tables = ChainMap(
        {
            model.FCT_EVENTS.name: events_df,
            model.MART_REVENUE.name: marts.revenue_summary(events_df),
        },
        star,
    )
    suite.write_quality_report(
        store, suite.STAR_CHECKS, find_violations(suite.STAR_CHECKS, tables)
    )
    return store.table("quality", "report").read()


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail a not-null or must-be-null check.

    Use this to fix at the source the violations that ``quality_report`` only counts. One row per check
    and failing row key.
    """
    violations_df = find_violations(
        suite.REQUIRED_VALUE_CHECKS, Star(*read_extracts(spark, data_dir))
    )
    return violations_df.groupBy("check_no", "row_key").agg(
        F.sum("failed_rows").alias("failed_rows")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the dimension and fact tables, and whether their rows are identical.

    Exact duplicates can be dropped, but conflicts must be resolved. One row per table and duplicate key,
    with its total and distinct row counts.
    """
    star = Star(*read_extracts(spark, data_dir))
    tables = (
        model.DIM_SUBSCRIPTIONS,
        model.DIM_CUSTOMERS,
        model.DIM_PLANS,
        model.FCT_EVENTS,
    )
    return union_all(
        model_audits.repeated_keys(star[table.name], table) for table in tables
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and duplicate primary keys in each of the nine tables.

    The sixteen checks omit several keys that the model declares. One row per table.
    """
    star = Star(*read_extracts(spark, data_dir), reuse_fact=True)
    return union_all(
        model_audits.count_primary_key_violations(star[table.name], table)
        for table in model.STAR_TABLES
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of categorical columns that the model does not allow.

    A misspelt status or cycle silently falls into the wrong branch of a rule. One row per table, column
    and invalid value, with its row count. Nulls are allowed.
    """
    star = Star(*read_extracts(spark, data_dir))
    tables_with_domains = [table for table in model.STAR_TABLES if table.domains]
    return union_all(
        model_audits.find_domain_violations(star[table.name], table)
        for table in tables_with_domains
    )


def check_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers, plans and subscriptions referenced by events but missing from their dimensions.

    Their revenue appears in the marts without a country or tier. One row per dimension and missing key,
    with the affected event count, MRR and date range.
    """
    return model_audits.find_orphan_keys(
        Star(*read_extracts(spark, data_dir)), model.FCT_EVENTS
    )


def check_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revenue summary keys that span multiple rows because one tier has several plan categories.

    A consumer that assumes the declared key is unique would miss some of those rows. One row per
    duplicate key.
    """
    return model_audits.find_grain_violations(
        Star(*read_extracts(spark, data_dir)).mart_revenue_summary
    )


def check_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the marts' additive measures sum to the yearly totals computed directly from the fact table.

    Dashboards sum mart rows, which overstates a count when one subscription is in several groups. One
    row per mart, measure and year.
    """
    star = Star(*read_extracts(spark, data_dir), reuse_fact=True)
    mart_builders = (
        (model.MART_ARR, marts.started_arr),
        (model.MART_REVENUE, marts.revenue_summary),
    )
    return union_all(
        model_audits.additivity(
            star[mart.name], mart, partial(build_mart, star.fct_subscription_events)
        )
        for mart, build_mart in mart_builders
    )


def check_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-blank prices, dates and timestamps that fail to parse and become null in staging.

    An unparseable annual price is otherwise masked by its fallback. One row per typed raw column, with
    its most frequent unparseable value.
    """
    return source_audits.unreadable_cells(
        {name: read_input(spark, data_dir, name) for name in EXTRACTS}
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three extracts in one scan each, with approximate distinct counts.

    A cheap way to inspect a delivery before loading it. One row per column; all other metrics are exact.
    """
    return source_audits.profile_columns(
        {name: read_input(spark, data_dir, name) for name in EXTRACTS}
    )


def check_lifecycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subscriptions whose status and dates are inconsistent.

    For example, a cancelled subscription without a cancellation date stays live in every report. One row
    per staged row and problem.
    """
    return source_audits.find_lifecycle_violations(
        stage_billing(read_input(spark, data_dir, "raw_billing_subscriptions"))
    )


def check_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and lines of each landed file, and detect duplicate files.

    Use this to tell a storefront what to fix. One row per file, with its missing and unknown columns.
    """
    return source_audits.audit_files(
        read_input(spark, data_dir, "billing_export_files")
    )


def reconcile_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ARR mart with the sum of the active subscriptions' annual prices.

    The difference has two parts: subscriptions that are no longer active, and inflation from duplicate
    keys. One row per year and plan.
    """
    star = Star(*read_extracts(spark, data_dir))
    return reconciliation.reconcile_arr_with_prices(
        star.mart_arr, star.stg_billing_subscriptions
    )


def reconcile_event_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the annual events from the first extract whose price is stale after the second.

    These are the events a restatement would change. One row per event and ARR amount that differs from
    the subscription's current annual price.
    """
    extracts = [
        read_input(spark, data_dir, name)
        for name in ("raw_billing_subscriptions", "raw_billing_updates")
    ]
    combined_df = union_all(
        df.withColumn("delivery", lit(index)) for index, df in enumerate(extracts)
    )
    current_df = book.build_priced_states(
        book.get_latest_records(combined_df, "delivery")
    )
    return reconciliation.find_mispriced_events(
        build_lifecycle_events(with_amounts(stage_billing(extracts[0]))), current_df
    )


def reconcile_extract_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subscriptions that differ between the star schema's source and the vault's source.

    One row per subscription that is missing on one side or differs in status, plan, customer or MRR,
    with the first mismatch found.
    """
    extract_df = book.read_book(spark, data_dir)
    return reconciliation.extract_against_feed(
        extract_df, get_current_versions(read_input(spark, data_dir, "billing_feed"))
    )


def reconcile_star_with_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARR in the star schema with ARR in the vault, by year and plan.

    Useful when migrating a report from one mart to the other. One row per year and plan in either mart.
    """
    vault_events_df = get_latest_events(
        build_status_events(stage_feed(read_input(spark, data_dir, "billing_feed")))
    )
    star = Star(*read_extracts(spark, data_dir))
    return reconciliation.star_against_vault(
        star.fct_subscription_events, vault_events_df
    )


def check_vault_integrity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check the stored vault's keys and referential integrity; load both deliveries first if it has no hub.

    Parquet enforces no constraints, so they are tested instead. One row per check, with its violation
    count.
    """
    vault = Vault(Warehouse(spark, warehouse))
    if not vault.hub.exists():
        loaders = (
            vault.load_hub,
            vault.load_link,
            vault.load_satellite,
            vault.load_fact,
        )
        for feed_df in read_deliveries(spark, data_dir):
            run_concurrently(
                spark, *(partial(loader, stage_feed(feed_df)) for loader in loaders)
            )
    return vault_checks.build_integrity_report(vault)


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate merge keys that would cause a strict load to reject the second delivery.

    No tables are modified. One row per duplicate key, with its distinct row count and whether it is
    already stored.
    """
    first_df, second_df = (
        build_status_events(stage_feed(feed_df))
        for feed_df in read_deliveries(spark, data_dir)
    )
    return feed_audits.find_merge_conflicts(second_df, stored=first_df)


def hash_diff_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state changes that the satellite's hash diff does not detect.

    The hash omits plan, owner, country and dates, so a change-only satellite misses these. One row per
    affected version, listing the columns that changed.
    """
    return feed_audits.find_undetected_changes(
        build_timeline(read_input(spark, data_dir, "billing_feed"))
    )


def cancellation_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each source reports cancellations, and how many arrive after their month has closed.

    This shows how long a month's churn stays provisional. One row per cancellation month and source,
    with exact percentiles of the lag in days.
    """
    return feed_audits.compute_cancellation_lag(
        read_input(spark, data_dir, "billing_feed")
    )
