"""Entry points that run an end-to-end job on the input tables in ``data_dir`` and return its report.

``warehouse`` is the storage location for tables. If omitted, the job starts from an empty scratch warehouse.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runrate.concurrency import run_concurrently
from runrate.functions.periods import REPORT_DATE
from runrate.model import MART_ARR
from runrate.operators.frames import union_all
from runrate.plans import (
    full_refresh,
    gated_publish,
    incremental_refresh,
    period_close,
    vault_load,
)
from runrate.sources.csv_files import read_csv_extracts
from runrate.sources.exports import Exports, get_exports
from runrate.sources.ingest import ingest_files
from runrate.sources.inputs import EXTRACTS, read_deliveries, read_extracts, read_input
from runrate.sources.scratch import materialize, create_scratch_folder
from runrate.sources.warehouse import Warehouse
from runrate.star.book import subscription_book
from runrate.vault.store import Vault


def star_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Land the three extracts as CSV, then build, export and validate the nine tables; return the run log.

    This is the nightly rebuild. Returns one row per stored table with its row count, a control total for
    reconciling runs, and its failed check count. An empty extract aborts the run; a failed check does
    not.
    """
    store = Warehouse(spark, warehouse)
    write_csv = Exports(spark, create_scratch_folder(spark)).write
    paths = run_concurrently(
        spark,
        *(
            partial(write_csv, name, read_input(spark, data_dir, name))
            for name in EXTRACTS
        )
    )
    return full_refresh.refresh_star(store, *read_csv_extracts(spark, *paths)).log()


def arr_from_csv_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and export the ARR mart from landed storefront files, without customer or plan master data.

    For storefronts that send only billing files. Malformed lines are quarantined, and results are recorded
    for the seven checks that need no master data. Returns one row per start year and plan. Files are not
    deduplicated, so a file sent twice is counted twice.
    """
    store = Warehouse(spark, warehouse)
    records, _ = ingest_files(
        store, read_input(spark, data_dir, "billing_export_files")
    )
    full_refresh.refresh_billing_only(store, records)
    return full_refresh.read_export(get_exports(store), MART_ARR)


def star_export_fixed_paths(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """Build the star schema from each billing extract in turn, export to the same nine paths, and summarize each run.

    Downstream consumers rely only on the paths, so the metrics are read back from there. Returns one row
    per run and table with the header, row count and control total.
    """
    store, summaries = Warehouse(spark, warehouse), []
    exports, (initial_billing, *master_data) = get_exports(
        store, export_root
    ), read_extracts(spark, data_dir)
    for run_no, billing in enumerate(
        [initial_billing, read_input(spark, data_dir, "raw_billing_updates")], start=1
    ):
        full_refresh.export_tables(
            exports, full_refresh.store_star(store, billing, *master_data)
        )
        summaries.append(
            materialize(
                full_refresh.summarize_exports(exports).select(
                    lit(run_no).alias("run_no"), "*"
                )
            )
        )
    return union_all(summaries)


def star_gated_publish(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the billing rows that would fail a check, publish the rest, and count rows by outcome.

    For consumers who prefer missing rows to incorrect totals. They see the previous tables until the new
    ones are complete. Returns one row per outcome and start year; each billing row is counted exactly once.
    """
    return gated_publish.publish_validated(
        Warehouse(spark, warehouse), *read_extracts(spark, data_dir)
    )


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the star schema, apply the next billing extract, and return the revenue summary diff.

    Only the affected month partitions are rewritten, but the result matches a full rebuild with one row
    per subscription. Returns each added, removed or changed summary row with its old and new values.
    """
    store = Warehouse(spark, warehouse)
    incremental_refresh.build_star(store, *read_extracts(spark, data_dir))
    return incremental_refresh.apply_billing(
        store, read_input(spark, data_dir, "raw_billing_updates")
    )


def star_customer_restatement(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the star schema, apply the next customer delivery, and return the revenue summary diff.

    A new country or segment reclassifies all of a customer's historical revenue, so the marts must stay in
    sync with the dimension. Returns each added, removed or changed summary row; grand totals are unchanged.
    """
    store = Warehouse(spark, warehouse)
    incremental_refresh.build_star(store, *read_extracts(spark, data_dir))
    return incremental_refresh.apply_customers(
        store, read_input(spark, data_dir, "raw_customer_updates")
    )


def star_plan_restatement(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the star schema, apply the next plan delivery, and return the revenue summary diff.

    A new tier or category reclassifies all of a plan's historical revenue. Rows whose ID is missing or
    duplicated within the delivery are quarantined. Returns each added, removed or changed summary row;
    monthly totals are unchanged.
    """
    store = Warehouse(spark, warehouse)
    incremental_refresh.build_star(store, *read_extracts(spark, data_dir))
    return incremental_refresh.apply_plans(
        store, read_input(spark, data_dir, "raw_plan_updates")
    )


def vault_full_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the feed through every vault table and return the ARR mart.

    Each step is idempotent, so it can be retried or resumed without loading a row twice. Returns one row
    per year, plan and country, aggregated over annual events excluding churn.
    """
    vault = Vault(Warehouse(spark, warehouse))
    vault_load.load_delivery(vault, read_input(spark, data_dir, "billing_feed"))
    return vault.mart.read()


def vault_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load both deliveries into the vault and compare the ARR mart before and after the second.

    Late-arriving rows can restate any prior year, which finance needs to know. Returns one row per year,
    plan and country in either snapshot, including unchanged rows.
    """
    vault = Vault(Warehouse(spark, warehouse))
    snapshots = []
    for feed in read_deliveries(spark, data_dir):
        vault_load.load_delivery(vault, feed)
        snapshots.append(vault.mart.read())
    return vault_load.compare_mart_snapshots(*snapshots)


def vault_catalog_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Register the vault tables as ``layer.name``, load both deliveries, and summarize the tables after each load.

    The tables remain registered in the session catalog afterwards. Returns one row per load, table and year
    with the row count, control total and column names.
    """
    vault = Vault(Warehouse(spark, warehouse))
    summaries = []
    vault.attach()
    for load_no, feed in enumerate(read_deliveries(spark, data_dir), start=1):
        vault_load.load_delivery(vault, feed)
        summaries.append(
            vault_load.summarize_tables_by_year(spark).select(
                lit(load_no).alias("load_no"), "*"
            )
        )
    return union_all(summaries)


def revenue_period_close(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Materialize the subscription book once and publish eight finance reports from it together.

    This keeps the reports consistent and requires only one pass over the raw extracts. They are stored in
    the ``reports`` layer. Returns one row per published table with its row count.
    """
    book = subscription_book(*read_extracts(spark, data_dir))
    return period_close.close_period(Warehouse(spark, warehouse), book, report_date)
