"""Full refresh of the star schema: build tables from raw extracts, export them to CSV, and run quality checks."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from runrate import model
from runrate.concurrency import run_concurrently
from runrate.functions.money import TOTAL
from runrate.operators.assertions import Check
from runrate.operators.frames import union_all
from runrate.quality.suite import BILLING_CHECKS, STAR_CHECKS, QualityReport, run_checks
from runrate.sources.exports import Exports, get_exports
from runrate.sources.inputs import CUSTOMER_COLUMNS, PLAN_COLUMNS, text_schema
from runrate.sources.literals import create_empty_df
from runrate.sources.warehouse import Warehouse
from runrate.star import dimensions, marts, staging
from runrate.star.fact import build_event_fact

# Column summed for each table's control total, which the run log reports for reconciling runs.
CONTROL_COLUMNS = {
    model.STG_BILLING.name: "annual_price_usd",
    model.DIM_SUBSCRIPTIONS.name: "mrr_amount",
    model.FCT_EVENTS.name: "mrr_delta",
    model.MART_ARR.name: "total_arr_usd",
    model.MART_REVENUE.name: "total_arr_usd",
}


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the stored tables keyed by name, and their quality report."""

    tables: Mapping[str, DataFrame]
    verdict: QualityReport

    def log(self) -> DataFrame:
        """Return one row per stored table with its row count, control total and failed check count."""
        failure_counts = Counter(check.table_name for check in self.verdict.failed)
        return union_all(
            _compute_control_totals(name, df).withColumn(
                "failed_checks", lit(failure_counts[name]).cast("bigint")
            )
            for name, df in self.tables.items()
        )


def refresh_star(
    warehouse: Warehouse,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    *,
    keep_blanks: bool = False,
    export_root: str | None = None,
) -> RefreshResult:
    """Rebuild, export and validate the nine tables from the three raw extracts.

    Failed checks are recorded in the quality report and do not abort the run. ``keep_blanks`` treats
    a blank date field as a present date, matching legacy exports.
    """
    exports = _get_writable_exports(warehouse, export_root)
    tables = store_star(warehouse, billing, customers, plans, keep_blanks=keep_blanks)
    return _export_and_check(warehouse, exports, tables, STAR_CHECKS)


def refresh_billing_only(
    warehouse: Warehouse, billing: DataFrame, export_root: str | None = None
) -> RefreshResult:
    """Rebuild, export and validate the four tables that do not require customer or plan master data."""
    exports = _get_writable_exports(warehouse, export_root)
    empty_customers = staging.stage_customers(
        create_empty_df(warehouse.spark, text_schema(CUSTOMER_COLUMNS))
    )
    empty_plans = staging.stage_plans(
        create_empty_df(warehouse.spark, text_schema(PLAN_COLUMNS))
    )
    builder = _StarBuilder(warehouse)
    staged, subscriptions = builder.billing(billing)
    events = builder.store(
        model.FCT_EVENTS,
        build_event_fact(staged, subscriptions, empty_customers, empty_plans),
    )
    builder.store(model.MART_ARR, marts.build_arr_mart(events))
    return _export_and_check(warehouse, exports, builder.tables, BILLING_CHECKS)


def export_tables(exports: Exports, tables: Mapping[str, DataFrame]) -> None:
    """Export each table under its name."""
    run_concurrently(
        exports.spark,
        *(partial(exports.write, name, df) for name, df in tables.items()),
    )


def read_export(exports: Exports, table: model.TableModel) -> DataFrame:
    """Read a star table's export using the schema declared in its model."""
    return exports.read(
        table.name,
        ", ".join(f"{name} {data_type}" for name, data_type in table.columns.items()),
    )


def summarize_exports(exports: Exports) -> DataFrame:
    """Read back each of the nine exports and return its header, row count and control total."""

    def summarize_export(table: model.TableModel) -> DataFrame:
        header = lit(exports.header(table.name)).alias("header")
        totals = _compute_control_totals(table.name, read_export(exports, table))
        return totals.select("table_name", header, "row_count", "control_total")

    return union_all(
        run_concurrently(
            exports.spark,
            *(partial(summarize_export, table) for table in model.STAR_TABLES),
        )
    )


def store_star(
    warehouse: Warehouse,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    *,
    keep_blanks: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the nine tables from the three raw extracts and return the stored tables keyed by name."""
    builder = _StarBuilder(warehouse)
    (staged, subscriptions), dim_customers, dim_plans = run_concurrently(
        warehouse.spark,
        lambda: builder.billing(billing),
        lambda: builder.customers(customers),
        lambda: builder.plans(plans),
    )
    if keep_blanks:
        staged = staging.stage_billing_keeping_blanks(billing)
    events = builder.store(
        model.FCT_EVENTS,
        build_event_fact(staged, subscriptions, dim_customers, dim_plans),
    )
    run_concurrently(
        warehouse.spark,
        lambda: builder.store(model.MART_ARR, marts.build_arr_mart(events)),
        lambda: builder.store(model.MART_REVENUE, marts.revenue_summary(events)),
    )
    return {table.name: builder.tables[table.name] for table in model.STAR_TABLES}


class _StarBuilder:
    """Writes and tracks the tables of a single run. Each step reads the previous step's stored output."""

    def __init__(self, warehouse: Warehouse):
        self.tables: dict[str, DataFrame] = {}
        self._warehouse = warehouse
        self._loaded_at = staging.current_time()

    def store(self, table: model.TableModel, df: DataFrame) -> DataFrame:
        if "loaded_at" in table.columns:
            df = staging.with_loaded_at(df, self._loaded_at)
        self.tables[table.name] = self._warehouse.declared(table).replace(df).read()
        return self.tables[table.name]

    def billing(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        staged = self.store(model.STG_BILLING, staging.stage_billing(raw))
        subscriptions = self.store(
            model.DIM_SUBSCRIPTIONS, dimensions.build_subscription_dimension(staged)
        )
        # country_code is always null after a rebuild. A null literal lets the optimizer prune the fact's lookup of it.
        return staged, subscriptions.withColumn(
            "country_code", lit(None).cast("string")
        )

    def customers(self, raw: DataFrame) -> DataFrame:
        staged = self.store(model.STG_CUSTOMERS, staging.stage_customers(raw))
        return self.store(
            model.DIM_CUSTOMERS, dimensions.build_customer_dimension(staged)
        )

    def plans(self, raw: DataFrame) -> DataFrame:
        staged = self.store(model.STG_PLANS, staging.stage_plans(raw))
        return self.store(model.DIM_PLANS, dimensions.build_plan_dimension(staged))


def _get_writable_exports(warehouse: Warehouse, root: str | None) -> Exports:
    """Return the export target, failing before any table is built if it is not writable."""
    exports = get_exports(warehouse, root)
    exports.require_free(*(table.name for table in model.STAR_TABLES))
    return exports


def _export_and_check(
    warehouse: Warehouse,
    exports: Exports,
    tables: Mapping[str, DataFrame],
    checks: Mapping[int, Check],
) -> RefreshResult:
    quality_report, _ = run_concurrently(
        warehouse.spark,
        lambda: run_checks(warehouse, checks, tables),
        lambda: export_tables(exports, tables),
    )
    return RefreshResult(tables, quality_report)


def _compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    total = (
        F.sum(CONTROL_COLUMNS[table_name])
        if table_name in CONTROL_COLUMNS
        else lit(None)
    )
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        total.cast(TOTAL).alias("control_total"),
    )
