"""Command-line interface. Exits with 0 on success, 1 on a failed check and 2 on a non-retryable error."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runrate.catalog import all_queries
from runrate.errors import RefusedError
from runrate.model import STAR_TABLES
from runrate.plans import full_refresh, gated_publish, incremental_refresh, vault_load
from runrate.plans.stored_checks import validate_star
from runrate.quality.model_audits import detect_schema_drift
from runrate.quality.suite import QualityReport
from runrate.session import build_session
from runrate.sources.csv_files import read_csv_extracts, read_extract
from runrate.sources.exports import EXPORT_ROOT_SETTING, get_exports
from runrate.sources.ingest import ingest_files, read_landed_folder
from runrate.sources.inputs import (
    BILLING_COLUMNS,
    CUSTOMER_COLUMNS,
    FEED_SCHEMA,
    INPUT_SCHEMAS,
    PLAN_COLUMNS,
    read_input,
)
from runrate.sources.views import register_layer_views
from runrate.sources.warehouse import Warehouse
from runrate.streaming.arrivals import FILES_PER_BATCH, read_stream, stream_landed_files
from runrate.streaming.live_mrr import LiveMrr
from runrate.streaming.loads import CsvToDimension, SatelliteAppend, VaultLoad
from runrate.streaming.totals import FeedQuality, RevenueSummary
from runrate.streaming.trials import TrialActivations
from runrate.vault.records import MART_GRAIN
from runrate.vault.store import Vault

WAREHOUSE_SETTING = "spark.runrate.warehouse"

UPDATES = {
    "billing": (BILLING_COLUMNS, incremental_refresh.apply_billing),
    "customers": (CUSTOMER_COLUMNS, incremental_refresh.apply_customers),
    "plans": (PLAN_COLUMNS, incremental_refresh.apply_plans),
}
STREAMING_JOBS = {
    job.name: job
    for job in (
        VaultLoad,
        SatelliteAppend,
        CsvToDimension,
        RevenueSummary,
        FeedQuality,
        LiveMrr,
        TrialActivations,
    )
}


class UsageError(RefusedError):
    """Raised when command-line arguments are missing or incompatible."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("runrate").setLevel(logging.INFO)
    if options.command == "list":
        print(_describe_queries(options.name))
        return 0
    try:
        return options.run(spark or build_session(), options)
    except (RefusedError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        help=f"where tables are stored; default: the Spark setting {WAREHOUSE_SETTING}",
    )
    common.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print; stored results are always whole",
    )
    csv = argparse.ArgumentParser(add_help=False, parents=[common])
    csv.add_argument(
        "--splittable",
        action="store_true",
        help="no cell has a line break, so files may be split",
    )
    extracts = argparse.ArgumentParser(add_help=False, parents=[csv])
    for extract in ("billing", "customers", "plans"):
        extracts.add_argument(
            f"--{extract}",
            required=True,
            help=f"CSV file or folder of the {extract} extract",
        )
    export = argparse.ArgumentParser(add_help=False)
    export.add_argument(
        "--export-root",
        help=f"where exports go; default: the Spark setting {EXPORT_ROOT_SETTING}",
    )
    table = argparse.ArgumentParser(add_help=False, parents=[common])
    table.add_argument("layer")
    table.add_argument("table")
    parser = argparse.ArgumentParser(
        prog="runrate", description="Subscription revenue analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    star = commands.add_parser(
        "star", parents=[extracts, export], help="rebuild, export and check the star"
    )
    star.add_argument(
        "--keep-blanks", action="store_true", help="count an empty date cell as a date"
    )
    star.set_defaults(run=_run_star)

    publish = commands.add_parser(
        "publish",
        parents=[extracts],
        help="publish a star from the sound billing rows only",
    )
    publish.set_defaults(run=_run_publish)

    seed = commands.add_parser(
        "seed", parents=[extracts], help="build a star that later deliveries can update"
    )
    seed.set_defaults(run=_seed)

    update = commands.add_parser(
        "update", parents=[csv], help="apply a later delivery to a seeded star"
    )
    update.add_argument("kind", choices=UPDATES)
    update.add_argument("path", help="CSV file or folder")
    update.set_defaults(run=_run_update)

    check = commands.add_parser(
        "check", parents=[common], help="run the sixteen checks on the stored star"
    )
    check.add_argument(
        "--schema",
        action="store_true",
        help="compare the stored files with the model instead",
    )
    check.set_defaults(run=_run_check)

    files = commands.add_parser(
        "files",
        parents=[common, export],
        help="build the ARR mart from landed files alone",
    )
    files.add_argument("folder", help="folder of CSV files, whose headers may differ")
    files.set_defaults(run=_run_files)

    vault = commands.add_parser(
        "vault",
        parents=[common],
        help="load a delivery into the vault, or resume a load",
    )
    vault.add_argument(
        "--delivery",
        help="Parquet file or folder; without it, the last delivery is resumed",
    )
    vault.add_argument(
        "--delivery-id", help="makes a repeated call for the same delivery harmless"
    )
    vault.add_argument(
        "--step", choices=("raw", *vault_load.STEPS), help="run only this step"
    )
    vault.add_argument(
        "--strict",
        action="store_true",
        help="refuse a delivery that repeats a merge key",
    )
    vault.set_defaults(run=_run_vault)

    stream = commands.add_parser(
        "stream", parents=[common], help="run a streaming job on arriving files"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "folder", help="where the files arrive: CSV for csv_to_dimension, else Parquet"
    )
    stream.add_argument(
        "--every",
        help="polling interval, such as '1 minute'; default: catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--data-dir",
        help="folder with the customer and plan masters, for revenue_summary",
    )
    stream.set_defaults(run=_run_stream)

    query = commands.add_parser(
        "query", parents=[common, export], help="run a named job on a folder of inputs"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.add_argument("--report-date", type=date.fromisoformat)
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    query.set_defaults(run=_run_query)

    show = commands.add_parser("show", parents=[table], help="print a stored table")
    show.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="only these days",
    )
    show.add_argument(
        "--folders",
        choices=("current", "unused"),
        help="print these folders instead of rows",
    )
    show.set_defaults(run=_run_show)

    compact = commands.add_parser(
        "compact",
        parents=[table],
        help="merge the small files that many loads have left",
    )
    compact.add_argument(
        "--most-folders",
        type=int,
        default=8,
        help="leave partitions with at most so many folders",
    )
    compact.set_defaults(run=_run_compact)

    sql = commands.add_parser(
        "sql", parents=[common], help="run a Spark SQL query on stored tables"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--layers",
        nargs="+",
        default=["mart"],
        help="the layers whose tables it uses; default: mart",
    )
    sql.set_defaults(run=_run_sql)

    listing = commands.add_parser("list", help="list the named jobs, or describe one")
    listing.add_argument("name", nargs="?", choices=all_queries(), metavar="name")
    return parser


def _run_star(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    extracts = _read_extracts(spark, options, keep_blanks=options.keep_blanks)
    refresh_kwargs = {
        "keep_blanks": options.keep_blanks,
        "export_root": options.export_root,
    }
    return _report(
        warehouse,
        full_refresh.refresh_star(warehouse, *extracts, **refresh_kwargs),
        options,
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> int:
    outcomes_df = gated_publish.publish_validated(
        _warehouse(spark, options), *_read_extracts(spark, options)
    )
    _print_rows(outcomes_df.orderBy("outcome", "start_year"), options.rows)
    return _run_row_checks(spark, options)


def _seed(spark: SparkSession, options: argparse.Namespace) -> int:
    incremental_refresh.build_star(
        _warehouse(spark, options), *_read_extracts(spark, options)
    )
    return _run_row_checks(spark, options)


def _run_update(spark: SparkSession, options: argparse.Namespace) -> int:
    columns, apply_updates = UPDATES[options.kind]
    updates_df = read_extract(
        spark, options.path, columns, splittable=options.splittable
    )
    _print_rows(apply_updates(_warehouse(spark, options), updates_df), options.rows)
    return _run_row_checks(spark, options)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    if not options.schema:
        return _run_row_checks(spark, options)
    drift_df = detect_schema_drift(_warehouse(spark, options), STAR_TABLES).where(
        ~col("passed")
    )
    _print_rows(drift_df, options.rows)
    return 0 if drift_df.isEmpty() else 1


def _run_row_checks(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    return _print_check_result(warehouse, validate_star(warehouse), options.rows)


def _run_files(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    billing_df, _ = ingest_files(warehouse, read_landed_folder(spark, options.folder))
    return _report(
        warehouse,
        full_refresh.refresh_billing_only(warehouse, billing_df, options.export_root),
        options,
    )


def _run_vault(spark: SparkSession, options: argparse.Namespace) -> int:
    vault = Vault(_warehouse(spark, options))
    if options.step and (options.step == "raw") != bool(options.delivery):
        raise UsageError("--delivery goes with the raw step, or with no step at all")
    if options.delivery:
        load = vault_load.begin_delivery if options.step else vault_load.load_delivery
        feed_df = spark.read.schema(FEED_SCHEMA).parquet(options.delivery)
        load(vault, feed_df, options.delivery_id, strict=options.strict)
    elif options.step:
        vault_load.run_step(vault, options.step)
    else:
        vault_load.resume(vault)
    pending_steps = vault_load.get_pending_steps(vault)
    if pending_steps:
        print(f"steps still to run: {', '.join(pending_steps)}")
    else:
        _print_rows(vault.mart.read().orderBy(*MART_GRAIN), options.rows)
    return 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    job_class = STREAMING_JOBS[options.job]
    master_dfs = []
    if job_class is RevenueSummary:
        if not options.data_dir:
            raise UsageError(f"{options.job} needs --data-dir")
        master_dfs = [
            read_input(spark, options.data_dir, name)
            for name in ("raw_customers", "raw_plans")
        ]
    job = job_class(_warehouse(spark, options), *master_dfs)
    if job_class is CsvToDimension:
        stream_df = stream_landed_files(spark, options.folder, options.files_per_batch)
    else:
        stream_df = read_stream(
            spark, options.folder, INPUT_SCHEMAS[job.source], options.files_per_batch
        )
    job.start(stream_df, options.every).awaitTermination()
    _print_rows(job.result(), options.rows)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.report_date and "report_date" not in query_params:
        raise UsageError(f"{options.name} has no report date")
    option_values = vars(options) | {
        "warehouse": _get_warehouse_location(spark, options)
    }
    result_df = query(
        spark,
        **{
            name: option_values[name]
            for name in query_params
            if option_values.get(name)
        },
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_rows(result_df, options.rows)
    return 0


def _run_show(spark: SparkSession, options: argparse.Namespace) -> int:
    table = _warehouse(spark, options).table(options.layer, options.table)
    if options.folders:
        print(
            *(
                table.unused_folders()
                if options.folders == "unused"
                else table.current().paths()
            ),
            sep="\n",
        )
    elif options.period:
        _print_rows(table.current().read_period(*options.period), options.rows)
    else:
        _print_rows(table.read(), options.rows)
    return 0


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    rewritten_partitions = (
        _warehouse(spark, options)
        .table(options.layer, options.table)
        .compact(options.most_folders)
    )
    print(f"partitions rewritten: {len(rewritten_partitions)}")
    return 0


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _warehouse(spark, options)
    vault = Vault(warehouse)
    if vault.mart.exists():
        vault.attach()
    register_layer_views(warehouse, *options.layers)
    _print_rows(spark.sql(options.statement), options.rows)
    return 0


def _describe_queries(name: str | None) -> str:
    docstrings = {name: inspect.getdoc(query) for name, query in all_queries().items()}
    if name:
        return docstrings[name]
    return "\n".join(
        f"{name:30} {text.splitlines()[0]}" for name, text in docstrings.items()
    )


def _read_extracts(
    spark: SparkSession, options: argparse.Namespace, *, keep_blanks: bool = False
) -> list[DataFrame]:
    paths = (options.billing, options.customers, options.plans)
    return read_csv_extracts(
        spark, *paths, keep_blanks=keep_blanks, splittable=options.splittable
    )


def _report(
    warehouse: Warehouse,
    result: full_refresh.RefreshResult,
    options: argparse.Namespace,
) -> int:
    _print_rows(result.log(), len(result.tables))
    print(f"exported to {get_exports(warehouse, options.export_root).path('<table>')}")
    return _print_check_result(warehouse, result.verdict, options.rows)


def _print_check_result(
    warehouse: Warehouse, report: QualityReport, max_rows: int
) -> int:
    violations_df = warehouse.table("quality", "offending_rows").read()
    for check in report.checks:
        status = "passed" if check.passed else f"FAILED on {check.failed_rows}"
        print(
            f"check {check.check_no:2} {status}: {check.table_name}: {check.check_name}"
        )
        if not check.passed:
            for violation in violations_df.where(
                col("check_no") == check.check_no
            ).take(max_rows):
                print(f"    {violation.offending_row}")
    print(
        f"{len(report.checks) - len(report.failed)} checks passed, {len(report.failed)} failed"
    )
    return 0 if report.passed else 1


def _get_warehouse_location(
    spark: SparkSession, options: argparse.Namespace
) -> str | None:
    return options.warehouse or spark.conf.get(WAREHOUSE_SETTING, None)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    location = _get_warehouse_location(spark, options)
    if not location:
        raise UsageError(f"give --warehouse or set {WAREHOUSE_SETTING}")
    return Warehouse(spark, location)


def _print_rows(df: DataFrame, max_rows: int) -> None:
    df.show(max_rows, truncate=False)
