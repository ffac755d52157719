"""Entry points that each stream an input table in ``data_dir`` through a job and return the job's output table.

``warehouse`` holds the job's tables and checkpoint, so that subsequent runs process only new files.
If omitted, the job uses an empty temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.inputs import read_input
from runrate.sources.warehouse import Warehouse
from runrate.streaming.arrivals import FILES_PER_BATCH, stream_input
from runrate.streaming.job import StreamingJob
from runrate.streaming.live_mrr import LiveMrr
from runrate.streaming.loads import CsvToDimension, SatelliteAppend, VaultLoad
from runrate.streaming.totals import FeedQuality, RevenueSummary
from runrate.streaming.trials import TrialActivations


def stream_vault_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into the hub, satellite, fact table and mart, and return the fact table.

    A late-arriving row never overwrites a newer event. One row per subscription, date and type, plus one
    per event without a status.
    """
    return _catch_up(VaultLoad(Warehouse(spark, warehouse)), data_dir, files_per_batch)


def stream_satellite_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into the status satellite, dropping duplicates no matter how late they arrive.

    Rows without an ID or load timestamp are quarantined. One row per distinct satellite row.
    """
    return _catch_up(
        SatelliteAppend(Warehouse(spark, warehouse)), data_dir, files_per_batch
    )


def stream_csv_to_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed CSV files into a dimension with the latest state of each subscription.

    Invalid lines are quarantined, and stale or redelivered files leave states unchanged. One row per
    subscription, with its source file and line number.
    """
    return _catch_up(
        CsvToDimension(Warehouse(spark, warehouse)), data_dir, files_per_batch
    )


def stream_revenue_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream billing rows into monthly totals of new and cancelled revenue.

    Each row is counted once, and late-arriving rows update past months. One row per month, tier, country and segment.
    """
    master_tables = (
        read_input(spark, data_dir, name) for name in ("raw_customers", "raw_plans")
    )
    return _catch_up(
        RevenueSummary(Warehouse(spark, warehouse), *master_tables),
        data_dir,
        files_per_batch,
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into daily counts of rows and data quality violations per source.

    Shows when a source stops sending data or starts sending invalid rows. One row per load date and source.
    """
    return _catch_up(
        FeedQuality(Warehouse(spark, warehouse)), data_dir, files_per_batch
    )


def stream_live_mrr(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into the current MRR and ARR of active subscriptions, by plan and country.

    A newer state retracts the subscription's previous amounts. One row per plan and country that still
    has active subscriptions.
    """
    return _catch_up(LiveMrr(Warehouse(spark, warehouse)), data_dir, files_per_batch)


def stream_trial_activations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed and return each trial's outcome: converted within 45 days, expired or pending.

    An activation may arrive before its trial, and a late-arriving row may change an outcome. One row per
    subscription that has had a trial.
    """
    return _catch_up(
        TrialActivations(Warehouse(spark, warehouse)), data_dir, files_per_batch
    )


def _catch_up(job: StreamingJob, data_dir: str, files_per_batch: int) -> DataFrame:
    return job.catch_up(stream_input(job.spark, data_dir, job.source, files_per_batch))
