"""Ingestion of landed billing files into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, xxhash64

from runrate.concurrency import run_concurrently
from runrate.sources import landed_files
from runrate.sources.folders import list_input_files
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Warehouse


def read_landed_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read a directory into one row per file. ``file_id`` is a hash of the file path."""
    file_name = input_file_name().alias("file_name")
    text_df = spark.read.text(
        str(landing_dir), wholetext=True, recursiveFileLookup=True
    )
    # Spark lists zero-byte files but returns no rows for them. The anti join finds them without opening any files.
    non_empty_files_df = spark.read.load(
        str(landing_dir), "binaryFile", recursiveFileLookup=True
    ).select(file_name)
    empty_files_df = (
        list_input_files(text_df)
        .join(non_empty_files_df, "file_name", "left_anti")
        .withColumn("csv_text", lit(""))
    )
    files_df = text_df.select(file_name, col("value").alias("csv_text")).unionByName(
        empty_files_df
    )
    return files_df.select(
        xxhash64("file_name").alias("file_id"), "file_name", "csv_text"
    )


def ingest_files(
    warehouse: Warehouse, files_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to the raw layer, quarantine rejected lines, and return both as stored.

    A file without records is an upstream error. It is recorded in ``quarantine/billing_files``
    and does not block other files. Opening many small files dominates the cost, so each is
    read once and all three tables are derived from the materialized lines.
    """
    with materialized(landed_files.read_lines(files_df)) as lines_df:
        records, rejects, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("raw", "billing_records").replace(
                landed_files.filter_accepted_records(lines_df)
            ),
            lambda: warehouse.table("quarantine", "billing_lines").replace(
                landed_files.rejected_lines(lines_df)
            ),
            lambda: warehouse.table("quarantine", "billing_files").replace(
                landed_files.find_files_without_records(lines_df)
            ),
        )
    return records.read(), rejects.read()
