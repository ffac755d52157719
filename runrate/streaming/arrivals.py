"""Streaming file sources. The number of files per micro-batch is capped, regardless of the backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from runrate.sources.inputs import INPUT_SCHEMAS, input_path

FILES_PER_BATCH = 256


def read_stream(
    spark: SparkSession,
    directory: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(directory))
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and newly added files in place."""
    # Spark needs a glob to stream a single file. This one matches only the table, whether file or directory.
    return read_stream(
        spark, input_path(data_dir, f"{{{name}}}"), INPUT_SCHEMAS[name], files_per_batch
    )


def stream_landed_files(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV files from a directory recursively, one row per file. ``file_id`` is a hash of the file path."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    file_path = col("_metadata.file_path")
    files = reader.text(str(directory), wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        col("value").alias("csv_text"),
    )
