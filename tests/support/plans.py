"""Helpers for inspecting Spark query plans, partition skew and shuffle metrics."""

import io
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_rows_written(spark: SparkSession) -> int:
    """Return the number of shuffle records the application has written so far."""
    return _get_executor_metric(spark, "shuffleRecordsWritten")


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes it wrote."""
    bytes_before = _get_executor_metric(spark, "shuffleBytesWritten")
    job()
    return _get_executor_metric(spark, "shuffleBytesWritten") - bytes_before


def _get_executor_metric(spark: SparkSession, name: str) -> int:
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_source.metricRegistry().counter(name).getCount()
