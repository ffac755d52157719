"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BINS_PER_LOG_UNIT = 100


def table_maker(schema: StructType | str) -> Callable[[Mapping[str, object]], pa.Table]:
    """Return a function that tasks use to convert named arrays to an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(dict(columns), arrow_schema)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, escaping special characters. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    Using a generator blocks predicate pushdown, which would otherwise re-evaluate the struct in later filters.
    """
    return df.select(
        *columns_except(df, *StructType.fromDDL(schema).names), inline(array(struct))
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, adding a per-row overhead so that empty texts count too."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0


def choose_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Choose a partition count that limits partition size and keeps all cores busy."""
    return max(
        math.ceil(total_size / partition_size),
        2 * spark.sparkContext.defaultParallelism,
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value between 0 and 1, determined only by the seed and the columns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def approx_bottom_k(df: DataFrame, priority: Column, limit: int) -> DataFrame:
    """Return close to ``limit`` rows (never more) with the lowest positive priorities, deduplicated by priority.

    The cutoff comes from a histogram of log priorities, so only the selected rows are shuffled
    and no single task has to merge results from every partition.
    """
    priorities = df.select(priority.alias("priority")).distinct()
    histogram = priorities.groupBy(floor(log("priority") * _BINS_PER_LOG_UNIT)).agg(
        count("*"), F.max("priority")
    )
    cutoff, cumulative_count = 0.0, 0
    for _, bin_count, bin_max in sorted(histogram.collect()):
        cumulative_count += bin_count
        cutoff = bin_max if cumulative_count <= limit else cutoff
    selected_df = df.where(priority <= lit(cutoff)).select(
        priority.alias("priority"), F.struct("*").alias("row")
    )
    return (
        selected_df.groupBy("priority")
        .agg(F.max("row").alias("row"))
        .select("row.*", "priority")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files as each action finishes instead of deferring cleanup."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
