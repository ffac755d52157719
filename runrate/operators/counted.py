"""Counted DataFrames, in which a ``copies`` column holds the number of identical rows each row represents.

A many-to-many join multiplies rows. Multiplying counts instead gives the same sums while
keeping the work linear. In a DataFrame without the column, each row counts once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from runrate.operators.joins import skew_aware_join

COPIES = "copies"

_MAX_LOCAL_COPIES = 16
_MAX_COPIES_PER_CHUNK = 10_000


def copies(df: DataFrame) -> Column:
    """Return the ``copies`` column, or a literal 1 if it is absent."""
    return col(COPIES) if COPIES in df.columns else lit(1).cast("bigint")


def weight_by_copies(df: DataFrame, amount_col: str) -> Column:
    """Return the amount multiplied by the number of rows each row represents."""
    return col(amount_col) * col(COPIES) if COPIES in df.columns else col(amount_col)


def count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of ``columns`` as a counted DataFrame."""
    return df.groupBy(*columns).agg(F.sum(copies(df)).alias(COPIES))


def counted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join into a counted DataFrame: identical right-side matches multiply ``copies`` instead of adding rows."""
    right_counts_df = count_by(right_df, *right_df.columns).withColumnRenamed(
        COPIES, "_partners"
    )
    joined_df = skew_aware_join(left_df, right_counts_df, keys, probe=probe)
    return joined_df.withColumn(
        COPIES, copies(left_df) * coalesce("_partners", lit(1))
    ).drop("_partners")


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode a counted DataFrame into one row per copy.

    Small counts are exploded without a shuffle. Large counts are split into chunks and repartitioned evenly
    first, since the rows of a duplicated key tend to share a partition and each expands into many rows.
    """

    def explode_range(start: Column, stop: Column, step: int = 1) -> Column:
        return explode(sequence(start.cast("bigint"), stop, lit(step).cast("bigint")))

    spark, count = df.sparkSession, col(COPIES)
    # Set the partition count explicitly, or adaptive execution would coalesce the chunks based on their byte size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    local_copies_df = df.where(count <= _MAX_LOCAL_COPIES).withColumn(
        "_copy", explode_range(lit(1), count)
    )
    chunks_df = df.where(count > _MAX_LOCAL_COPIES).withColumn(
        "_start", explode_range(lit(1), count, _MAX_COPIES_PER_CHUNK)
    )
    copy_index = explode_range(
        col("_start"), least(col("_start") + (_MAX_COPIES_PER_CHUNK - 1), count)
    )
    return local_copies_df.unionByName(
        chunks_df.repartition(num_partitions)
        .withColumn("_copy", copy_index)
        .drop("_start")
    ).drop(COPIES, "_copy")
