"""Exact ranks, running totals and quantiles without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from runrate.operators.counted import COPIES, count_by
from runrate.operators.frames import join_groups
from runrate.sources.scratch import materialize


def with_global_rank(
    df: DataFrame, order: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add each row's rank in a total order (``place``), and the ``running_total`` and ``grand_total`` of an amount.

    Rows are range-partitioned and ranked within each partition, then offset using one row of totals
    per partition. The partitioned data is materialized because Spark would choose different range
    boundaries on each recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy("_block").agg(
        count("*").alias("_rows"), F.sum(amount_col).alias("_amount")
    )
    running_window = Window.orderBy("_block")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partition_totals_df.select(
        "_block",
        (F.sum("_rows").over(running_window) - col("_rows")).alias("_rows_before"),
        (F.sum("_amount").over(running_window) - col("_amount")).alias(
            "_amount_before"
        ),
        F.sum("_amount").over(unbounded_window).alias("grand_total"),
    )
    partition_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, "_block").select(
        *df.columns,
        (col("_rows_before") + row_number().over(partition_window)).alias("place"),
        (col("_amount_before") + F.sum(amount_col).over(partition_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def with_cumulative_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket_width: int | None = None,
) -> DataFrame:
    """Add ``group_size`` and each value's cumulative row count, ``at_or_below``, to a counted DataFrame.

    Values with unbounded cardinality need a ``bucket_width``. Counts are then accumulated within buckets
    and offset by the sizes of the preceding buckets, which spreads each group over many tasks.
    """
    group_window = Window.partitionBy(*group_cols)
    if bucket_width is None:
        cumulative_count = F.sum(COPIES).over(group_window.orderBy(value_col))
        return counts_df.withColumns(
            {
                "group_size": F.sum(COPIES).over(group_window),
                "at_or_below": cumulative_count,
            }
        )
    bucketed_df = counts_df.withColumn("_band", floor(col(value_col) / bucket_width))
    offsets_df = count_by(bucketed_df, *group_cols, "_band").select(
        *group_cols,
        "_band",
        (F.sum(COPIES).over(group_window.orderBy("_band")) - col(COPIES)).alias(
            "_below_band"
        ),
        F.sum(COPIES).over(group_window).alias("group_size"),
    )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    return (
        join_groups(bucketed_df, offsets_df, [*group_cols, "_band"])
        .withColumn(
            "at_or_below", col("_below_band") + F.sum(COPIES).over(bucket_window)
        )
        .drop("_band", "_below_band")
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` percent of rows at or below it.

    Apply it to the output of ``with_cumulative_counts``.
    """
    return F.min(
        when(col("at_or_below") * 100 >= col("group_size") * percent, col(value_col))
    )
