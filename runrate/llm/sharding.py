"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each column is quantised into buckets with roughly equal row counts. The curve preserves locality, so
adjacent cells on the curve are close in every column, and each shard is a contiguous range of it.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from runrate.concurrency import run_concurrently
from runrate.llm.arrays import lengths_to_offsets
from runrate.llm.frames import columns_except
from runrate.llm.workers import add_library_to_worker_path
from runrate.operators.ranking import with_global_rank

_KEY_BITS = 63
_RANGES_PER_TASK = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code. Decode it by XORing each bit with the previous index bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    key: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the gapless zero-based row number within the shard.

    Shard sizes differ by at most one row. Shard boundaries are computed from ``dimensions`` and ``key``
    only, so the other columns, including long texts, are shuffled once.

    Nulls sort first in each dimension. Ties within a cell are broken by a hash of the key, so shards
    stay balanced under skew. Duplicate rows and null keys each get their own slot. With fewer rows
    than shards, some shards are empty. The three new columns overwrite existing ones of the same name.
    """
    index_bits = bits * len(dimensions)
    if shards < 1 or not 0 < index_bits <= 40:
        raise ValueError(
            "there must be a shard, and the dimensions must take from 1 to 40 bits together"
        )
    spark = rows.sparkSession
    add_library_to_worker_path(spark)
    tiebreak_bits = _KEY_BITS - index_bits

    @arrow_udf("long")
    def curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(len(cells), -1), bits)
        )

    cells = run_concurrently(
        spark, *(partial(_quantize_dimension, rows, name, bits) for name in dimensions)
    )
    sort_key = shiftleft(
        curve_index(array(*cells)), tiebreak_bits
    ) + shiftrightunsigned(xxhash64(key), 64 - tiebreak_bits)
    payload = struct(*columns_except(rows, "curve_index", "shard", "slot"))
    numbered_df, total_rows = _with_global_row_number(
        rows.select(
            sort_key.alias("order"), col(key).alias("key"), payload.alias("row")
        )
    )
    shard = expr(f"place * {shards} DIV {max(total_rows, 1)}")
    return numbered_df.withColumn("shard", shard).select(
        "row.*",
        shiftright("order", tiebreak_bits).alias("curve_index"),
        col("shard").cast("int"),
        expr(f"place - (shard * {total_rows} + {shards - 1}) DIV {shards}").alias(
            "slot"
        ),
    )


def compute_shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max statistics, for shard pruning."""
    min_max_cols = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Multiple tasks write each shard, in curve order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _quantize_dimension(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a cell coordinate: its midpoint percentile rank, quantised to ``bits`` bits."""
    counts_df = (
        rows.groupBy(col(dimension).alias("value"))
        .count()
        .where(col("value").isNotNull())
    )
    mid_percentile = (col("running_total") - col("count") / 2) / col("grand_total")
    ranked_df = with_global_rank(counts_df, [col("value")], "count")
    cells = sorted(
        ranked_df.groupBy(floor(mid_percentile * (1 << bits)))
        .agg(F.min("value"))
        .collect()
    )
    if not cells:
        return lit(0)
    lower_bounds = lit([value for _, value in cells])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= col(dimension), index + step
        ).otherwise(index)

    steps = lit([1 << level for level in range(bits, -1, -1)])
    return get(
        lit([0, *(cell for cell, _ in cells)]),
        aggregate(steps, lit(0), binary_search_step),
    )


def _with_global_row_number(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based global row number by ``order``, using per-range offsets. Also return the row count."""
    # Set the partition count explicitly: AQE would size the ranges by the narrow keys rather than the full rows.
    num_ranges = _RANGES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = (
        rows.select("order")
        .repartitionByRange(num_ranges, "order")
        .groupBy(spark_partition_id().alias("range"))
    )
    range_stats = sorted(ranges.agg(F.min("order"), count("*")).drop("range").collect())
    lower_bounds = np.array([bound for bound, _ in range_stats], np.int64)
    offsets = lengths_to_offsets([size for _, size in range_stats])

    @arrow_udf("long")
    def get_range_offset(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            offsets[
                np.searchsorted(lower_bounds, sort_keys.to_numpy(), side="right") - 1
            ]
        )

    local_row_number = row_number().over(
        Window.partitionBy("before").orderBy("order", "key")
    )
    numbered_df = rows.withColumn("before", get_range_offset("order")).withColumn(
        "place", col("before") + local_row_number - 1
    )
    return numbered_df, int(offsets[-1])
