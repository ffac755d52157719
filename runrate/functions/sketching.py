"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
SKETCH_PRECISION = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_PRECISION)
