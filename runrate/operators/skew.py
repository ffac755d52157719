"""Data skew detection: find hot keys, which have too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from runrate.operators.frames import greatest_per_key
from runrate.operators.sizes import is_broadcastable

# A key is hot if its row count exceeds this setting. Only the MAX_HOT_KEYS most frequent hot keys are split.
HOT_KEY_SETTING = "spark.runrate.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 8192

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 200
_MAX_SALT_BUCKETS = 2 * MAX_HOT_KEYS


@dataclass(frozen=True)
class HotKeys:
    """``matches`` selects rows with a hot key; ``pieces`` is the number of buckets needed for normal-sized tasks."""

    matches: Column
    pieces: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> HotKeys | None:
    """Return the hot keys, which may include null, or ``None`` if there are none.

    ``threshold`` overrides the configured row limit per key, for example for wide rows.

    Scans the key columns once and counts a small sample, so the shuffle is negligible. A hot key is detected
    however small its share of the table. Sampling affects only how work is distributed, never the results.
    """
    if is_broadcastable(df):
        return None
    fingerprint = xxhash64(*keys)
    threshold = threshold or int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(threshold, _SAMPLED_ROWS)
    counts_df = (
        df.select(fingerprint.alias("key"))
        .sample(sample_threshold / threshold, seed=0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = dict(
        counts_df.where(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_key_counts:
        return None
    return HotKeys(
        fingerprint.isin(list(hot_key_counts)),
        min(
            math.ceil(2 * sum(hot_key_counts.values()) / sample_threshold),
            _MAX_SALT_BUCKETS,
        ),
    )


def pre_deduplicate_hot_keys(
    df: DataFrame, key: str, period_col: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate hot keys ahead of a shuffle by key when only the greatest row per key and period is needed.

    This limits each hot key to one row per period. Other keys have too few rows to justify the extra
    shuffle and pass through unchanged.
    """
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return df
    return df.where(~hot_keys.matches).unionByName(
        greatest_per_key(df.where(hot_keys.matches), [key, period_col], order)
    )
