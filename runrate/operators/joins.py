"""Equi-joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from runrate.operators.sizes import get_broadcast_threshold, is_broadcastable
from runrate.operators.skew import find_hot_keys

_SALT = "_salt"
_BYTES_PER_BLOOM_WORD = 16


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None
) -> DataFrame:
    """Join ``left_df``, which may have hot keys, to ``right_df``, which has few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; null keys never match. Spark
    broadcasts ``right_df`` if it is small. Otherwise, hot keys are salted and their right-side
    matches are replicated to every salt bucket. ``probe`` is a DataFrame with roughly the same key
    frequencies as ``left_df`` that is cheaper to scan for hot keys.
    """
    hot_keys = (
        None
        if is_broadcastable(right_df)
        else find_hot_keys(left_df if probe is None else probe, keys)
    )
    if hot_keys is None:
        joined_df = left_df.join(right_df, list(keys), how)
    else:
        # Salt by partition ID, which spreads even identical rows and is stable across task retries.
        salt = when(
            hot_keys.matches, pmod(spark_partition_id(), lit(hot_keys.pieces))
        ).otherwise(0)
        all_salts = sequence(
            lit(0), when(hot_keys.matches, hot_keys.pieces - 1).otherwise(0)
        )
        replicated_df = right_df.withColumn(_SALT, explode(all_salts))
        joined_df = (
            left_df.withColumn(_SALT, salt)
            .join(replicated_df, [*keys, _SALT], how)
            .drop(_SALT)
        )
    return joined_df.select(*dict.fromkeys([*left_df.columns, *joined_df.columns]))


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key exists in ``right_df``."""
    return skew_aware_join(
        left_df, right_df.select(*keys).distinct(), keys, "left_semi"
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, including all rows with a null key column."""
    return skew_aware_join(
        left_df, right_df.select(*keys).distinct(), keys, "left_anti"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large DataFrame, without shuffling it, into rows whose key may be in ``keys_df`` and all other rows.

    The Bloom filter is a table of 64-bit words sized to fit the broadcast threshold. False positives in the
    first result increase with the number of keys; the second result never contains a match.
    """
    num_words = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_BLOOM_WORD
    if num_words < 1:
        return df, df.limit(0)
    fingerprint = xxhash64(*keys)
    word_index = pmod(fingerprint, lit(num_words))
    mask = (
        _single_bit_mask(fingerprint, 46)
        .bitwiseOR(_single_bit_mask(fingerprint, 52))
        .bitwiseOR(_single_bit_mask(fingerprint, 58))
    )
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _single_bit_mask(fingerprint: Column, bit_offset: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the six fingerprint bits starting at ``bit_offset``."""
    bit_index = shiftrightunsigned(fingerprint, bit_offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
