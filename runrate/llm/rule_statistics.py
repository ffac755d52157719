"""Statistics used by the quality rules, computed over the full text of each document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_parent_indices,
    concat_ranges,
)
from runrate.llm.texts import Spans, TextBuffer, with_text_metrics

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_symbol_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns for ``text`` and a flag for failing the fixed length or repetition rule.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: total code points in those words.
    - ``n_symbols``: characters in ``SYMBOLS``; ``n_symbol_words``: words containing at least one.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.

    All counts are 0 for a null or empty text. Rows are processed independently. The new columns overwrite
    existing columns of the same name, and all other columns pass through.
    """
    return with_text_metrics(docs, count_texts, COUNTS_SCHEMA).withColumn(
        "base_failed", fails_fixed_rules()
    )


def fails_fixed_rules() -> Column:
    """Return a predicate on the counts: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent repeated."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` statistics for each text in an Arrow array."""
    texts = TextBuffer(column)
    word_mask = texts.in_word()
    words = texts.runs(word_mask)
    symbol_positions = np.flatnonzero(texts.among(SYMBOLS))
    symbol_word_indices = np.unique(
        np.searchsorted(words.starts, symbol_positions, side="right") - 1
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(word_mask & (texts.data & 0xC0 != 0x80)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_symbol_words": np.diff(np.searchsorted(symbol_word_indices, words.offsets)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_lines(texts: TextBuffer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    doc_indices = lengths_to_parent_indices(lines.counts)[has_word]
    unique_indices, _ = distinct(
        texts.hashes(lines.starts[has_word], lines.lengths[has_word])
        + doc_indices.astype("u8") * GOLDEN_GAMMA
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        doc_indices[unique_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    n_trigrams = np.maximum(words.counts - 2, 0)
    _, inverse = distinct(
        texts.word_windows(words, 3, n_trigrams)
        + lengths_to_parent_indices(n_trigrams).astype("u8") * GOLDEN_GAMMA
    )
    repeat_starts = concat_ranges(words.offsets[:-1], n_trigrams)[
        np.bincount(inverse)[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.offsets))
