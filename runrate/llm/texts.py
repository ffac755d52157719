"""Contiguous byte buffers for vectorised word splitting and hashing over batches of texts."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from runrate.llm.frames import table_maker, with_struct_fields
from runrate.llm.workers import release_memory, add_library_to_worker_path

_CHUNK_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in text order. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of spans per text."""
        return np.diff(self.offsets)


class TextBuffer:
    """Concatenated, newline-terminated UTF-8 texts. Nulls are treated as empty; ``lower`` affects ASCII only."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, *, lower: bool = False):
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = lengths_to_offsets(self.lengths + 1)
        joined = b"\n".join([*texts, b" " * 8])
        self.raw = joined.lower() if lower else joined
        self.data = np.frombuffer(self.raw, np.uint8, self.offsets[-1])
        self.eight_bytes_at = np.ndarray(len(self.data), "<u8", self.raw, strides=(1,))

    def __len__(self) -> int:
        return len(self.lengths)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that occur in ``characters``."""
        table = bytes(value in characters for value in range(256))
        return np.frombuffer(self.raw.translate(table), bool, len(self.data))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude each text's newline terminator."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        return Spans(
            starts, boundaries[1::2] - starts, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(self.in_word())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        hashes = mix64(
            self.eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = self.eight_bytes_at[
            np.repeat(starts[long_spans], tail_block_counts) + block_offsets
        ]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(lengths[long_spans], tail_block_counts) - block_offsets, 8
            )
        ]
        tail_blocks = mix64(mix64(tail_blocks) + block_offsets.astype(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    def word_windows(
        self, words: Spans, ngram_size: int, counts: np.ndarray
    ) -> np.ndarray:
        """Hash the first ``counts`` word n-grams of each text. N-grams that run past the text's end are zero-padded."""
        padded_offsets = lengths_to_offsets(words.counts + ngram_size)
        padded_hashes = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = self.hashes(
            words.starts, words.lengths
        )
        ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
        return mix64(ngram_hashes[concat_ranges(padded_offsets[:-1], counts)])


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``chunk_bytes`` to bound task memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    chunk_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes from ``text``, overwriting existing ones of the same name."""
    add_library_to_worker_path(docs.sparkSession)
    make_table = table_maker(schema)

    @arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        tables = [make_table(metrics_fn(texts[chunk])) for chunk in iter_chunks(texts)]
        release_memory()
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    return with_struct_fields(docs, compute_metrics("text"), schema)
