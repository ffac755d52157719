"""Encode full texts as token ids, using a ``tokenizers`` definition file."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from runrate.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    lookup_sorted,
)
from runrate.llm.texts import TextBuffer

_WORD_CACHE_SIZE = 2_000_000
_PROBE_TEXT = "It's 42  small\tWords,\nall  told ."


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. They are then cached
    and only cache misses are tokenized, which is several times faster. Other tokenizers get the full texts.
    """

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._by_word = np.array_equal(
            self._ask([_PROBE_TEXT])[0], self._ask(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        if not self._by_word:
            return self._ask(column.fill_null("").to_pylist())
        if len(self._hashes) > self._remembered_words:
            self._forget()
        texts = TextBuffer(column)
        words = texts.words()
        hashes = texts.hashes(words.starts, words.lengths)
        unique_indices, inverse_indices = distinct(hashes)
        entries = lookup_sorted(self._hashes, self._entries, hashes[unique_indices])
        cache_misses = unique_indices[entries == 0]
        spans = zip(
            words.starts[cache_misses].tolist(),
            (words.starts + words.lengths)[cache_misses].tolist(),
            strict=True,
        )
        entries[entries == 0] = self._learn(
            hashes[cache_misses],
            [texts.raw[start:end].decode(errors="replace") for start, end in spans],
        )
        starts = self._ends[entries - 1]
        counts = (self._ends[entries] - starts)[inverse_indices]
        return self._ids[concat_ranges(starts[inverse_indices], counts)].astype(
            "<u4"
        ), np.diff(lengths_to_offsets(counts)[words.offsets])

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), 256):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )

    def _learn(self, sorted_hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Tokenize and cache new words, and return their one-based cache entry indices."""
        ids, counts = self._ask(words)
        entries = len(self._ends) + np.arange(len(words))
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._entries = np.insert(self._entries, insert_positions, entries)
        self._ends = np.concatenate(
            [self._ends, len(self._ids) + np.cumsum(counts)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids], dtype=self._ids.dtype)
        return entries

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ends, self._ids = np.zeros(1, np.int32), np.zeros(0, self._id_type)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so that its word cache is reused across tasks."""
    # Spark allocates one core per task, so tokenizer threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
