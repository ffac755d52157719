"""Select and sort one document block's suffixes for a sparse suffix array.

Every window of the minimum match length has an anchor, its minimizer: the position in its first half
with the lowest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Identical windows have the same anchor offset, so it is enough to sort the suffixes that start at
anchors (about one in fourteen) and store a few bytes of left context (``lead_ins``) with each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from runrate.llm.exchange import assign_receivers
from runrate.llm.texts import TextBuffer

# The byte range of a span that also occurs in an earlier document, relative to the start of the span.
COVERAGE_DTYPE = np.dtype([("start", "u2"), ("end", "u2")])
NOT_COVERED = np.array((np.iinfo(np.uint16).max, 0), COVERAGE_DTYPE)

_WINDOW_BATCH_SIZE = 1 << 15


class AnchoredSpans(NamedTuple):
    """Runs of windows that share an anchor. Each spans ``[start, end)`` and its suffix begins at ``anchor``.

    Spans that may contain identical windows have the same ``key``.
    """

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    doc_id: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray) -> AnchoredSpans:
        """Return the spans selected by an index array or boolean mask."""
        return AnchoredSpans(*(column[indexer] for column in self))


def find_anchored_spans(
    texts: TextBuffer, doc_ids: np.ndarray, window_size: int
) -> AnchoredSpans:
    """Group each text's windows into spans, keyed by a hash of the half window starting at the anchor."""
    key_bytes = (window_size + 1) // 2
    num_candidates = window_size - key_bytes + 1
    anchors = np.full(len(texts.data), -1, np.int32)
    for batch_start in range(0, len(anchors) - window_size, _WINDOW_BATCH_SIZE):
        prefixes = texts.eight_bytes_at[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + num_candidates - 1
        ] << 8 * max(8 - key_bytes, 0)
        minimizers = (prefixes * GOLDEN_GAMMA) >> 32 << 32 | np.arange(
            batch_start, batch_start + len(prefixes), dtype=np.uint64
        )
        num_compared = 1
        while num_compared < num_candidates:
            step = min(num_compared, num_candidates - num_compared)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            num_compared = num_compared + step
        anchors[batch_start : batch_start + len(minimizers)] = minimizers.astype(
            np.uint32
        )
    partial_window_counts = np.minimum(texts.lengths + 1, window_size)
    anchors[
        concat_ranges(texts.offsets[1:] - partial_window_counts, partial_window_counts)
    ] = -1
    run_starts = np.flatnonzero(is_run_start(anchors))
    valid_runs = np.flatnonzero(anchors[run_starts] >= 0)
    start = run_starts[valid_runs]
    anchor = anchors[run_starts[valid_runs]].astype(np.int64)
    span_doc_ids = np.repeat(doc_ids, np.diff(np.searchsorted(start, texts.offsets)))
    keys = texts.hashes(anchor, np.full(len(valid_runs), key_bytes))
    return AnchoredSpans(
        start, anchor, run_starts[valid_runs + 1] - 1 + window_size, span_doc_ids, keys
    )


def to_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per string, zero-padded to ``width`` bytes."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def build_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Build a composite binary sort key per row from byte matrices and numeric columns, in argument order."""
    matrix = np.hstack(
        [
            part if part.ndim == 2 else part.astype(">u4")[:, None].view(np.uint8)
            for part in parts
        ]
    )
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each padded string and its predecessor."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


class SortedSuffixes:
    """A block's deduplicated spans, sorted by receiver and suffix. Each keeps the smallest ``doc_id`` of its copies."""

    def __init__(
        self,
        texts: TextBuffer,
        spans: AnchoredSpans,
        window_size: int,
        num_receivers: int,
    ):
        suffix_lengths = spans.end - spans.anchor
        context_lengths = spans.anchor - spans.start
        suffixes = to_padded_rows(texts.data, spans.anchor, suffix_lengths, window_size)
        left_contexts = to_padded_rows(
            texts.data[::-1],
            len(texts.data) - spans.anchor,
            context_lengths,
            window_size // 2 + 1,
        )
        receiver_ids = assign_receivers(spans.key, num_receivers)
        sort_keys = build_sort_keys(
            receiver_ids, suffixes, suffix_lengths, left_contexts, context_lengths
        )
        order = np.argsort(sort_keys, kind="stable")
        is_group_start = is_run_start(sort_keys[order])
        unique_indices = order[is_group_start]
        min_doc_ids = np.minimum.reduceat(
            spans.doc_id[order], np.flatnonzero(is_group_start)
        )
        self.distinct = spans.take(unique_indices)._replace(doc_id=min_doc_ids)
        self.receivers = receiver_ids[unique_indices]
        self.suffixes = suffixes[unique_indices]
        self.lead_ins = left_contexts[unique_indices]
        self._all = spans
        self._ranks = np.empty(len(order), np.int64)
        self._ranks[order] = np.cumsum(is_group_start) - 1

    def cover_all(self, coverage: np.ndarray) -> np.ndarray:
        """Expand coverage from the distinct spans to all spans. Duplicates in later documents are fully covered."""
        coverage = coverage.take(self._ranks)
        is_duplicate = self._all.doc_id > self.distinct.doc_id[self._ranks]
        coverage["start"][is_duplicate], coverage["end"][is_duplicate] = (
            0,
            (self._all.end - self._all.start)[is_duplicate],
        )
        return coverage


class BlockSuffixes:
    """The suffixes a block sends to the merge tasks, and the mapping from merge results back to its bytes.

    Spans whose key is unique in the corpus cannot match and are filtered out beforehand. Spans with a hot
    key would skew one task, so they are split into one suffix per window, keyed by a hash of the full
    window. This spreads them across tasks, and each distinct window is still sent only once per block.
    """

    def __init__(
        self,
        texts: TextBuffer,
        spans: AnchoredSpans,
        hot_keys: np.ndarray,
        window_size: int,
        num_receivers: int,
    ):
        self._size = len(texts.data)
        self._starts = spans.start
        self._whole = SortedSuffixes(texts, spans, window_size, num_receivers)
        distinct_spans = self._whole.distinct
        is_hot = np.isin(distinct_spans.key, hot_keys)
        self._pieces = np.where(
            is_hot, distinct_spans.end - distinct_spans.start - window_size + 1, 1
        )
        self._shifts = concat_ranges(0, self._pieces)
        subspans = distinct_spans.take(lengths_to_parent_indices(self._pieces))
        is_split = np.repeat(is_hot, self._pieces)
        starts = (subspans.start + self._shifts)[is_split]
        subspans.start[is_split], subspans.anchor[is_split], subspans.end[is_split] = (
            starts,
            starts,
            starts + window_size,
        )
        subspans.key[is_split] = texts.hashes(starts, np.full(len(starts), window_size))
        self.sent = SortedSuffixes(texts, subspans, window_size, num_receivers)

    def covered_bytes(self, merge_results: np.ndarray) -> np.ndarray:
        """Return a mask of the block's bytes that fall in a window also found in an earlier document."""
        subspan_coverage = self.sent.cover_all(merge_results)
        shifts = np.where(subspan_coverage["end"] > 0, self._shifts, 0)
        subspan_offsets = lengths_to_offsets(self._pieces)[:-1]
        # All windows of a span overlap, so the covered ones form one contiguous range.
        span_coverage = np.empty(len(subspan_offsets), COVERAGE_DTYPE)
        span_coverage["start"] = np.minimum.reduceat(
            subspan_coverage["start"] + shifts, subspan_offsets
        )
        span_coverage["end"] = np.maximum.reduceat(
            subspan_coverage["end"] + shifts, subspan_offsets
        )
        coverage = self._whole.cover_all(span_coverage)
        is_covered = coverage["end"] > 0
        max_ends = np.zeros(self._size, np.int32)
        ends = (self._starts + coverage["end"])[is_covered].astype(np.int32)
        np.maximum.at(max_ends, (self._starts + coverage["start"])[is_covered], ends)
        return np.maximum.accumulate(max_ends) > np.arange(self._size, dtype=np.int32)
