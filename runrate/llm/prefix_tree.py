"""A prefix tree of token sets for batched Jaccard similarity search.

Each set is a sorted token array and therefore a path from the root. Non-branching chains are compressed
into a single edge. The search traverses each edge once for all remaining candidate probes, so sets with
a common prefix share the partial overlap counts for that prefix.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from runrate.llm.arrays import distinct, lengths_to_offsets, lengths_to_parent_indices

# Probes are pruned after each step along an edge. Steps start small because the first tokens eliminate most probes.
_FIRST_STEP, _LONGEST_STEP = 32, 1024


class TokenBitmapIndex:
    """An inverted index mapping each token to a bitmap of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.lengths = np.array([len(tokens) for tokens in sets], np.int64)
        tokens = np.concatenate(sets)
        set_indices = lengths_to_parent_indices(self.lengths)
        unique_indices, ranks = distinct(tokens)
        self._tokens = np.append(tokens[unique_indices], np.iinfo(np.int64).max)
        self._bits = np.zeros((len(self._tokens), (len(sets) + 7) // 8), np.uint8)
        byte, bit = np.divmod(set_indices, 8)
        np.add.at(
            self._bits.ravel(),
            ranks * self._bits.shape[1] + byte,
            (128 >> bit).astype(np.uint8),
        )
        self._entries, self._ends = (
            set_indices * len(self._tokens) + ranks,
            lengths_to_offsets(self.lengths)[1:],
        )

    def overlaps(self, tokens: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return the size of each selected set's intersection with ``tokens``."""
        rows = np.searchsorted(self._tokens, tokens)
        return np.unpackbits(
            self._bits[rows[self._tokens[rows] == tokens]], axis=1
        ).sum(axis=0, dtype=np.int32)[set_indices]

    def beyond(self, token: int, set_indices: np.ndarray) -> np.ndarray:
        """Count the tokens greater than ``token`` in each selected set."""
        rank = np.searchsorted(self._tokens[:-1], token, side="right")
        return self._ends[set_indices] - np.searchsorted(
            self._entries, set_indices * len(self._tokens) + rank
        )


class PrefixTree:
    """A prefix tree stored as lexicographically sorted sets, so each subtree is a contiguous range.

    A set's size may exceed its stored token count if tokens unique to that set were dropped.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._numbers = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes()
        )
        self._paths = [sets[i] for i in self._numbers]
        self._sizes, self._lengths = sizes[self._numbers], np.array(
            [len(path) for path in self._paths]
        )
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

    def search(
        self, probes: TokenBitmapIndex, probe_sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, matching probe indices)`` for each stored set that meets the threshold with any probe.

        A probe's overlap is bounded by its current overlap plus the smaller of its remaining length and that of
        the subtree's longest path. The probe is pruned when this upper bound is too low even for the subtree's
        smallest set. No tokens remain at a leaf, so the bound is exact there.
        """
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probe_sizes)),
                np.zeros(len(probe_sizes), np.int64),
            )
        ]
        while stack:
            lo, hi, depth, candidates, overlap = stack.pop()
            path = self._paths[lo]
            prefix_lengths = self._common[lo : hi - 1]
            branch_depth = prefix_lengths.min(initial=len(path))
            min_size = self._sizes[lo:hi].min()
            max_length = self._lengths[lo:hi].max()
            while len(candidates):
                next_depth = min(
                    branch_depth, depth + min(max(depth, _FIRST_STEP), _LONGEST_STEP)
                )
                overlap, depth = (
                    overlap + probes.overlaps(path[depth:next_depth], candidates),
                    next_depth,
                )
                remaining = (
                    probes.beyond(path[depth - 1], candidates)
                    if 0 < depth < max_length
                    else probes.lengths[candidates]
                )
                can_match = denominator * (
                    overlap + np.minimum(remaining, max_length - depth)
                ) >= numerator * (probe_sizes[candidates] + min_size)
                candidates, overlap = candidates[can_match], overlap[can_match]
                if depth == branch_depth:
                    break
            if len(candidates) and hi - lo == 1:
                yield self._numbers[lo], candidates
            elif len(candidates):
                child_bounds = [
                    lo,
                    *(lo + 1 + np.flatnonzero(prefix_lengths == branch_depth)),
                    hi,
                ]
                stack += [
                    (start, stop, depth, candidates, overlap)
                    for start, stop in pairwise(child_bounds)
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
