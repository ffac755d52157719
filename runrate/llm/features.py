"""Sparse matrices of hashed text features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runrate.llm.arrays import (
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def count(packed_keys: np.ndarray, num_rows: int, feature_bits: int) -> SparseRows:
        """Build a count matrix from occurrences encoded as ``row << feature_bits | feature``."""
        packed_keys = np.sort(packed_keys)
        run_starts = np.flatnonzero(is_run_start(packed_keys))
        counts = np.diff(run_starts, append=len(packed_keys))
        packed_keys = packed_keys[run_starts].astype(np.int64)
        return SparseRows(
            packed_keys & (1 << feature_bits) - 1,
            counts,
            np.searchsorted(packed_keys, np.arange(num_rows + 1) << feature_bits),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of stored features in each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` (one per stored entry) within each row."""
        sums = np.zeros(len(self.offsets) - 1)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty]
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        return self.row_sums(weights.take(self.features) * self.values)

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.features,
            row_weights[lengths_to_parent_indices(self.lengths)] * self.values,
            num_features,
        )

    def as_lists(self, entry_values: np.ndarray) -> pa.Array:
        """Convert ``entry_values`` (one per stored entry) to an Arrow array with one list per row."""
        return to_list_array(entry_values, self.offsets)
