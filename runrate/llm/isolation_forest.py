"""Isolation forests (Liu, Ting and Zhou, ICDM 2008): outliers take fewer random splits to isolate than inliers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_POINT_BATCH_SIZE = 256


def expected_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one row per tree, in binary heap layout: node ``i`` has children ``2i`` and ``2i + 1``.

    A point goes right if its ``feature`` value exceeds the ``cut`` threshold. Thresholds at and below a leaf are
    infinite, so every traversal has the same depth and ends at a node that holds the leaf's ``path_length``.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    height: int
    usual_length: float

    @staticmethod
    def grow(
        points: np.ndarray, num_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = math.ceil(math.log2(max(sample_size, 1)))
        shape = num_trees, 2 << height
        forest = IsolationForest(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            height,
            expected_path_length(sample_size),
        )
        for tree in range(num_trees):
            forest._split(
                tree,
                1,
                0,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 (inlier) to 1 (outlier); all 0.5 if fitted on fewer than two points."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        batches = np.array_split(points, 1 + len(points) // _POINT_BATCH_SIZE)
        return np.exp2(
            -np.concatenate([self._mean_path_length(batch) for batch in batches])
            / self.usual_length
        )

    def _mean_path_length(self, points: np.ndarray) -> np.ndarray:
        num_trees, nodes_per_tree = self.cut.shape
        tree_offsets = nodes_per_tree * np.arange(num_trees)
        nodes = np.ones((len(points), num_trees), np.int64)
        for _ in range(self.height):
            values = np.take_along_axis(
                points, self.feature.take(tree_offsets + nodes), axis=1
            )
            nodes = 2 * nodes + (values > self.cut.take(tree_offsets + nodes))
        return self.path_length.take(tree_offsets + nodes).mean(axis=1)

    def _split(
        self,
        tree: int,
        node: int,
        depth: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            self.path_length[tree, node << self.height - depth] = (
                depth + expected_path_length(len(points))
            )
            return
        feature = self.feature[tree, node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        values = points[:, feature]
        threshold = self.cut[tree, node] = rng.uniform(values.min(), values.max())
        self._split(tree, 2 * node, depth + 1, points[values <= threshold], rng)
        self._split(tree, 2 * node + 1, depth + 1, points[values > threshold], rng)
