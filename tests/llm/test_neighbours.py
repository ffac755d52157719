"""Tests for one-bit quantization against exact inner products, and nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from runrate.llm.inputs import CORPUS_SCHEMAS
from runrate.llm.neighbours import Quantizer, build_index, unpack_signs
from runrate.sources.literals import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_rows


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, CORPUS_SCHEMAS["embeddings"])


def test_estimates_are_unbiased_and_match_predicted_standard_error():
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(2000, 50)) * rng.uniform(0.2, 5, (2000, 1))
    queries = rng.normal(size=(50, 50))
    quantizer = Quantizer.around(vectors.mean(axis=0), 128, seed=1)
    codes, scale, error = quantizer.encode(vectors)
    residuals = (
        quantizer.estimate(queries, unpack_signs(codes), scale) - queries @ vectors.T
    )
    z_scores = residuals / np.outer(np.linalg.norm(queries, axis=1), error)
    assert codes.shape == (2000, 16)
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.05)


@pytest.mark.parametrize("block_cells", [1 << 21, 1 << 17])
def test_search_has_high_recall_and_exact_scores(spark, block_cells):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(4000, 48)) * rng.uniform(0.5, 2, (4000, 1))).astype(
        np.float32
    )
    vectors = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    results = (
        build_index(vectors)
        .search(vectors.where("vec_id < 200"), 10, block_cells=block_cells)
        .collect()
    )
    exact = matrix[:200].astype(float) @ matrix.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    nearest = np.argsort(-exact, axis=1)[:, :10]
    assert len(results) == 2000
    assert np.mean([row.vec_id in nearest[row.query_id] for row in results]) >= 0.98
    assert [row.score for row in results] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in results], rel=1e-12
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = make_embeddings_df(
        spark,
        [(vec_id, [1.0, 2.0] if vec_id % 3 else [-1.0, 0.5]) for vec_id in range(300)],
    )
    results = build_index(vectors).search(vectors.where("vec_id = 2"), 3)
    assert collect_rows(results) == [(2, 1, 1, 5.0), (2, 2, 4, 5.0), (2, 3, 5, 5.0)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate([[1.0, 0.0], [-2.0, 1.0], [3.0, 3.0], *invalid_vectors]),
        (None, [9.0, 9.0]),
        (2, [3.0, 3.0]),
    ]
    vectors = with_conflicting_columns(make_embeddings_df(spark, rows))
    results = build_index(vectors).search(vectors.where("vec_id NOT IN (1, 2)"), 20)
    assert collect_rows(results) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]
