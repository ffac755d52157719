"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is centred on the global centroid, randomly rotated and quantized to its sign bits.
Together with two scalars, the signs give an unbiased estimate of any inner product and an error bound.
Only vectors whose upper bound reaches a query's best exact scores are then rescored exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from runrate.llm.arrays import to_binary_array, flatten
from runrate.llm.frames import choose_num_partitions, table_maker
from runrate.llm.workers import add_library_to_worker_path
from runrate.sources.scratch import materialize

_CODE_SCHEMA = "code binary, scale double, error double"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Limit on the estimates, or vector components for exact scoring, that a task holds in memory at once.
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer. ``centre`` is the centroid; ``rotation`` has orthonormal rows and a column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @staticmethod
    def around(centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer. Short vectors are rotated into ``min_bits`` dimensions to tighten the error bounds."""
        num_bits = 8 * math.ceil(max(len(centre), min_bits) / 8)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        )
        return Quantizer(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, debiasing scale factor and standard error for a unit-norm query."""
        rotated = (vectors - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        error = np.sqrt(
            np.maximum(num_bits * np.square(scale) - squared_norms, 0) / (num_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scale, error

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of every query with every encoded vector."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        dot_products = (queries / norms @ self.rotation).astype(np.float32) @ signs.T
        return dot_products * scale * norms + (queries @ self.centre)[:, None]


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    """Unpack bits to +1 and -1, so that a batch of queries can be scored in one matrix multiplication."""
    return np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """An index of ``size`` vectors. ``rows`` has ``vec_id``, ``embedding``, ``code``, ``scale`` and ``error``."""

    rows: DataFrame
    size: int
    quantizer: Quantizer

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        confidence: float = 2.5,
        block_cells: int = 1 << 21,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Self-matches are excluded, scores are exact, and ties go to the smaller id. A neighbour is missed only if its
        score is underestimated by more than ``confidence`` standard errors. Query blocks are cross-joined with index
        blocks, each of about ``block_cells`` components. Queries are validated and deduplicated as in ``build_index``.
        """
        quantizer = self.quantizer
        as_table = table_maker(_MATCH_SCHEMA)
        queries = materialize(
            _deduplicate_vectors(_filter_valid_vectors(queries), len(quantizer.centre))
        )
        rows_per_block = max(block_cells // quantizer.rotation.shape[1], 1)
        num_index_blocks = math.ceil(max(self.size, 1) / rows_per_block)
        num_tiles = choose_num_partitions(
            queries.sparkSession, queries.count() * num_index_blocks, rows_per_block
        )
        num_query_blocks = math.ceil(num_tiles / num_index_blocks)

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            df = df.withColumn(
                block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
            )
            df = df.withColumn(
                other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            return df.groupBy("query_block", "index_block")

        def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            batch_size = max(_MAX_BATCH_ELEMENTS // max(len(index_rows), 1), 1)
            results = [as_table({"query_id": [], "vec_id": [], "score": []})]
            if len(index_rows):
                block = _IndexBlock(index_rows, quantizer)
                for start in range(0, len(query_rows), batch_size):
                    results.append(
                        as_table(
                            block.nearest(
                                query_rows[start : start + batch_size], k, confidence
                            )
                        )
                    )
            return pa.concat_tables(results)

        matches = (
            group_by_tile(
                queries,
                "query_block",
                num_query_blocks,
                "index_block",
                num_index_blocks,
            )
            .cogroup(
                group_by_tile(
                    self.rows,
                    "index_block",
                    num_index_blocks,
                    "query_block",
                    num_query_blocks,
                )
            )
            .applyInArrow(search_tile, _MATCH_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def build_index(
    vectors: DataFrame, *, min_bits: int = 256, seed: int = 0
) -> BinaryQuantizedIndex:
    """Quantize each ``embedding`` and index it by ``vec_id``. Other columns are ignored.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite
    component, or does not have the most common dimension. For duplicate ids, the lexicographically largest
    vector is kept. Searching an empty index returns no rows.
    """
    add_library_to_worker_path(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    mode_row = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dim = mode_row["length"] if mode_row else 1
    components = valid_vectors.where(F.size("embedding") == dim).select(
        posexplode("embedding")
    )
    means = dict(components.groupBy("pos").agg(avg("col").cast("float")).collect())
    quantizer = Quantizer.around(
        np.array([means.get(pos, 0.0) for pos in range(dim)]), min_bits, seed
    )
    as_table = table_maker(_CODE_SCHEMA)

    @arrow_udf(_CODE_SCHEMA)
    def encode(embeddings: pa.Array) -> pa.Array:
        codes, scale, error = quantizer.encode(
            _to_matrix(pa.chunked_array([embeddings]))
        )
        packed = to_binary_array(
            codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
        )
        return (
            as_table({"code": packed, "scale": scale, "error": error})
            .to_struct_array()
            .combine_chunks()
        )

    rows = materialize(
        _deduplicate_vectors(valid_vectors, dim).select(
            "*", inline(array(encode("embedding")))
        )
    )
    return BinaryQuantizedIndex(rows, rows.count(), quantizer)


class _IndexBlock:
    def __init__(self, rows: pa.Table, quantizer: Quantizer):
        self._quantizer = quantizer
        self._ids, self._scale, self._error = (
            rows[name].to_numpy() for name in ("vec_id", "scale", "error")
        )
        self._signs = unpack_signs(
            np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
                len(rows), -1
            )
        )
        self._vectors = _to_matrix(rows["embedding"])

    def nearest(
        self, query_rows: pa.Table, k: int, confidence: float
    ) -> dict[str, np.ndarray]:
        """Score the top candidates exactly to get a top-k cutoff, then every vector whose upper bound reaches it."""
        query_ids = query_rows["vec_id"].to_numpy()
        queries = _to_matrix(query_rows["embedding"])
        upper_bounds = self._quantizer.estimate(queries, self._signs, self._scale)
        upper_bounds += np.outer(
            confidence * np.linalg.norm(queries, axis=1), self._error
        )
        is_candidate = query_ids[:, None] != self._ids
        if len(self._ids) > 3 * k:
            upper_bounds[~is_candidate] = -np.inf
            top_candidates = np.argpartition(upper_bounds, -3 * k, axis=1)[:, -3 * k :]
            scores = self._exact(
                queries,
                np.repeat(np.arange(len(queries)), 3 * k),
                top_candidates.ravel(),
            )
            cutoffs = np.sort(scores.reshape(top_candidates.shape), axis=1)[:, [-k]]
            # Also score vectors that tie with a top candidate, so that ties go to the smaller id.
            is_candidate &= upper_bounds >= np.minimum(
                cutoffs, np.take_along_axis(upper_bounds, top_candidates[:, :1], axis=1)
            )
        query_indices, vector_indices = np.nonzero(is_candidate)
        scores = self._exact(queries, query_indices, vector_indices)
        order = np.lexsort((self._ids[vector_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        return {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": self._ids[vector_indices[top_k]],
            "score": scores[top_k],
        }

    def _exact(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        num_batches = 1 + len(query_indices) * queries.shape[1] // _MAX_BATCH_ELEMENTS
        batches = zip(
            np.array_split(query_indices, num_batches),
            np.array_split(vector_indices, num_batches),
            strict=True,
        )
        return np.concatenate(
            [
                (queries[left] * self._vectors[right]).sum(axis=1)
                for left, right in batches
            ]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda component: component != 0
    )
    rows = vectors.select(col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )
    return rows.where(col("vec_id").isNotNull() & is_valid)


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    return (
        vectors.where(F.size("embedding") == dim)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return flatten(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
