"""Connected components by randomised contraction.

Each iteration maps every node to a representative, the candidate with the smallest hash, and drops
the resulting self-loops. A node's candidates include at least its neighbours, so reseeding the hash
per iteration shrinks any graph by a constant factor in expectation: a chain of n nodes takes about
log n iterations, each on less data than the last. See Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020. Candidates also include all nodes reachable within one
Arrow batch of edges, which avoids a long tail of nearly empty iterations.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize, materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge endpoints in columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node with an edge to another node. The component label is
    an arbitrary member node. Iterates until no edges remain.
    """
    mappings: list[DataFrame] = []
    with ExitStack() as stack:
        edges_df = stack.enter_context(materialized(_canonicalize_edges(edges_df)))
        while not mappings or not edges_df.isEmpty():
            mappings.append(
                materialize(_choose_representatives(edges_df, seed=len(mappings)))
            )
            relabeled_df = _relabel_nodes(
                _relabel_nodes(edges_df, "a", mappings[-1], probe=edges_df),
                "b",
                mappings[-1],
                probe=edges_df,
            )
            edges_df = stack.enter_context(
                materialized(_canonicalize_edges(relabeled_df))
            )
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df, probe=mapping_df)
    return labels_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.where(col("a") != col("b"))
    return non_loop_edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def with_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    def merge_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            nodes = pc.unique(endpoints.sort().field("node"))
            a, b = pc.index_in(endpoints.field("node"), nodes).to_numpy().reshape(2, -1)
            # Union-find on nodes indexed in hash order: link each edge's larger root to the smaller, then compress paths.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "offer": nodes.take(root)})

    candidates_df = edges_df.select(
        with_hash("a").alias("a"), with_hash("b").alias("b")
    ).mapInArrow(merge_within_batches, edges_df.toDF("node", "offer").schema)
    return candidates_df.groupBy("node").agg(
        F.min(with_hash("offer"))["node"].alias("component")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping_df: DataFrame, probe: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, leaving unmapped nodes unchanged."""
    targets_df = mapping_df.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    joined_df = skew_aware_join(df, targets_df, [node_col], probe=probe)
    return joined_df.withColumn(node_col, coalesce("_target", node_col)).drop("_target")
