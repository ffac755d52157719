"""Tests for Hilbert curve indexing, shard balance and data skipping."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, expr, format_string, lit

from runrate.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_ranges,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import largest_task_share


def assert_shards_balanced_and_contiguous(sharded, n_shards):
    rows = sorted(sharded.select("shard", "slot", "curve_index").collect())
    sizes = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_skips_most_shards(strained, tmp_path):
    grid = strained.range(1024).select(
        col("id").alias("doc_id"),
        format_string("s%02d", col("id") % 32).alias("x"),
        exp(expr("id DIV 32")).alias("y"),
    )
    sharded = assign_shards(grid, ["x", "y"], 16)
    assert_shards_balanced_and_contiguous(sharded, 16)
    ranges = compute_shard_ranges(sharded, ["x", "y"])
    assert ranges.where("'s05' BETWEEN x.min AND x.max").count() == 4
    assert ranges.where("exp(20) BETWEEN y.min AND y.max").count() == 4
    write_shards(sharded, str(tmp_path / "shards"))
    assert_same_rows(
        strained.read.parquet(str(tmp_path / "shards")).select(*sharded.columns),
        sharded,
    )


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, shards):
    rows = [*EDGE_CASE_TEXTS, *[(None, None, None, None)] * 9, *[(3, "one")] * 5]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded = assign_shards(docs, ["source", "lang", "n_chars"], shards)
    assert_shards_balanced_and_contiguous(sharded, shards)
    assert_same_rows(sharded.drop("curve_index", "shard", "slot"), docs.drop("Shard"))


def test_single_cell_and_shard_do_not_cause_task_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(4000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    assert (
        largest_task_share(assign_shards(docs, ["source"], 1).where("slot >= 0")) < 0.4
    )
