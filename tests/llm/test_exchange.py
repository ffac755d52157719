"""Skew tests: blocks stay balanced and results complete when duplicates of one row are a third of the corpus."""

import pytest
from pyspark.sql.functions import col

from runrate.llm.exchange import DocumentBlocks, decompress
from runrate.llm.jaccard_join import find_similarity_groups
from runrate.llm.suffix_dedup import remove_repeated_passages
from runrate.sources.literals import create_literal_df
from tests.support.compare import collect_rows

# Synthetic test data.
PASSAGE = " ".join(f"shared{number}" for number in range(20))
BLOCK_BYTES = 40_000


def corpus(spark, repeated_id):
    """Create a corpus of 200 duplicate rows, a later document with the same text, and 399 short unique texts."""
    unique_rows = [(doc_id, f"own{doc_id}") for doc_id in range(10, 409)]
    return create_literal_df(
        spark,
        [*[(repeated_id, PASSAGE)] * 200, (2, PASSAGE), *unique_rows],
        "doc_id long, text string",
    )


@pytest.mark.parametrize("repeated_id", [1, None])
def test_duplicate_rows_are_distributed_across_blocks(strained, repeated_id):
    docs = corpus(strained, repeated_id)
    blocks = DocumentBlocks.of(docs, BLOCK_BYTES, compressed=True)
    duplicate_counts = (
        blocks.rows.where(col("doc_id").eqNullSafe(repeated_id))
        .groupBy("receiver")
        .count()
        .collect()
    )
    assert len(duplicate_counts) == blocks.count
    assert max(count for _, count in duplicate_counts) < 50
    texts = decompress(blocks.rows.toArrow()["text"]).to_pylist()
    assert sorted(texts) == sorted(text.encode() for _, text in docs.collect())


def test_duplicate_rows_are_linked_across_blocks(strained):
    groups = find_similarity_groups(corpus(strained, 1), block_bytes=BLOCK_BYTES)
    linked = (
        groups.where("n_links > 0").groupBy("doc_id", "component_id", "n_links").count()
    )
    assert collect_rows(linked) == [(1, 1, 200, 200), (2, 1, 200, 1)]
    assert groups.count() == 600


def test_passage_dedup_ignores_same_id_duplicates_across_blocks(strained):
    deduplicated = remove_repeated_passages(
        corpus(strained, 1), min_bytes=50, block_bytes=BLOCK_BYTES
    )
    text_counts = deduplicated.where("doc_id < 10").groupBy("doc_id", "text").count()
    assert collect_rows(text_counts) == [(1, PASSAGE, 200), (2, "", 1)]
