"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from runrate.llm.prefix_tree import TokenBitmapIndex, PrefixTree
from tests.llm.brute_force import jaccard_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_lines, collect_rows
from tests.support.plans import get_physical_plan, get_shuffle_rows_written

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def fill_template(template, variant_id, n_fields):
    return " ".join([template, *(f"field{variant_id}.{i}" for i in range(n_fields))])


def search(indexed, probes, threshold):
    arrays = [
        [np.array(sorted(tokens), np.int64) for tokens in sets]
        for sets in (indexed, probes)
    ]
    sizes = [np.array([len(tokens) for tokens in sets]) for sets in (indexed, probes)]
    results = PrefixTree(arrays[0], sizes[0]).search(
        TokenBitmapIndex(arrays[1]), sizes[1], threshold
    )
    return sorted(
        (set_id, probe_id) for set_id, matches in results for probe_id in matches
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_prefix_tree_search_matches_brute_force(indexed, probes, threshold):
    pairs = [
        (i, j)
        for i, a in enumerate(indexed)
        for j, b in enumerate(probes)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert search(indexed, probes, threshold) == pairs


def test_prunes_non_matching_subtree_after_one_common_prefix_check():
    indexed = [{*range(100), 1000 + i} for i in range(50)]
    with patch.object(
        TokenBitmapIndex,
        "overlaps",
        autospec=True,
        side_effect=TokenBitmapIndex.overlaps,
    ) as overlaps_spy:
        assert search(indexed, [set(range(50, 150))], Fraction(9, 10)) == []
    assert overlaps_spy.call_count == 1


@pytest.mark.parametrize(
    ("width", "threshold", "tree_tokens"),
    [(3, "0.9", 400_000), (5, "0.8", 3000), (1, "0.5", 1500)],
)
def test_groups_and_link_counts_match_brute_force_across_tree_sizes(
    strained, width, threshold, tree_tokens
):
    rng = Random(width)
    hot_text = generate_text(rng, 120)
    long_text = generate_text(rng, 15_000)
    chain = [generate_text(rng, 150)]
    template = generate_text(rng, 100)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a B",
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 100),
        hot_text.upper(),
    ]
    texts += [
        apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(90)
    ] + [generate_text(rng, 30) for _ in range(20)]
    texts += [fill_template(hot_text, i, rng.randrange(1, 30)) for i in range(30)]
    texts += [
        fill_template(template, i, n_fields)
        for i, n_fields in enumerate([2, 9, 18, 50] * 3, start=30)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [rows[-1], (None, hot_text), (None, "only this")]
    groups = find_similarity_groups(
        documents(strained, rows), width, float(threshold), tree_tokens=tree_tokens
    )
    assert collect_rows(groups.drop("text_hash")) == sort_rows(
        jaccard_groups(rows, width, threshold)
    )


def test_links_templated_documents_without_pairwise_comparison(spark):
    template = generate_text(Random(0), 100)
    docs = documents(spark, [fill_template(template, i, 1) for i in range(3000)])
    shuffle_rows_before = get_shuffle_rows_written(spark)
    groups = find_similarity_groups(docs, tree_tokens=3000)
    assert get_shuffle_rows_written(spark) - shuffle_rows_before < 10 * 3000
    assert collect_rows(groups.groupBy("component_id", "n_links").count()) == [
        (0, 2999, 3000)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(letters)
        for letters in ("abcdefghij", "abcdefghi", "klmnopqrs", "klmnopqr")
    ]
    assert collect_lines(
        find_similarity_groups(documents(spark, texts), 1, 0.9), "component_id"
    ) == ["0", "0", "2", "3"]


def test_dedup_keeps_one_document_per_group_and_preserves_columns(strained):
    rng = Random(0)
    text = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        *[(8, "alone")] * 2,
        (1, None),
        (2, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(strained, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_lines(deduplicated, "doc_id") == ["1", "2", "3", "8", "9"]
    assert get_physical_plan(deduplicated).count(") Exchange") == 2
