"""Tests comparing passage deduplication with a brute-force reference and the loser tree merge with ``sorted``."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.arrays import lengths_to_offsets
from runrate.llm.loser_tree import merge_runs
from runrate.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    get_final_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_lines


def common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in pairwise([b"", *strings])]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1).map(sorted),
        min_size=1,
        max_size=11,
    )
)
def test_loser_tree_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = [string for run in runs for string in run]
    prefix_lengths = [length for run in runs for length in common_prefix_lengths(run)]
    suffixes = [
        string[length:] for string, length in zip(strings, prefix_lengths, strict=True)
    ]
    order, merged_prefix_lengths = merge_runs(
        prefix_lengths,
        suffixes,
        lengths_to_offsets([len(run) for run in runs]).tolist(),
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_prefix_lengths == common_prefix_lengths(sorted(strings))


@pytest.mark.parametrize(
    ("min_bytes", "crowded_above"),
    [(50, 20_000), (50, 3), (13, 20), (2, 50), (1, 20_000)],
)
def test_passage_deduplication_matches_brute_force(spark, min_bytes, crowded_above):
    rng = Random(min_bytes)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 70,
        "ab" * 200,
        "ba" * 40,
        "\0" * 60,
        "\0" * 55,
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [
        generate_text(rng, 9)
        + passage[rng.randrange(60) : -rng.randrange(1, 60)]
        + generate_text(rng, 5)
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", (9, 1), k=300)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [rows[-1], (None, passage), (None, passage), (rows[20][0], passage * 2)]
    deduplicated = remove_repeated_passages(
        documents(spark, rows), min_bytes, crowded_above=crowded_above
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            bytes(row.kept_bytes),
            list(map(tuple, row.removed_spans)),
        )
        for row in deduplicated
    ]
    assert sort_rows(actual) == sort_rows(remove_repeated_spans(rows, min_bytes))


def test_match_requires_min_bytes_within_single_earlier_document(spark):
    first, second = "abcdefghij", "klmnopqrst"
    rows = [
        first,
        second,
        first[5:] + second[:5],
        first[:9],
        "0123456789" * 2,
        f"<{first}>",
    ]
    deduplicated = remove_repeated_passages(documents(spark, rows), 10)
    assert [row.text for row in deduplicated.orderBy("doc_id").collect()] == [
        *rows[:5],
        "<>",
    ]


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    second_doc = (
        remove_repeated_passages(documents(spark, ["abcé", "abcè!"]), 3)
        .where("doc_id = 1")
        .first()
    )
    assert (bytes(second_doc.kept_bytes), second_doc.text) == (b"\xa8!", "!")


def test_preserves_extra_columns_and_null_text(spark):
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [None, "short"]))
    )
    assert collect_lines(
        deduplicated, "doc_id", "text", "n_bytes", "row", "receiver"
    ) == [
        "0 | null | 0 | extra | extra",
        "1 | short | 5 | extra | extra",
    ]


def test_texts_are_shuffled_once(spark):
    deduplicated = remove_repeated_passages(documents(spark, ["x" * 60, "x" * 60]))
    assert get_final_plan(deduplicated).count("LocalTableScan") == 1
