"""Tests for rule statistics against hand-computed values and isolation forest predictions on unlabelled documents."""

from random import Random

import numpy as np
import pytest

from runrate.llm.isolation_forest import IsolationForest
from runrate.llm.quality import assess_quality, find_best_threshold, filter_by_quality
from runrate.llm.rule_statistics import with_rule_statistics
from runrate.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_lines, collect_rows
from tests.support.plans import get_physical_plan

LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus():
    """Generate texts where every tenth is corrupted with symbols and every fifteenth has a harmless duplicate line."""
    rng, texts = Random(0), []
    for doc_id in range(600):
        text = generate_text(rng, rng.randrange(80, 300))
        line = generate_text(rng, 8)
        text = f"{line}\n{text}\n{line}" if doc_id % 15 == 1 else text
        texts.append(
            text.replace(" ", rng.choice(["### ", " | "])) if doc_id % 10 == 0 else text
        )
    return texts


def test_rule_statistics_match_expected_counts(spark):
    texts = ["a b c a b c é|\n \n \n#$ x\n#$ x\n#$ x\r", None, "a a a a", "a a a"]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_symbol_words",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_rows(
        with_rule_statistics(documents(spark, texts)).select("doc_id", *count_columns)
    ) == [
        (0, 13, 17, 7, 4, 4, 1, 12),
        (1, 0, 0, 0, 0, 0, 0, 0),
        (2, 4, 4, 0, 0, 1, 0, 4),
        (3, 3, 3, 0, 0, 1, 0, 0),
    ]


def test_base_rules_fail_just_past_thresholds(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    statistics = with_rule_statistics(
        documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
        )
    )
    assert collect_lines(statistics.where("base_failed"), "doc_id") == ["0", "3"]


def test_anomaly_score_is_high_for_outliers_and_neutral_for_constant_training_data():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 2)), [[9, 9]]])
    inlier_score, outlier_score = IsolationForest.grow(points, 100, 256, seed=0).score(
        np.array([[0.0, 0.0], [9.0, 9.0]])
    )
    assert inlier_score < 0.45 < 0.75 < outlier_score
    assert IsolationForest.grow(np.ones((50, 2)), 10, 32, seed=0).score(
        points
    ) == pytest.approx(0.5)


def test_best_threshold_is_midway_between_classes():
    assert (
        find_best_threshold(
            good=np.array([5, 9, 0, 0, 0, 1]), bad=np.array([1, 0, 0, 0, 4, 4])
        )
        == 2
    )


def test_rejects_only_low_quality_documents_in_partially_labelled_corpus(
    strained, corpus
):
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(300)] + [
        (None, 0),
        (301, None),
        (10, 1),
    ]
    assessed = assess_quality(
        documents(strained, corpus), create_literal_df(strained, labels, LABELS)
    )
    assert collect_rows(assessed.where("NOT kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(0, 600, 10)
    ]


def test_filter_without_labels_applies_only_base_rules_and_preserves_columns(
    spark, corpus
):
    rows = [
        *enumerate([*corpus[:2], generate_text(Random(1), 50_000), *EDGE_CASE_TEXTS]),
        (1, corpus[1]),
        (None, corpus[1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = filter_by_quality(docs, create_literal_df(spark, [], LABELS))
    assert filtered.columns == docs.columns
    assert collect_lines(filtered, "doc_id", "kept") == [
        f"{doc_id} | extra" for doc_id in ("null", 0, 1, 1, 2)
    ]
    assert "Exchange" not in get_physical_plan(filtered)
