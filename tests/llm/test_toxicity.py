"""Tests for the positive-unlabelled (PU) toxicity classifier. Nonsense words stand in for insults."""

from random import Random

import numpy as np
import pytest

from runrate.llm.features import SparseRows
from runrate.llm.toxicity import fit_toxicity_model, minimise_risk, estimate_class_prior
from runrate.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_lines, collect_rows

INSULTS = ("Zorgle,", "blarf", "KWUMP!")


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate random texts with an insult in every fifth one."""
    rng = Random(seed)
    return [
        f"{generate_text(rng, 40)} {'' if i % 5 else rng.choice(INSULTS)} {generate_text(rng, 20)}"
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(strained):
    docs = with_conflicting_columns(
        documents(
            strained,
            [*generate_texts(0, 1000), *EDGE_CASE_TEXTS, (None, "no id"), (1001, "")],
        )
    )
    partial_positive_ids = [
        (doc_id,) for doc_id in (*range(0, 1000, 10), 0, None, 99_999)
    ]
    positives = create_literal_df(strained, partial_positive_ids, "doc_id long")
    return fit_toxicity_model(docs, positives, prior=0.2, max_unlabelled=800)


def test_detects_unseen_toxic_texts_without_negative_labels(spark, model):
    flagged = model.score(documents(spark, generate_texts(1, 300))).where(
        "predicted = 1"
    )
    assert collect_rows(flagged.select("doc_id")) == [
        (doc_id,) for doc_id in range(0, 300, 5)
    ]


def test_predictions_are_robust_to_text_length(spark, model):
    long_text = generate_text(Random(2), 80_000)
    scored = model.score(
        with_conflicting_columns(
            documents(spark, [long_text + " blarf", long_text, *EDGE_CASE_TEXTS])
        )
    )
    assert collect_lines(scored.where("predicted = 1"), "doc_id", "row") == [
        "0 | extra"
    ]
    assert scored.where("score BETWEEN 0 AND 1").count() == 2 + len(EDGE_CASE_TEXTS)


def test_benign_words_from_near_duplicate_toxic_texts_are_not_flagged(spark):
    rng = Random(3)
    near_duplicates = [
        f"quarterly marmalade blarf {generate_text(rng, 5)}" for _ in range(40)
    ]
    positive_ids = [(doc_id,) for doc_id in (*range(0, 500, 5), *range(500, 540))]
    docs = documents(spark, [*generate_texts(0, 500), *near_duplicates])
    model = fit_toxicity_model(
        docs, create_literal_df(spark, positive_ids, "doc_id long"), prior=140 / 540
    )
    assert collect_lines(
        model.score(documents(spark, ["quarterly marmalade", "blarf"])),
        "text",
        "predicted",
    ) == [
        "blarf | 1",
        "quarterly marmalade | 0",
    ]


def test_estimated_negative_class_risk_stays_non_negative():
    # Each positive has a unique feature, so without the non-negativity constraint the negative-class risk would fall to -prior.
    is_positive = np.arange(200) < 50
    features = SparseRows(np.arange(50), np.ones(50), np.minimum(np.arange(201), 50))
    weights, bias = minimise_risk(features, is_positive, 50, prior=0.3)
    probabilities = 1 / (1 + np.exp(-features.times(weights) - bias))
    assert probabilities[~is_positive].mean() - 0.3 * probabilities[
        is_positive
    ].mean() == pytest.approx(0, abs=0.02)


def test_scores_fall_back_to_prior_without_positive_labels(spark):
    docs = documents(spark, ["a", None])
    model = fit_toxicity_model(
        docs, create_literal_df(spark, [], "doc_id long"), prior=0.25
    )
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.25, 0.25]
    )


def test_class_prior_ignores_null_labels(spark):
    assert (
        estimate_class_prior(
            create_literal_df(spark, [(1,), (0,), (0,), (0,), (None,)], "toxic int")
        )
        == 0.25
    )
