"""Tests for language identification on held-out texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from runrate.llm.language_id import (
    fit_language_model,
    fit_temperature,
    count_ngrams,
    softmax,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_lines

# Synthetic languages that share some of their syllables.
SYLLABLES = {
    "aa": "ta re mi son an e",
    "bb": "ta re sch ung ei e",
    "cc": "ta ré eau qu an ç",
    "dd": "да но ми ре",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    languages = ["aa"] * 400 + ["bb", "cc"] * 60 + ["dd"] * 6
    rows = [
        (doc_id, generate_text(rng, 60, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, None, "aa"),
        (-1, "no label", None),
        (-2, "12 34", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), max_rows=150
    )


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    rng = Random(1)
    docs = documents(
        spark,
        [
            (0, generate_text(rng, 40, SYLLABLES[lang]), lang)
            for lang in list(SYLLABLES) * 25
        ],
    )
    predicted = model.predict(docs).collect()
    assert model.languages == list(SYLLABLES)
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predicted)


def test_regularization_produces_sparse_weights(model):
    assert (
        0
        < np.count_nonzero(model.weights)
        < len(model.languages) * np.count_nonzero(model.idf < model.idf.max())
    )


def test_predict_uses_full_text_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    rng = Random(2)
    long_text = (
        generate_text(rng, 500, "ta re e")
        + " "
        + generate_text(rng, 80_000, SYLLABLES["bb"])
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 ... 😀", long_text])
    )
    predicted = model.predict(docs)
    assert (
        collect_lines(predicted.where("doc_id < 3"), "lang_pred", "score", "row")
        == ["und | 0.0 | extra"] * 3
    )
    assert collect_lines(predicted.where("doc_id = 3"), "lang_pred") == ["bb"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und | 0.0"), ([(0, "only text", "aa")], "aa | 1.0")]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    predicted = fit_language_model(documents(spark, rows)).predict(
        documents(spark, ["other"])
    )
    assert collect_lines(predicted, "lang_pred", "score") == [expected]


def test_ngrams_ignore_case_and_neighbouring_texts():
    batched = count_ngrams(pa.array(["xyz", "ABAB", "q"])).take(np.array([1]))
    single = count_ngrams(pa.array(["abab"]))
    assert batched.features.tolist() == single.features.tolist()
    assert sorted(batched.values) == [1, 1, 1, 1, 1, 1, 2, 2, 2]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
