"""Tests for the Pitman-Yor sampler against exact enumeration, and the model against its formula and held-out texts."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from runrate.llm.pitman_yor import fit_pitman_yor
from runrate.llm.seating import ROOM, sample_new_table_factor, sample_table_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_final_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def seating_weights(n_customers: int, discount: float) -> Counter:
    """Return the total weight per table count by enumerating all Chinese restaurant process seating arrangements."""
    seatings = [((1,), 1.0)]
    for _ in range(n_customers - 1):
        existing_table_seatings = [
            (
                (*sizes[:table], size + 1, *sizes[table + 1 :]),
                weight * (size - discount),
            )
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
        seatings = existing_table_seatings + [
            ((*sizes, 1), weight) for sizes, weight in seatings
        ]
    weights = Counter()
    for sizes, weight in seatings:
        weights[len(sizes)] += weight
    return weights


def test_sampler_converges_to_exact_posterior_for_single_context():
    customers = (5, 3)
    parent_probs = (0.6, 0.1)
    discount = 0.7
    strength = 1.5
    n_chains = 40_000
    table_weights = [seating_weights(count, discount) for count in customers]
    exact = {
        (a, b): math.prod(strength + discount * n_tables for n_tables in range(a + b))
        * (table_weights[0][a] * parent_probs[0] ** a)
        * (table_weights[1][b] * parent_probs[1] ** b)
        for a, b in product(*table_weights)
    }
    rng = np.random.default_rng(0)
    tables = np.tile(customers, (n_chains, 1))
    for _ in range(12):
        rate = np.outer(
            sample_new_table_factor(tables.sum(axis=1), discount, strength, rng),
            parent_probs,
        )
        tables = sample_table_counts(
            np.tile(customers, n_chains), rate.ravel(), discount, rng
        ).reshape(n_chains, 2)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, weight in exact.items():
        assert state_counts[state] / n_chains == pytest.approx(
            weight / sum(exact.values()), abs=0.01
        )


def test_table_counts_stay_within_bounds_for_large_customer_counts():
    customers = np.full(3, 10**12 + 7)
    low, mid, high = sample_table_counts(
        customers, np.array([0.0, 1e11, 1e30]), 0.9, np.random.default_rng(0)
    )
    assert math.ceil(customers[0] / ROOM) == low < mid < high == customers[0]


def test_probabilities_of_all_texts_sum_to_one(spark):
    rng = Random(1)
    model = fit_pitman_yor(
        documents(
            spark,
            [" ".join(rng.choices("aab", k=rng.randrange(9))) for _ in range(300)],
        )
    )
    words = ["a", "b", "unseen"]
    texts = [
        "",
        *words,
        *(f"{first} {second}" for first, second in product(words, words)),
    ]
    probs = [
        10**score
        for _, score in collect_rows(
            model.score(documents(spark, texts)).select("doc_id", "score")
        )
    ]
    # P(u w) / P(u) is the transition probability P(w | u) times P(end | w) / P(end | u), which telescopes in longer texts.
    one_word_probs = np.array(probs[1:4])
    transitions = np.reshape(probs[4:], (3, 3)) / np.array(probs[1:4])[:, None]
    assert probs[0] + (
        one_word_probs @ np.linalg.inv(np.eye(3) - transitions)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_closed_form_when_seating_arrangement_is_unique(spark):
    model = fit_pitman_yor(
        documents(spark, ["A b"]), discount=0.5, strength=1.0, burn_in=1, samples=2
    )
    p_unknown = (1 + 0.5 * 3) / (1 + 3) / 4
    p_known = (1 - 0.5) / (1 + 3) + p_unknown
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    p_unseen_bigram = 1.5 * p_known / 2
    expected = [
        p_seen_bigram**3,
        p_unseen_bigram**3,
        1.5 * p_unknown / 2 * p_known,
        p_unseen_bigram,
    ]
    scores = collect_rows(
        model.score(documents(spark, ["a B", "b a", "c", None])).select(
            "doc_id", "score"
        )
    )
    assert [10**score for _, score in scores] == pytest.approx(expected, rel=1e-6)


def test_learns_word_order_and_scores_are_independent_of_partitioning(spark):
    rng = Random(2)
    phrases = [generate_text(rng, 4) for _ in range(60)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(120)]
    shuffled = " ".join(rng.sample(texts[-1].split(), 120))
    training = documents(spark, texts[:-1])
    held_out = documents(spark, [texts[-1], shuffled])
    scores = fit_pitman_yor(training).score(held_out)
    in_order, out_of_order = scores.orderBy("doc_id").collect()
    assert in_order.base_score == pytest.approx(out_of_order.base_score)
    assert in_order.score > in_order.base_score / 2
    assert out_of_order.perplexity > 10 * in_order.perplexity
    assert_same_rows(
        scores, fit_pitman_yor(training.repartition(7)).score(held_out, block_bytes=30)
    )


def test_fits_and_scores_edge_case_rows_without_truncation(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(3), 50_000)]),
        (3, "one"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_pitman_yor(docs, burn_in=1, samples=1)
    scores = model.score(docs).collect()
    expected_token_counts = Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.n_tokens) for row in scores) == expected_token_counts
    )
    assert model.train_tokens == sum(row.n_known for row in scores)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_model_assigns_probability_one_and_shuffles_texts_once(spark):
    scored = fit_pitman_yor(documents(spark, [])).score(documents(spark, ["a b"]))
    assert collect_rows(scored) == [(0, 3, 0, 0.0, 0.0, 1.0)]
    assert get_final_plan(scored).count("LocalTableScan") == 1
