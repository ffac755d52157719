"""Tests for Poisson sampling against the exact distribution, and source mixing against target weights."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import col

from runrate.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from runrate.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def corpus(strained):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 400 + ["spam"] * 100
    return documents(
        strained,
        [(doc_id, "ten bytes.", "en", source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.93, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    quantile = poisson_quantile(col("p"), col("mean"))
    results = create_literal_df(spark, cases, "p double, mean double").select(
        "*", quantile
    )
    assert sorted(map(tuple, results.collect())) == [
        (*case, compute_expected_quantile(*case)) for case in cases
    ]


def test_computes_repetition_rates_from_temperature_or_weights(spark):
    docs = documents(
        spark,
        [(0, "x" * 90, "en", "a"), (1, "x" * 10, "en", None), (2, None, "en", "empty")],
    )
    by_temperature = {
        row.source: row.rate for row in compute_repetition_rates(docs).collect()
    }
    assert by_temperature == pytest.approx({"a": 75 / 90, None: 25 / 10, "empty": 0})
    rates = compute_repetition_rates(docs, {"a": 3, "empty": 1, "gone": 5}, epochs=1.8)
    by_weights = {row.source: row.rate for row in rates.collect()}
    assert by_weights == pytest.approx({"a": 2, None: 0, "empty": 0})


def test_mix_matches_target_weights_with_poisson_counts_in_random_order(corpus):
    mixed = mix_sources(corpus, {"web": 1, "books": 2, None: 1}, epochs=2).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 4000, "books": 8000, None: 4000}, rel=0.05
    )
    copies = Counter(row.doc_id for row in mixed)
    assert sorted((row.doc_id, row.copy) for row in mixed) == [
        (i, n) for i in sorted(copies) for n in range(copies[i])
    ]
    assert sum(doc_id not in copies for doc_id in range(6000)) == pytest.approx(
        6000 * math.exp(-2 / 3), rel=0.05
    )
    assert sum(left.doc_id == right.doc_id for left, right in pairwise(mixed)) < 30
    assert sum(row.source == "books" for row in mixed[:2000]) == pytest.approx(
        1000, rel=0.1
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def collect_mix(docs, seed):
        return mix_sources(docs, seed=seed).select("doc_id", "copy").collect()

    assert (
        collect_mix(corpus, 1)
        == collect_mix(corpus.repartition(5), 1)
        != collect_mix(corpus, 2)
    )


def test_preserves_edge_case_rows_at_high_repetition_rate(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "no id"), (3, "one")])
    )
    mixed = mix_sources(docs, epochs=2500)
    assert mixed.columns == [
        *(name for name in docs.columns if name != "copy"),
        "copy",
        "shuffle_key",
    ]
    counts = {
        row[:3]: row[3]
        for row in collect_rows(mixed.groupBy("doc_id", "text", "rate").count())
    }
    input_counts = Counter(collect_rows(docs.select("doc_id", "text", "rate")))
    assert counts == pytest.approx(
        {row: 2500 * occurrences for row, occurrences in input_counts.items()}, rel=0.1
    )
