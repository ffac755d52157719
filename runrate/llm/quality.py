"""Document quality filtering using isolation forests over rule statistics, with thresholds calibrated on labels."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, struct

from runrate.llm.frames import approx_bottom_k, table_maker, uniform, with_struct_fields
from runrate.llm.isolation_forest import IsolationForest
from runrate.llm.rule_statistics import (
    COUNTS,
    COUNTS_SCHEMA,
    count_texts,
    fails_fixed_rules,
    with_rule_statistics,
)
from runrate.llm.texts import with_text_metrics
from runrate.llm.workers import add_library_to_worker_path
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize, materialized

# Each aspect (feature group) has its own forest and threshold, since the labels may tolerate outliers in one
# but not the other. Features are ratios of counts, so length alone does not make a document anomalous.
ASPECTS = {
    "wording": (
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_symbol_words", "n_words"),
    ),
    "repetition": (("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words")),
}

_ANOMALY_SCHEMA = ", ".join(f"{aspect}_anomaly double" for aspect in ASPECTS)
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-aspect isolation forests and thresholds. A document is anomalous if any score exceeds its threshold."""

    forests: Mapping[str, IsolationForest]
    thresholds: Mapping[str, float]

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add anomaly scores and ``kept`` (not anomalous, passes the fixed rules) to ``with_rule_statistics`` output."""
        make_table = table_maker(_ANOMALY_SCHEMA)

        @arrow_udf(_ANOMALY_SCHEMA)
        def score_anomalies(counts: pa.Array) -> pa.Array:
            scores = self._anomalies(
                {name: counts.field(name).to_numpy() for name in COUNTS}
            )
            return make_table(scores).to_struct_array().combine_chunks()

        return with_struct_fields(
            stats_df, score_anomalies(struct(*COUNTS)), _ANOMALY_SCHEMA
        ).withColumn("kept", self._is_kept())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents ``judge`` would mark as ``kept``, with all their columns, in one pass over the texts."""

        def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
            counts = count_texts(texts)
            return counts | self._anomalies(counts)

        nested_df = docs.select("text", struct("*").alias("row"))
        metrics_df = with_text_metrics(
            nested_df, compute_metrics, f"{COUNTS_SCHEMA}, {_ANOMALY_SCHEMA}"
        )
        return metrics_df.where(self._is_kept()).select("row.*")

    def _anomalies(self, counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {
            f"{aspect}_anomaly": forest.score(_compute_ratio_features(counts, aspect))
            for aspect, forest in self.forests.items()
        }

    def _is_kept(self) -> Column:
        threshold_checks = (
            col(f"{aspect}_anomaly") <= threshold
            for aspect, threshold in self.thresholds.items()
        )
        return reduce(and_, threshold_checks, ~fails_fixed_rules())


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    num_trees: int = 200,
    samples_per_tree: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit the forests on documents that pass the fixed rules, and calibrate thresholds on all labelled ones among them.

    Each tree uses ``samples_per_tree`` rows, hash-sampled from the whole corpus. The subsample is small because
    low-quality documents form clusters whose members would mask each other. ``labels`` has ``doc_id`` and ``quality``
    (1 for good, 0 for bad). Each threshold is the median of the candidates that minimize misclassifications among
    the documents passing the preceding aspects. Null labels and ids are ignored, and the lowest label is used when
    an id has several. If there are no bad labels, no document is flagged as anomalous.
    """
    add_library_to_worker_path(stats_df.sparkSession)
    passing_df = stats_df.where(~fails_fixed_rules()).select("doc_id", *COUNTS)
    sample = (
        approx_bottom_k(
            passing_df, uniform(seed, "doc_id", *COUNTS), num_trees * samples_per_tree
        )
        .toArrow()
        .sort_by("priority")
    )
    counts = {name: sample[name].to_numpy() for name in COUNTS}
    forests = {
        name: IsolationForest.grow(
            _compute_ratio_features(counts, name), num_trees, samples_per_tree, seed
        )
        for name in ASPECTS
    }
    doc_labels = (
        filter_not_null(labels, "doc_id", "quality")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    thresholds = {}
    with materialized(
        QualityModel(forests, {}).judge(
            skew_aware_join(passing_df, doc_labels, ["doc_id"], "inner")
        )
    ) as labelled_df:
        for aspect in ASPECTS:
            score, histogram = col(f"{aspect}_anomaly"), np.zeros(
                (2, _THRESHOLD_STEPS + 1), np.int64
            )
            for is_bad, score_bin, count in (
                labelled_df.groupBy("is_bad", ceil(score * _THRESHOLD_STEPS))
                .count()
                .collect()
            ):
                histogram[int(is_bad), score_bin] = count
            thresholds[aspect] = find_best_threshold(*histogram) / _THRESHOLD_STEPS
            labelled_df = labelled_df.where(score <= thresholds[aspect])
    return QualityModel(forests, thresholds)


def find_best_threshold(good: np.ndarray, bad: np.ndarray) -> int:
    """Return the inclusive cutoff bin that minimizes errors, given score histograms of good and bad documents."""
    if not bad.any():
        return len(good) - 1
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per document with its id, ``with_rule_statistics`` columns, anomaly scores and ``kept`` flag.

    Null and empty texts fail the length rule. Texts are never truncated. Duplicate rows and null ids
    are scored like any other row, other columns are ignored, and empty input produces empty output.
    """
    stats_df = _materialize_statistics(docs)
    return fit_quality_model(stats_df, labels).judge(stats_df)


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows ``assess_quality`` marks as ``kept``, with all columns. Texts are read twice and never shuffled."""
    return fit_quality_model(_materialize_statistics(docs), labels).keep(docs)


def _materialize_statistics(docs: DataFrame) -> DataFrame:
    return materialize(with_rule_statistics(docs.select("doc_id", "text")).drop("text"))


def _compute_ratio_features(
    counts: Mapping[str, np.ndarray], aspect: str
) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in ASPECTS[aspect]
        ]
    )
