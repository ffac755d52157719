"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., NeurIPS 2017).

Moderation labels some texts as toxic and leaves the rest unlabelled. Given the class prior, the risk
on the negative class can still be estimated as the loss on unlabelled texts minus the prior-weighted
loss on toxic texts. A negative estimate indicates overfitting, in which case the gradient step is
reversed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    nvl,
    sqrt,
)

from runrate.llm.arrays import (
    flatten,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_sorted,
)
from runrate.llm.features import SparseRows
from runrate.llm.frames import approx_bottom_k, uniform
from runrate.llm.texts import TextBuffer, with_text_metrics
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import semi_join
from runrate.sources.scratch import materialize, materialized

_FEATURE_BITS = 40
_STEM_BYTES = 5
_MAX_FEATURES = 50_000
# Feature selection thresholds: how many standard errors more frequent a feature must be in toxic texts than in
# unlabelled ones, and its minimum estimated precision.
_LEAST_SIGNIFICANCE, _LEAST_PRECISION = 3.25, 0.5
_INITIAL_MARGIN = 2.25
# L1 penalty per unit of weight, measured in false negatives. It removes words that merely co-occur with toxic terms.
_LASSO_PENALTY = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary features. ``features`` holds the sorted hashes of words and word stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1], based only on the full ``text``, and ``predicted``, which is 1 if ``score >= 0.5``.

        Null and empty texts get the same score as any text with no known features. Rows are scored independently.
        Both columns overwrite existing ones of the same name; other columns pass through.
        """

        def compute_scores(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                "score": _sigmoid(
                    _restrict_to_features(
                        extract_word_features(texts), self.features
                    ).times(self.weights)
                    + self.bias
                )
            }

        scored_df = with_text_metrics(docs, compute_scores, "score double")
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def estimate_class_prior(labels_df: DataFrame) -> float:
    """Return the fraction of non-null labels with ``toxic`` = 1, or 0 if there are none."""
    return labels_df.agg(avg((col("toxic") == 1).cast("double"))).first()[0] or 0.0


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 5000,
    max_unlabelled: int = 15_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model with the ``doc_id`` values in ``confirmed_df`` as positives and all documents as unlabelled data.

    ``prior`` is the overall fraction of toxic texts. Each set is sampled by hash, up to its given maximum.
    Duplicate texts are sampled once, null ids are never positives, and null text is treated as empty. With
    no confirmed documents or no informative features, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts_df = docs.select("doc_id", "text")
    id_priority = uniform(seed, "doc_id")
    text_priority = uniform(seed, "text")
    matched_ids_df = semi_join(
        filter_not_null(confirmed_df.select("doc_id"), "doc_id"), texts_df, ["doc_id"]
    )
    sampled_ids_df = materialize(
        approx_bottom_k(matched_ids_df, id_priority, max_confirmed)
    )
    toxic_df = approx_bottom_k(
        semi_join(texts_df, sampled_ids_df, ["doc_id"]), text_priority, max_confirmed
    ).withColumn("toxic", lit(True))
    unlabelled_df = approx_bottom_k(texts_df, text_priority, max_unlabelled).withColumn(
        "toxic", lit(False)
    )

    def extract_features(column: pa.Array) -> dict[str, pa.Array]:
        rows = extract_word_features(column)
        return {"features": rows.as_lists(rows.features)}

    features_df = with_text_metrics(
        toxic_df.unionByName(unlabelled_df), extract_features, "features array<long>"
    )
    with materialized(features_df.drop("text")) as sample_df:
        features = _select_features(sample_df, prior)
        if not len(features):
            clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
            return ToxicityModel(
                features,
                np.zeros(0),
                float(np.log(clipped_prior / (1 - clipped_prior))),
            )

        @arrow_udf("array<long>")
        def index_selected_features(feature_lists: pa.Array) -> pa.Array:
            rows = _restrict_to_features(
                _to_sparse_rows(pa.chunked_array([feature_lists])), features
            )
            return rows.as_lists(rows.features)

        table = sample_df.select(
            "toxic", "priority", index_selected_features("features").alias("features")
        ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("priority", "ascending")])
    weights, bias = minimise_risk(
        _to_sparse_rows(table["features"]),
        table["toxic"].to_numpy(),
        len(features),
        prior,
    )
    return ToxicityModel(features, weights, bias)


def minimise_risk(
    rows: SparseRows,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
    num_steps: int = 300,
    learning_rate: float = 0.06,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under the sigmoid loss with Adam, and return the weights and bias.

    Gradients vanish far from the decision boundary, so weights are initialised such that any single feature is just
    enough to classify a text as toxic. Weights stay non-negative so that benign text cannot outweigh a toxic term.
    """
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0.0)
    negative_weights = (
        np.where(is_positive, 0.0, 1 / (~is_positive).sum()) - positive_weights
    )
    parameters = np.append(np.full(num_features, 2 * _INITIAL_MARGIN), -_INITIAL_MARGIN)
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, num_steps + 1):
        probabilities = _sigmoid(rows.times(parameters[:-1]) + parameters[-1])
        risk_on_negatives = negative_weights @ probabilities
        margin_gradients = (
            probabilities
            * (1 - probabilities)
            * (
                negative_weights - positive_weights
                if risk_on_negatives >= 0
                else -negative_weights
            )
        )
        gradient = np.append(
            rows.transposed_times(margin_gradients, num_features)
            + _LASSO_PENALTY * positive_weights.max(),
            margin_gradients.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (np.square(gradient) - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters -= learning_rate * (1 - step / (num_steps + 1)) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def extract_word_features(column: pa.Array) -> SparseRows:
    """Extract hashed features for each text's lowercased words and stems. ASCII punctuation and digits end a word."""
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.runs(
        (texts.data >= ord("a")) & (texts.data <= ord("z")) | (texts.data >= 0x80)
    )
    has_stem = words.lengths > _STEM_BYTES
    stem_hashes = ~texts.hashes(
        words.starts[has_stem], np.full(has_stem.sum(), _STEM_BYTES)
    )
    hashes = np.concatenate([texts.hashes(words.starts, words.lengths), stem_hashes])
    row_indices = lengths_to_parent_indices(words.counts).astype(np.uint64)
    packed_keys = (
        np.concatenate([row_indices, row_indices[has_stem]]) << _FEATURE_BITS
        | hashes >> 64 - _FEATURE_BITS
    )
    return SparseRows.count(packed_keys, len(texts), _FEATURE_BITS)


def _select_features(sample_df: DataFrame, prior: float) -> np.ndarray:
    """Select the features that predict toxicity. Keeping the others would inflate the score of any long text."""
    class_sizes = dict(sample_df.groupBy("toxic").count().collect())
    if len(class_sizes) < 2 or prior == 0:
        return np.zeros(0, np.int64)
    counts = {label: count_if(col("toxic") == label) for label in class_sizes}
    toxic_freq = counts[True] / class_sizes[True]
    unlabelled_freq = counts[False] / class_sizes[False]
    pooled_freq = count("*") / sum(class_sizes.values())
    # Use the square root of the likelihood-ratio statistic, which unlike a z-score is robust to very low counts.
    terms = [
        nvl(
            counts[label] * log(counts[label] / class_sizes[label] / pooled_freq),
            lit(0.0),
        )
        for label in class_sizes
    ]
    significance = sqrt(2 * F.abs(terms[0] + terms[1]))
    candidates_df = (
        sample_df.select("toxic", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            significance.alias("significance"),
            (prior * toxic_freq >= _LEAST_PRECISION * unlabelled_freq).alias(
                "is_precise"
            ),
        )
        .where(col("is_precise") & (col("significance") >= _LEAST_SIGNIFICANCE))
    )
    top_features_df = (
        candidates_df.orderBy(desc("significance"), "feature")
        .limit(_MAX_FEATURES)
        .select("feature")
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy())


def _to_sparse_rows(feature_lists: pa.ChunkedArray) -> SparseRows:
    features, lengths = flatten(feature_lists)
    return SparseRows(features, np.ones(len(features)), lengths_to_offsets(lengths))


def _restrict_to_features(rows: SparseRows, features: np.ndarray) -> SparseRows:
    """Return binary indicators for the sorted ``features`` only, reindexed by their position in that array."""
    positions = lookup_sorted(features, np.arange(1, len(features) + 1), rows.features)
    matched_indices = np.flatnonzero(positions)
    return SparseRows(
        positions[matched_indices] - 1,
        np.ones(len(matched_indices)),
        np.searchsorted(matched_indices, rows.offsets),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
