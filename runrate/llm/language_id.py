"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) and an elastic-net penalty (McMahan et al.,
KDD 2013), which leaves most of them at exactly zero. The probabilities are then calibrated by temperature
scaling on held-out rows (Guo et al., ICML 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from runrate.llm.arrays import flatten, lengths_to_offsets
from runrate.llm.features import SparseRows
from runrate.llm.frames import approx_bottom_k, uniform
from runrate.llm.texts import iter_chunks, with_text_metrics
from runrate.llm.workers import add_library_to_worker_path
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"
# Every nth row is held out from training for temperature calibration.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: the per-coordinate learning rate ``alpha / (beta + sqrt(n))``, penalties and training budget."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    steps: int = 8000
    most_epochs: int = 4

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        num_classes: int,
        num_features: int,
        seed: int,
    ) -> np.ndarray:
        """Train and return a weight matrix of shape ``(num_features, num_classes)``."""
        linear_sums, squared_sums = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(seed)
        epochs = int(np.clip(self.steps // max(len(labels), 1), 1, self.most_epochs))
        for row in np.concatenate(
            [rng.permutation(len(labels)) for _ in range(epochs)]
        ):
            row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            old_linear = linear_sums.take(features, axis=0)
            old_squared = squared_sums.take(features, axis=0)
            weights = self._weights(old_linear, old_squared)
            errors = softmax(values @ weights)
            errors[labels[row]] -= 1
            gradient = np.outer(values, errors)
            new_squared = squared_sums[features] = old_squared + np.square(gradient)
            linear_sums[features] = (
                old_linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha * weights
            )
        return self._weights(linear_sums, squared_sums)

    def _weights(self, linear_sums: np.ndarray, squared_sums: np.ndarray) -> np.ndarray:
        return (np.clip(linear_sums, -self.l1, self.l1) - linear_sums) / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per language and one column per ``used`` feature."""

    languages: list[str]
    idf: np.ndarray
    used: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the logits for each TF-IDF row, before temperature scaling."""
        feature_to_column = np.full(len(self.idf), len(self.used), np.int32)
        feature_to_column[self.used] = np.arange(len(self.used))
        remapped = rows._replace(
            features=feature_to_column.take(rows.features).astype(np.int64)
        )
        return np.column_stack(
            [
                remapped.times(np.append(weights, np.float32(0)))
                for weights in self.weights
            ]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``score``, based only on the full ``text``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model
        has no languages. Ties are broken alphabetically, and each row is classified independently.
        Existing columns with these two names are overwritten; all others pass through.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            model = broadcast_model.value
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            has_letter = np.array(
                [
                    bool(text and regex.search(_LETTER_PATTERN, text))
                    for text in texts.to_pylist()
                ]
            )
            if model.languages and has_letter.any():
                probabilities = softmax(
                    model.logits(tf_idf(texts.filter(has_letter), model.idf))
                    / model.temperature
                )
                predictions[has_letter] = np.array(model.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[has_letter] = probabilities.max(axis=1)
            return {"lang_pred": predictions, "score": scores}

        return with_text_metrics(docs, predict_batch, "lang_pred string, score double")


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 5000,
    learner: FtrlConfig = FtrlConfig(),
    seed: int = 0
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Document frequencies are computed over all valid rows. The weights and temperature are fitted on a hash-based
    sample of at most ``max_rows`` rows, roughly balanced across languages. Duplicate texts are sampled once.
    """
    add_library_to_worker_path(docs.sparkSession)
    labelled_docs = filter_not_null(
        docs.select("text", "lang").toDF("text", "lang"), "lang"
    )
    valid_docs = labelled_docs.where(col("text").rlike(_LETTER_PATTERN))
    idf = _compute_idf(valid_docs)

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        rows = tf_idf(texts, idf)
        return {
            "features": rows.as_lists(rows.features),
            "values": rows.as_lists(rows.values),
        }

    with_lang_counts = skew_aware_join(
        valid_docs,
        materialize(labelled_docs.groupBy("lang").count()),
        ["lang"],
        "inner",
    )
    sampled_docs = approx_bottom_k(
        with_lang_counts, uniform(seed, "text", "lang") * col("count"), max_rows
    )
    sample = (
        with_text_metrics(
            sampled_docs, vectorize, "features array<int>, values array<float>"
        )
        .drop("text")
        .toArrow()
    )
    if not len(sample):
        return LanguageModel(
            [], idf, np.zeros(0, np.int64), np.zeros((0, 0), np.float32), 1.0
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    features, lengths = flatten(sample["features"])
    rows = SparseRows(
        features, flatten(sample["values"])[0], lengths_to_offsets(lengths)
    )
    order = np.lexsort((sample["priority"].to_numpy(), labels))
    rank_in_language = np.arange(len(order)) - np.searchsorted(
        labels[order], labels[order]
    )
    is_holdout = rank_in_language % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
    train_indices = order[~is_holdout]
    calibration_indices = order[is_holdout]
    weights = learner.fit(
        rows.take(train_indices), labels[train_indices], len(languages), len(idf), seed
    )
    used_features = np.flatnonzero(weights.any(axis=1))
    uncalibrated = LanguageModel(
        languages.tolist(), idf, used_features, weights[used_features].T.copy(), 1.0
    )
    temperature = fit_temperature(
        uncalibrated.logits(rows.take(calibration_indices)), labels[calibration_indices]
    )
    return LanguageModel(
        uncalibrated.languages, idf, used_features, uncalibrated.weights, temperature
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the labels, or 1 for empty input.

    As in Platt scaling, labels are smoothed by one pseudo-count to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )
    low, high = np.log(0.05), np.log(20.0)
    for _ in range(40):
        middle = (low + high) / 2
        is_overconfident = (
            (softmax(logits / np.exp(middle)) - targets) * logits
        ).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return float(np.exp(low))


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character 1- to 3-grams of each text, after lowercasing and right-padding with spaces."""
    padded = [
        text + " " * (_MAX_NGRAM_LENGTH - 1)
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    row_prefixes = (
        np.arange(
            len(texts) + 1, dtype=np.min_scalar_type((len(texts) + 1) << _FEATURE_BITS)
        )
        << _FEATURE_BITS
    )
    key_prefixes = np.repeat(row_prefixes[:-1], lengths)
    # N-grams that start in the padding would cross into the next text, so assign them to a trailing sentinel row.
    for offset_from_end in range(1, _MAX_NGRAM_LENGTH):
        key_prefixes[np.cumsum(lengths) - offset_from_end] = row_prefixes[-1]
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[: len(code_points) - offset] ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        keys.append(key_prefixes[: len(hashes)] | hashes >> 32 - _FEATURE_BITS)
    counts = SparseRows.count(np.concatenate(keys), len(texts), _FEATURE_BITS)
    return SparseRows(
        counts.features[: counts.offsets[-1]],
        counts.values[: counts.offsets[-1]],
        counts.offsets,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows, using the sublinear term frequency ``1 + log(count)``."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.features)
    norms = np.sqrt(counts.row_sums(np.square(values))).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, counts.lengths))


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature. An extra trailing feature index carries the document count."""
    num_features = 1 << _FEATURE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for texts in (
            batch[0][chunk] for batch in batches for chunk in iter_chunks(batch[0])
        ):
            np.add.at(counts, count_ngrams(texts).features, 1)
            counts[num_features] += len(texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    counts = np.zeros(num_features + 1)
    counts[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (
        1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))
    ).astype(np.float32)
