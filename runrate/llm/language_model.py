"""Text scoring with a fitted hierarchical Pitman-Yor bigram model.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. That token also serves as
the context of the first word, so every token's context count equals its unigram count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, explode, sequence

from runrate.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_parent_indices,
    mix64,
    lookup_sorted,
)
from runrate.llm.exchange import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    decompress,
    apply_per_receiver,
    cogroup_per_receiver,
    read_packets,
    assign_receivers,
    build_packets,
    decompress_records,
)
from runrate.llm.frames import table_maker
from runrate.llm.texts import TextBuffer

# A bigram stores its count and, in Chinese restaurant process terms, the number of customers that joined an existing
# table, summed over the samples. That is mostly zero, so it compresses far better than a mean table count. A word
# stores the same totals for its whole restaurant, plus its mean predictive probability in the parent restaurant.
_VALUES_DTYPE = np.dtype([("count", "u8"), ("joiners", "u8"), ("parent", "f4")])
_KEY_DTYPE = np.dtype([("key", "u8")])
ENTRY_DTYPE = np.dtype(_KEY_DTYPE.descr + _VALUES_DTYPE.descr)

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class HashedTokens(NamedTuple):
    """The 64-bit token hashes of a batch of texts, and the token count of each text."""

    words: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> HashedTokens:
        """Tokenize a column of texts, treating nulls as empty strings."""
        texts = TextBuffer(column, lower=True)
        words = texts.words()
        return HashedTokens(
            np.insert(
                texts.hashes(words.starts, words.lengths),
                words.offsets[1:],
                GOLDEN_GAMMA,
            ),
            words.counts + 1,
        )

    @property
    def contexts(self) -> np.ndarray:
        """The preceding token at each position."""
        return np.roll(self.words, 1)


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each bigram."""
    return mix64(contexts * GOLDEN_GAMMA + words)


def word_keys(words: np.ndarray) -> np.ndarray:
    """Return the model lookup keys for words. Word keys are odd, which distinguishes them from bigram keys."""
    return words | 1


def pair_keys(contexts: np.ndarray, words: np.ndarray, train_tokens: int) -> np.ndarray:
    """Return truncated bigram keys, with a false positive rate below 2^-18 for unseen bigrams."""
    dropped_bits = max(46 - max(train_tokens.bit_length(), 22), 1)
    return hash_pairs(contexts, words) >> dropped_bits << dropped_bits


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. ``entries`` holds packets of all training words and bigrams, across ``shards`` receivers."""

    entries: DataFrame
    shards: int
    train_tokens: int
    vocabulary_size: int
    unknown_probability: float
    discount: float
    strength: float
    samples: int

    def score(self, docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return one row per document with ``score``, the log10 probability of its full text, and ``perplexity``.

        ``n_known`` counts how many of the ``n_tokens`` are in the vocabulary. ``base_score`` is a baseline log10
        probability from an add-one smoothed unigram model. A null or empty text is a single end-of-text token.
        Duplicate rows and null ids are scored normally, other columns are ignored, and empty input returns no rows.
        """
        blocks = DocumentBlocks.of(docs, block_bytes, compressed=True)
        as_table = table_maker(_SCORE_SCHEMA)
        shards = self.shards
        train_tokens = self.train_tokens
        discount = self.discount
        strength = self.strength
        samples = self.samples
        unknown_probability = self.unknown_probability
        add_one_total = self.train_tokens + self.vocabulary_size + 1
        # Replicate a small model so that lookups from a large corpus do not overload its few shards.
        num_replicas = max(blocks.count // shards, 1)

        def build_lookup_keys(
            tokens: HashedTokens,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return the distinct keys in request order, and the positions of each token's word and bigram keys."""
            words = word_keys(tokens.words)
            pairs = pair_keys(tokens.contexts, tokens.words, train_tokens)
            (word_indices, word_inverse), (pair_indices, pair_inverse) = distinct(
                words
            ), distinct(pairs)
            keys = np.concatenate([words[word_indices], pairs[pair_indices]])
            order = np.argsort(assign_receivers(keys, shards), kind="stable")
            positions = np.empty_like(order)
            positions[order] = np.arange(len(order))
            return (
                keys[order],
                positions[word_inverse],
                positions[len(word_indices) + pair_inverse],
            )

        def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
            keys, _, _ = build_lookup_keys(HashedTokens.of(decompress(rows["text"])))
            return build_packets(
                keys.view(_KEY_DTYPE),
                assign_receivers(keys, shards) * num_replicas + block_id % num_replicas,
                block_id,
            )

        def lookup_entries(
            shard_id: int, entry_packets: pa.Table, requests: pa.Table
        ) -> pa.Table:
            entries = decompress_records(entry_packets["packet"], ENTRY_DTYPE)[0].view(
                [("key", "u8"), ("values", _VALUES_DTYPE)]
            )
            order = np.argsort(entries["key"])
            requested, senders = read_packets(requests, _KEY_DTYPE)
            return build_packets(
                lookup_sorted(
                    entries["key"][order],
                    entries["values"].take(order),
                    requested["key"],
                ),
                senders,
                shard_id,
            )

        def score_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = HashedTokens.of(decompress(rows["text"]))
            _, word_idx, pair_idx = build_lookup_keys(tokens)
            values, _ = read_packets(responses, _VALUES_DTYPE)
            counts = values["count"].astype(np.float64)
            parent_probability = values["parent"].astype(np.float64)
            table_counts = counts - values["joiners"] / samples
            context_idx = np.roll(word_idx, 1)
            is_known = counts[word_idx] > 0
            backoff_mass = (strength + discount * table_counts[context_idx]) * np.where(
                is_known, parent_probability[word_idx], unknown_probability
            )
            probability = (
                counts[pair_idx] - discount * table_counts[pair_idx] + backoff_mass
            ) / (strength + counts[context_idx])
            doc_indices = lengths_to_parent_indices(tokens.counts)
            return as_table(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": tokens.counts,
                    "n_known": np.bincount(doc_indices[is_known], minlength=len(rows)),
                    "base_score": np.bincount(
                        doc_indices, np.log10((counts[word_idx] + 1) / add_one_total)
                    ),
                    "score": np.bincount(
                        doc_indices, np.log10(np.minimum(probability, 1))
                    ),
                }
            )

        receivers = sequence(
            col("receiver") * num_replicas, (col("receiver") + 1) * num_replicas - 1
        )
        replicated_entries = self.entries.select(
            explode(receivers).alias("receiver"), "packet"
        )
        responses = cogroup_per_receiver(
            replicated_entries,
            apply_per_receiver(blocks.rows, build_requests, PACKET_SCHEMA),
            lookup_entries,
            PACKET_SCHEMA,
        )
        scores = cogroup_per_receiver(
            blocks.rows, responses, score_block, _SCORE_SCHEMA
        )
        return scores.withColumn(
            "perplexity", exp(-math.log(10) * col("score") / col("n_tokens"))
        )
