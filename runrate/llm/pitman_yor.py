"""Fit a hierarchical Pitman-Yor language model by Gibbs sampling (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each table adds a customer to the parent restaurant shared by all contexts. The parent's
base distribution is uniform over the vocabulary plus one unknown word.

Given two auxiliary variables per word, the table counts of all bigrams (dishes) can be resampled
independently (see ``seating``). Bigrams are therefore partitioned into the cells of a 2D grid, which
spreads a frequent word over a whole row and column, and words are partitioned into shards. In each sweep,
cells resample their table counts and send them to the shards; the shards resample the parent and reply
with new auxiliary variables. Only a few aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from runrate.llm.arrays import distinct
from runrate.llm.exchange import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    compress_records,
    apply_per_receiver,
    cogroup_per_receiver,
    read_packets,
    assign_receivers,
    make_records,
    build_packets,
    decompress_records,
)
from runrate.llm.frames import (
    choose_num_partitions,
    releasing_shuffles,
    table_maker,
    estimate_text_bytes,
)
from runrate.llm.language_model import (
    ENTRY_DTYPE,
    PitmanYorModel,
    HashedTokens,
    hash_pairs,
    pair_keys,
    word_keys,
)
from runrate.llm.seating import sample_new_table_factor, sample_table_counts
from runrate.llm.texts import iter_chunks
from runrate.llm.workers import add_library_to_worker_path
from runrate.operators.frames import union_all
from runrate.sources.scratch import materialize, materialized

# A bigram (dish) record, keyed by its context word.
_DISH_DTYPE = np.dtype([("key", "u8"), ("word", "u8"), ("count", "u8")])
# Per-word aggregates over bigrams: customer count, tables in the word's own restaurant, and tables serving the word.
_COUNTS_DTYPE = np.dtype(
    [("key", "u8"), ("count", "u8"), ("own_tables", "u8"), ("serving_tables", "u8")]
)
_DRAW_DTYPE = np.dtype([("openness", "f4"), ("weight", "f4")])
_SAMPLE_DTYPE = np.dtype(
    [("own_tables", "u8"), ("serving_tables", "u8"), ("parent_tables", "u8")]
)

_CELL_SCHEMA = "receiver long, lone binary, repeated binary"
_SHARD_SCHEMA = "receiver long, words binary, tokens long, vocabulary_size long"
_SWEEP_SCHEMA = (
    "receiver long, replies array<struct<receiver: long, sender: long, packet: binary>>, sample binary, "
    "customers long, tables long, weight double"
)


class _ParentTotals(NamedTuple):
    """Parent restaurant totals after a sweep. ``weight`` is the sum of the sampled word weights."""

    customers: int
    tables: int
    weight: float


def fit_pitman_yor(
    docs: DataFrame,
    *,
    discount: float = 0.9,
    strength: float = 10.0,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> PitmanYorModel:
    """Fit the model on ``text``, averaging predictions over ``samples`` sweeps after ``burn_in`` initial sweeps.

    The parent's predictive probabilities are averaged over the samples, as are those of each context
    given that average. A null or empty text counts as one end token, and duplicate rows are all counted. A
    model fitted on empty input contains only the unknown word and assigns probability 1 to every text.
    """
    if not (0 < discount < 1 and strength > 0 and burn_in >= 1 and samples >= 1):
        raise ValueError(
            "the discount must lie between 0 and 1, and strength, burn_in and samples must be positive"
        )
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    num_partitions = choose_num_partitions(
        spark, estimate_text_bytes(docs), block_bytes
    )
    side = math.isqrt(num_partitions - 1) + 1
    sampler = _GibbsSampler(
        discount,
        strength,
        seed,
        side,
        choose_num_partitions(spark, num_partitions, 8),
        num_partitions,
    )
    with releasing_shuffles(spark), ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        bigram_counts = docs.select("text").mapInArrow(
            partial(sampler.count_dishes, block_bytes), PACKET_SCHEMA
        )
        cells = materialize_scoped(
            apply_per_receiver(bigram_counts, sampler.gather_cell, _CELL_SCHEMA)
        )
        shards = materialize_scoped(
            apply_per_receiver(
                cells.mapInArrow(sampler.tally_cells, PACKET_SCHEMA),
                sampler.gather_shard,
                _SHARD_SCHEMA,
            )
        )
        num_tokens, vocabulary_size = _sum_columns(shards, "tokens", "vocabulary_size")
        repeated = cells.select("receiver", "repeated")
        words = shards.select("receiver", "words")

        sweeps = []
        parents = [_ParentTotals(0, vocabulary_size, 1.0)]
        for sweep in range(burn_in + samples):
            if sweeps:
                resample_cell = partial(sampler.reseat_cell, sweep, parents[-1])
                count_packets = cogroup_per_receiver(
                    repeated, _explode_replies(sweeps[-1]), resample_cell, PACKET_SCHEMA
                )
            else:
                count_packets = repeated.mapInArrow(sampler.seat_apart, PACKET_SCHEMA)
            resample_parent = partial(
                sampler.reseat_parent, sweep, parents[-1], vocabulary_size
            )
            sweeps.append(
                materialize_scoped(
                    cogroup_per_receiver(
                        words, count_packets, resample_parent, _SWEEP_SCHEMA
                    )
                )
            )
            parents.append(
                _ParentTotals(*_sum_columns(sweeps[-1], *_ParentTotals._fields))
            )

        sample_sweeps = range(burn_in, burn_in + samples)
        unknown_prob = float(
            np.mean([sampler.base_share(parents[sweep + 1]) for sweep in sample_sweeps])
        ) / (vocabulary_size + 1)
        draws = union_all(
            _explode_replies(sweeps[sweep - 1]).withColumn("sweep", lit(sweep))
            for sweep in sample_sweeps
        )
        word_samples = union_all(
            sweeps[sweep].select("receiver", "sample", lit(sweep).alias("sweep"))
            for sweep in sample_sweeps
        )
        entries = [
            cells.select("lone").mapInArrow(
                partial(sampler.lone_entries, num_tokens), PACKET_SCHEMA
            ),
            cogroup_per_receiver(
                repeated,
                draws,
                partial(sampler.repeated_entries, num_tokens, parents, sample_sweeps),
                PACKET_SCHEMA,
            ),
            cogroup_per_receiver(
                words,
                word_samples,
                partial(sampler.word_entries, parents, unknown_prob),
                PACKET_SCHEMA,
            ),
        ]
        model_entries = materialize(union_all(entries))
    return PitmanYorModel(
        model_entries,
        num_partitions,
        num_tokens,
        vocabulary_size,
        unknown_prob,
        discount,
        strength,
        samples,
    )


def _sum_columns(df: DataFrame, *columns: str) -> list:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _explode_replies(sweep_df: DataFrame) -> DataFrame:
    return sweep_df.select(inline("replies"))


class _GibbsSampler:
    """Executor-side sampling steps. A singleton bigram always has exactly one table, so it is never resampled."""

    def __init__(
        self,
        discount: float,
        strength: float,
        seed: int,
        side: int,
        word_shards: int,
        model_shards: int,
    ):
        self._discount = discount
        self._strength = strength
        self._seed = seed
        self._side = side
        self._word_shards = word_shards
        self._model_shards = model_shards
        self._cell_row, self._shard_row, self._sweep_row = map(
            table_maker, (_CELL_SCHEMA, _SHARD_SCHEMA, _SWEEP_SCHEMA)
        )

    def base_share(self, parent: _ParentTotals) -> float:
        """Return the probability that the parent's next customer opens a new table."""
        return (self._strength + self._discount * parent.tables) / (
            self._strength + parent.customers
        )

    def count_dishes(
        self, block_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the bigrams in each chunk of texts and route the partial counts to their grid cells."""
        for texts in (
            batch[0][chunk]
            for batch in batches
            for chunk in iter_chunks(batch[0], block_bytes)
        ):
            tokens = HashedTokens.of(texts)
            bigrams = _merge_dishes(
                make_records(
                    _DISH_DTYPE, key=tokens.contexts, word=tokens.words, count=1
                )
            )
            cell_ids = assign_receivers(
                bigrams["key"], self._side
            ) * self._side + assign_receivers(bigrams["word"], self._side)
            order = np.argsort(
                cell_ids.astype(np.min_scalar_type(self._side**2)), kind="stable"
            )
            yield from build_packets(bigrams.take(order), cell_ids[order]).to_batches()

    def gather_cell(self, cell_id: int, packets: pa.Table) -> pa.Table:
        """Aggregate a cell's bigram counts and split them into singleton and repeated bigrams."""
        bigrams = _merge_dishes(decompress_records(packets["packet"], _DISH_DTYPE)[0])
        is_singleton = bigrams["count"] == 1
        singletons = compress_records([bigrams.compress(is_singleton)])
        repeated = compress_records([bigrams.compress(~is_singleton)])
        return self._cell_row(
            {"receiver": [cell_id], "lone": singletons, "repeated": repeated}
        )

    def tally_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit partial word counts and table counts, including only the first table of each bigram."""
        for row in _iter_single_rows(batches):
            bigrams, _ = decompress_records(
                pa.concat_arrays([row["lone"], row["repeated"]]), _DISH_DTYPE
            )
            yield from self._report(
                0, bigrams, np.ones(len(bigrams)), bigrams["count"]
            ).to_batches()

    def gather_shard(self, shard_id: int, packets: pa.Table) -> pa.Table:
        """Aggregate a shard's partial counts by word."""
        partial_counts, _ = decompress_records(packets["packet"], _COUNTS_DTYPE)
        unique_indices, inverse = distinct(partial_counts["key"])
        sums = {
            name: np.bincount(inverse, partial_counts[name])
            for name in _COUNTS_DTYPE.names[1:]
        }
        words = make_records(
            _COUNTS_DTYPE, key=partial_counts["key"][unique_indices], **sums
        )
        totals = {
            "tokens": [int(words["count"].sum())],
            "vocabulary_size": [len(words)],
        }
        return self._shard_row(
            {"receiver": [shard_id], "words": compress_records([words]), **totals}
        )

    def seat_apart(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Initialize the Markov chain with one table per customer."""
        for row in _iter_single_rows(batches):
            bigrams, _ = decompress_records(row["repeated"], _DISH_DTYPE)
            yield from self._report(
                row["receiver"][0].as_py(), bigrams, bigrams["count"] - 1
            ).to_batches()

    def reseat_cell(
        self,
        sweep: int,
        parent: _ParentTotals,
        cell_id: int,
        cell_data: pa.Table,
        draws: pa.Table,
    ) -> pa.Table:
        """Resample a cell's table counts and emit them, excluding the first table of each bigram."""
        bigrams, _ = decompress_records(cell_data["repeated"], _DISH_DTYPE)
        return self._report(
            cell_id, bigrams, self._tables(sweep, parent, cell_id, bigrams, draws) - 1
        )

    def reseat_parent(
        self,
        sweep: int,
        parent: _ParentTotals,
        vocabulary_size: int,
        shard_id: int,
        shard_data: pa.Table,
        count_packets: pa.Table,
    ) -> pa.Table:
        """Resample the parent's table counts for a shard's words and draw auxiliary variables for the next sweep."""
        words, _ = decompress_records(shard_data["words"], _COUNTS_DTYPE)
        partial_counts, cell_ids = read_packets(count_packets, _COUNTS_DTYPE)
        word_indices = np.searchsorted(words["key"].copy(), partial_counts["key"])
        own_tables, customers = (
            words[name] + np.bincount(word_indices, partial_counts[name], len(words))
            for name in ("own_tables", "serving_tables")
        )
        rng = np.random.default_rng([self._seed, sweep, 1, shard_id])
        shared_rng = np.random.default_rng([self._seed, sweep, 2])
        parent_factor = sample_new_table_factor(
            parent.tables, self._discount, self._strength, shared_rng
        )
        table_counts = sample_table_counts(
            customers, parent_factor / (vocabulary_size + 1), self._discount, rng
        )
        # Normalized gamma draws form a Dirichlet draw. The new-table mass is fixed at its mean and spread uniformly.
        weights = rng.standard_gamma(customers - self._discount * table_counts)
        weights += (self._strength + self._discount * parent.tables) / (
            vocabulary_size + 1
        )
        context_factors = sample_new_table_factor(
            own_tables, self._discount, self._strength, rng
        )
        replies = build_packets(
            make_records(_DRAW_DTYPE, openness=context_factors, weight=weights).take(
                word_indices
            ),
            cell_ids,
            shard_id,
        ).to_pylist()
        sample = make_records(
            _SAMPLE_DTYPE,
            own_tables=own_tables,
            serving_tables=customers,
            parent_tables=table_counts,
        )
        # Round up to a multiple of 1/64 so the floating-point sum is exact regardless of shard completion order.
        total_weight = math.ceil(weights.sum() * 64) / 64
        totals = {
            "customers": [int(customers.sum())],
            "tables": [int(table_counts.sum())],
            "weight": [total_weight],
        }
        return self._sweep_row(
            {
                "receiver": [shard_id],
                "replies": [replies],
                "sample": compress_records([sample]),
                **totals,
            }
        )

    def lone_entries(
        self, num_tokens: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build the model entries for singleton bigrams."""
        for row in _iter_single_rows(batches):
            bigrams, _ = decompress_records(row["lone"], _DISH_DTYPE)
            keys = pair_keys(bigrams["key"], bigrams["word"], num_tokens)
            yield from self._entries(key=keys, count=1).to_batches()

    def repeated_entries(
        self,
        num_tokens: int,
        parents: Sequence[_ParentTotals],
        sample_sweeps: range,
        cell_id: int,
        cell_data: pa.Table,
        draws: pa.Table,
    ) -> pa.Table:
        """Build the model entries for repeated bigrams. Table counts are recomputed from the same seeds, not stored."""
        bigrams, _ = decompress_records(cell_data["repeated"], _DISH_DTYPE)
        table_counts = [
            self._tables(
                s,
                parents[s],
                cell_id,
                bigrams,
                draws.filter(pc.equal(draws["sweep"], s)),
            )
            for s in sample_sweeps
        ]
        keys = pair_keys(bigrams["key"], bigrams["word"], num_tokens)
        joiners = len(sample_sweeps) * bigrams["count"] - np.sum(
            table_counts, axis=0, dtype=np.uint64
        )
        return self._entries(key=keys, count=bigrams["count"], joiners=joiners)

    def word_entries(
        self,
        parents: Sequence[_ParentTotals],
        unknown_prob: float,
        _: int,
        shard_data: pa.Table,
        sample_rows: pa.Table,
    ) -> pa.Table:
        """Build the unigram model entries for a shard's words."""
        words, _ = decompress_records(shard_data["words"], _COUNTS_DTYPE)
        sample_rows = sample_rows.sort_by("sweep")
        samples = decompress_records(sample_rows["sample"], _SAMPLE_DTYPE)[0].reshape(
            len(sample_rows), -1
        )
        normalizers = np.array(
            [
                [self._strength + parents[sweep + 1].customers]
                for sweep in sample_rows["sweep"].to_pylist()
            ]
        )
        discounted_probs = (
            samples["serving_tables"] - self._discount * samples["parent_tables"]
        ) / normalizers
        joiners = (words["count"] - samples["own_tables"]).sum(axis=0)
        parent_probs = discounted_probs.mean(axis=0) + unknown_prob
        return self._entries(
            key=word_keys(words["key"]),
            count=words["count"],
            joiners=joiners,
            parent=parent_probs,
        )

    def _tables(
        self,
        sweep: int,
        parent: _ParentTotals,
        cell_id: int,
        bigrams: np.ndarray,
        replies: pa.Table,
    ) -> np.ndarray:
        draws, _ = read_packets(replies, _DRAW_DTYPE)
        _, context_indices, word_indices = _index_vocabulary(bigrams)
        rate = (
            draws["openness"][context_indices].astype(np.float64)
            * draws["weight"][word_indices]
            / parent.weight
        )
        return sample_table_counts(
            bigrams["count"],
            rate,
            self._discount,
            np.random.default_rng([self._seed, sweep, 3, cell_id]),
        )

    def _report(
        self,
        cell_id: int,
        bigrams: np.ndarray,
        table_counts: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> pa.Table:
        keys, context_indices, word_indices = _index_vocabulary(bigrams)
        partial_counts = make_records(
            _COUNTS_DTYPE,
            key=keys,
            count=0 if counts is None else np.bincount(word_indices, counts, len(keys)),
            own_tables=np.bincount(context_indices, table_counts, len(keys)),
            serving_tables=np.bincount(word_indices, table_counts, len(keys)),
        )
        return build_packets(
            partial_counts, assign_receivers(keys, self._word_shards), cell_id
        )

    def _entries(self, **fields: np.ndarray | int) -> pa.Table:
        entries = make_records(ENTRY_DTYPE, **fields).take(np.argsort(fields["key"]))
        return build_packets(
            entries, assign_receivers(entries["key"], self._model_shards)
        )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _merge_dishes(bigrams: np.ndarray) -> np.ndarray:
    """Sum the counts per distinct bigram. The result is sorted by context and independent of input order."""
    unique_indices, inverse = distinct(hash_pairs(bigrams["key"], bigrams["word"]))
    merged = bigrams.take(unique_indices)
    merged["count"] = np.bincount(inverse, bigrams["count"])
    return merged.take(
        np.sort(
            merged["key"] >> 32 << 32 | np.arange(len(merged), dtype=np.uint64)
        ).astype(np.uint32)
    )


def _index_vocabulary(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigrams' sorted vocabulary and the vocabulary indices of each bigram's context and word."""
    all_words = np.concatenate([bigrams["key"], bigrams["word"]])
    unique_indices, inverse = distinct(all_words)
    return all_words[unique_indices], inverse[: len(bigrams)], inverse[len(bigrams) :]
