"""Shuffle billions of small records as compressed arrays.

A corpus has an n-gram for every few bytes of text, so one Spark row per n-gram would be many times
the size of the corpus. Instead, each task pre-aggregates its records and emits one row, a packet,
per receiver. Spark groups the packets by receiver, which can then reply to each sender. Document
blocks and receivers are assigned by hashing the data, so a retried task produces the same packets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from runrate.llm.arrays import is_run_start, distinct, lengths_to_offsets, lookup_sorted
from runrate.llm.frames import choose_num_partitions, estimate_text_bytes
from runrate.llm.workers import release_memory, add_library_to_worker_path
from runrate.operators.skew import find_hot_keys
from runrate.sources.scratch import materialize

# A task needs about 50x a block's text size in memory. Larger blocks produce fewer, larger packets.
BLOCK_BYTES = 4 << 20
PACKET_SCHEMA = "receiver long, sender long, packet binary"

_KEY_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
# Assumed row size for skew detection: an id is a hot key if its rows would fill a block.
_TYPICAL_TEXT_BYTES = 4096


def compress_records(batches: Sequence[np.ndarray]) -> pa.Array:
    """Byte-transpose and compress each record array. A ``key`` field is delta-encoded."""
    compressor = zstandard.ZstdCompressor(level=1)
    packets = []
    for records in batches:
        byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize).copy()
        if "key" in (records.dtype.names or ()):
            byte_matrix.reshape(-1).view(records.dtype)["key"][1:] -= records["key"][
                :-1
            ]
        packets.append(compressor.compress(byte_matrix.T.tobytes()))
    return pa.array(packets, pa.binary())


def decompress_records(
    packets: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packets, returning the concatenated records and the record count of each packet."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = packets.to_pylist()
    record_counts = np.array(
        [zstandard.frame_content_size(packet) // dtype.itemsize for packet in payloads],
        np.int64,
    )
    records = np.empty(record_counts.sum(), dtype)
    byte_matrix = records.view(np.uint8).reshape(-1, dtype.itemsize)
    for packet, (start, end) in zip(
        payloads, pairwise(lengths_to_offsets(record_counts)), strict=True
    ):
        byte_matrix[start:end] = (
            np.frombuffer(decompressor.decompress(packet), np.uint8)
            .reshape(dtype.itemsize, -1)
            .T
        )
        if "key" in (dtype.names or ()):
            records["key"][start:end] = records["key"][start:end].cumsum()
    return records, record_counts


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def assign_receivers(hashes: np.ndarray, num_receivers: int) -> np.ndarray:
    """Partition 64-bit hashes into equal ranges, so sorted hashes map to sorted receiver ids."""
    return (((hashes >> 32) * np.uint64(num_receivers)) >> 32).astype(np.int64)


def build_packets(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0
) -> pa.Table:
    """Build one packet for each run of records with the same receiver."""
    run_starts = np.flatnonzero(is_run_start(receivers))
    packets = compress_records(
        [records[start:end] for start, end in pairwise([*run_starts, len(records)])]
    )
    return pa.table(
        {
            "receiver": receivers[run_starts],
            "sender": np.full(len(run_starts), sender),
            "packet": packets,
        }
    )


def read_packets(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed records ordered by sender, and the sender id of each record."""
    packets = packets.sort_by("sender")
    records, record_counts = decompress_records(packets["packet"], dtype)
    return records, np.repeat(packets["sender"].to_numpy(), record_counts)


def apply_per_receiver(
    df: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by receiver and call ``func`` with each receiver's id and rows."""
    return df.groupBy("receiver").applyInArrow(
        lambda key, table: _call_group_function(func, key, table), schema
    )


def cogroup_per_receiver(
    df: DataFrame,
    packets: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by receiver and call ``func`` with each receiver's id, rows and incoming packets."""
    cogrouped = df.groupBy("receiver").cogroup(packets.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda key, left, right: _call_group_function(func, key, left, right), schema
    )


def _call_group_function(
    func: Callable[..., pa.Table], key: tuple[pa.Scalar], *tables: pa.Table
) -> pa.Table:
    result = func(key[0].as_py(), *tables)
    release_memory()
    return result


def decompress(texts: pa.ChunkedArray) -> pa.Array:
    """Decompress the texts of compressed ``DocumentBlocks`` to bytes. Null texts are returned as empty."""
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()),
        pa.large_binary(),
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    payloads = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, payloads), pa.binary()
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into blocks of roughly equal size, keyed by ``receiver``.

    Spark shuffles the texts only once, even if a query plan reads ``rows`` several times.
    """

    rows: DataFrame
    count: int
    n_bytes: int

    @staticmethod
    def of(
        docs: DataFrame, block_bytes: int, *extra_cols: Column, compressed: bool = False
    ) -> DocumentBlocks:
        """Partition documents into blocks with the columns ``doc_id``, ``text`` and any ``extra_cols``.

        ``compressed`` shrinks the shuffle far more than Spark's fast codec does; read such texts with ``decompress``.
        """
        add_library_to_worker_path(docs.sparkSession)
        n_bytes = estimate_text_bytes(docs)
        num_blocks = choose_num_partitions(docs.sparkSession, n_bytes, block_bytes)
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("receiver")
        text = (
            arrow_udf(_compress_texts, "binary")("text") if compressed else col("text")
        )
        df = docs.select(
            block_id,
            col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
            *extra_cols,
        )
        salted_df = _salt_hot_ids(
            df, num_blocks, max(block_bytes // _TYPICAL_TEXT_BYTES, 1)
        )
        return DocumentBlocks(salted_df.repartition("receiver"), num_blocks, n_bytes)


def _salt_hot_ids(df: DataFrame, num_blocks: int, hot_key_threshold: int) -> DataFrame:
    """Salt hot ids by row position, since hashing the data cannot separate identical rows.

    Positions may change when a task is retried, so these rows are materialized with their assigned blocks.
    """
    hot_keys = find_hot_keys(df, ["doc_id"], hot_key_threshold)
    if hot_keys is None:
        return df
    block_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks))
    return df.where(~hot_keys.matches).unionByName(
        materialize(df.where(hot_keys.matches).withColumn("receiver", block_id))
    )


class GlobalHashCounter:
    """Computes corpus-wide occurrence counts for the hashes in each block.

    Hashes are truncated to a width based on the corpus size. Collisions occasionally cause an overcount,
    which is consistent across blocks, but never an undercount.
    """

    def __init__(self, blocks: DocumentBlocks):
        self._counters = blocks.count
        self._dropped_bits = min(max(56 - blocks.n_bytes.bit_length(), 0), 32)

    def take(
        self, blocks: DocumentBlocks, hash_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count hashes globally and return each block's reply packets, omitting hashes that occur only once."""

        def count_block_hashes(block_id: int, docs: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                hash_func(docs) >> self._dropped_bits, return_counts=True
            )
            reducer_ids = assign_receivers(keys << self._dropped_bits, self._counters)
            return build_packets(
                make_records(_KEY_COUNT_DTYPE, key=keys, count=counts),
                reducer_ids,
                block_id,
            )

        def merge_counts(reducer_id: int, packets: pa.Table) -> pa.Table:
            records, senders = read_packets(packets, _KEY_COUNT_DTYPE)
            _, ranks = distinct(records["key"])
            records["count"] = np.minimum(
                np.bincount(ranks, records["count"]), np.iinfo(np.uint32).max
            )[ranks]
            duplicate_indices = np.flatnonzero(records["count"] > 1)
            return build_packets(
                records.take(duplicate_indices), senders[duplicate_indices], reducer_id
            )

        return apply_per_receiver(
            apply_per_receiver(blocks.rows, count_block_hashes, PACKET_SCHEMA),
            merge_counts,
            PACKET_SCHEMA,
        )

    def counts(self, replies: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's hashes in its reply packets."""
        records, _ = read_packets(replies, _KEY_COUNT_DTYPE)
        return np.maximum(
            lookup_sorted(
                records["key"].copy(), records["count"], hashes >> self._dropped_bits
            ),
            1,
        )
