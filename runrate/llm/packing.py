"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into sequences whose lengths follow the binary decomposition of its token count.
Each is a standalone training sequence, so none crosses a document boundary or needs padding. Sequences
are bucketed by length, and batches with a fixed token count are drawn from each bucket.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runrate.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from runrate.llm.frames import table_maker
from runrate.llm.texts import iter_chunks
from runrate.llm.tokenizing import encoder_for
from runrate.llm.workers import release_memory, add_library_to_worker_path

# Tokenizer file and end-of-document token id used by the corpus jobs.
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, batch_id long"
_CHUNK_BYTES = 2 << 20
# A sequence id bit-packs the input partition id, the bucket and the sequence's slot in that bucket.
_BUCKET_BITS, _PLACE_BITS = 5, 33


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and log2 length of each sequence, longest first within each document."""
    exponents = np.arange(max_length.bit_length())[::-1]
    seq_counts = doc_tokens[:, None] >> exponents
    seq_counts[:, 1:] &= 1
    return lengths_to_parent_indices(seq_counts.sum(axis=1)), np.repeat(
        np.tile(exponents, len(doc_tokens)), seq_counts.ravel()
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 8192
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and return one row per sequence, without a shuffle.

    ``token_ids`` holds ``length`` little-endian uint32 ids, starting at offset ``start`` of the document's
    ``doc_tokens`` tokens. Sequences sharing a ``batch_id`` have the same length and total ``batch_tokens`` tokens;
    only the last batch of each bucket and input partition can be smaller. Batches preserve input order.

    A null or empty text yields one sequence containing only ``end_id``. A long text yields as many full
    ``max_length`` sequences as fit. Each row is treated as a separate document, including duplicates and
    rows with null ids. Other columns are ignored, and empty input produces empty output.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    add_library_to_worker_path(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    make_table = table_maker(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        bucket_sizes = np.zeros(max_length.bit_length(), np.int64)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            token_ids, token_counts = encoder.encode(rows["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            doc_tokens = token_counts + 1
            doc_indices, buckets = decompose_lengths(doc_tokens, max_length)
            lengths = 1 << buckets
            slots = _assign_bucket_slots(buckets, bucket_sizes)
            offsets = lengths_to_offsets(lengths)
            sequence_ids = (
                (partition_id << _BUCKET_BITS | buckets) << _PLACE_BITS
            ) + slots
            sequences = {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_indices],
                "length": lengths,
                "token_ids": to_binary_array(token_ids, offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "batch_id": sequence_ids - slots % (batch_tokens // lengths),
            }
            yield from make_table(sequences).to_batches()
            release_memory()

    texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new Parquet directory, partitioned by length for batching by a data loader."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _assign_bucket_slots(buckets: np.ndarray, bucket_sizes: np.ndarray) -> np.ndarray:
    """Assign each sequence the next free slot in its bucket, updating ``bucket_sizes`` in place."""
    slots = np.empty(len(buckets), np.int64)
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        slots[indices] = bucket_sizes[bucket] + np.arange(len(indices))
        bucket_sizes[bucket] += len(indices)
    return slots
