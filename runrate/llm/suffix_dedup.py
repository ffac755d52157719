"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Each block of documents sorts its suffixes (``suffix_runs``) and partitions them into one run per merge task.
2. The runs are front-coded (each suffix omits the prefix it shares with its predecessor) and shuffled.
3. Each merge task does a k-way merge with a loser tree (``loser_tree``). This yields its partition of the
   suffix array, in which duplicate passages are adjacent, and the longest common prefix (LCP) lengths.
4. Each block receives its duplicate byte ranges and removes them.

Hashes are only used to select and partition candidate suffixes. Matches are always exact byte matches.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from runrate.llm.arrays import (
    is_run_start,
    to_binary_array,
    distinct,
    to_list_array,
    lengths_to_offsets,
)
from runrate.llm.exchange import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    GlobalHashCounter,
    compress_records,
    apply_per_receiver,
    cogroup_per_receiver,
    read_packets,
    make_records,
    build_packets,
    decompress_records,
)
from runrate.llm.frames import columns_except, table_maker
from runrate.llm.loser_tree import merge_runs
from runrate.llm.suffix_runs import (
    COVERAGE_DTYPE,
    NOT_COVERED,
    BlockSuffixes,
    SortedSuffixes,
    common_prefix_lengths,
    find_anchored_spans,
    to_padded_rows,
    build_sort_keys,
)
from runrate.llm.texts import TextBuffer

_BYTE_DTYPE = np.dtype("u1")
_SUFFIX_DTYPE = np.dtype(
    [("doc_id", "i8"), ("shared", "u2"), ("length", "u2"), ("lead_in", "u2")]
)
_RUN_SCHEMA = f"{PACKET_SCHEMA}, tails binary, lead_ins binary"
_RESULT_SCHEMA = "n_bytes long, removed_spans array<struct<start: long, length: long>>, kept_bytes binary, text string"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_above: int = 20_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are found in the original input and never cross document boundaries. Every row is returned with
    its original size ``n_bytes``, its maximal ``removed_spans`` and its ``kept_bytes``. ``text`` is decoded
    from ``kept_bytes``, dropping any character split by a removal. These columns overwrite existing ones of
    the same name; other columns pass through. ``block_bytes`` and the hot key threshold ``crowded_above``
    (see ``BlockSuffixes``) control task size and do not affect the result.

    Null text is treated as empty and stays null. Each text is processed by a single task regardless of length.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null ids sort
    last. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 1 and 4096")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    result_cols = result_schema.fieldNames()
    make_table = table_maker(result_schema)
    blocks = DocumentBlocks.of(
        docs, block_bytes, struct(*columns_except(docs, *result_cols)).alias("row")
    )
    hash_counter = GlobalHashCounter(blocks)
    num_merge_tasks = blocks.count

    def get_span_keys(rows: pa.Table) -> np.ndarray:
        return find_anchored_spans(
            TextBuffer(rows["text"]), _get_doc_ids(rows), min_bytes
        ).key

    def build_block_suffixes(
        rows: pa.Table, texts: TextBuffer, key_counts: pa.Table
    ) -> BlockSuffixes:
        spans = find_anchored_spans(texts, _get_doc_ids(rows), min_bytes)
        counts = hash_counter.counts(key_counts, spans.key)
        hot_keys = np.unique(spans.key[counts > crowded_above])
        return BlockSuffixes(
            texts, spans.take(counts > 1), hot_keys, min_bytes, num_merge_tasks
        )

    def sort_block(block_id: int, rows: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _build_front_coded_runs(
            build_block_suffixes(rows, TextBuffer(rows["text"]), key_counts).sent,
            block_id,
        )

    def deduplicate_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = TextBuffer(rows["text"])
        suffixes = build_block_suffixes(
            rows, texts, responses.filter(pc.invert(responses["is_cover"]))
        )
        coverage, _ = read_packets(
            responses.filter(responses["is_cover"]), COVERAGE_DTYPE
        )
        deduped_columns = _remove_covered_bytes(
            texts, suffixes.covered_bytes(coverage), rows["text"].is_null().to_numpy()
        )
        return make_table(deduped_columns).append_column("row", rows["row"])

    key_counts_df = hash_counter.take(blocks, get_span_keys)
    coverage_df = apply_per_receiver(
        cogroup_per_receiver(blocks.rows, key_counts_df, sort_block, _RUN_SCHEMA),
        _make_merge_function(min_bytes),
        PACKET_SCHEMA,
    )
    responses_df = key_counts_df.withColumn("is_cover", lit(False)).unionByName(
        coverage_df.withColumn("is_cover", lit(True))
    )
    deduped_df = cogroup_per_receiver(
        blocks.rows,
        responses_df,
        deduplicate_block,
        result_schema.add(blocks.rows.schema["row"]),
    )
    return deduped_df.select("row.*", *result_cols)


def _get_doc_ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _build_front_coded_runs(sorted_suffixes: SortedSuffixes, block_id: int) -> pa.Table:
    spans = sorted_suffixes.distinct
    suffix_lengths = spans.end - spans.anchor
    context_lengths = spans.anchor - spans.start
    run_starts = np.flatnonzero(is_run_start(sorted_suffixes.receivers))
    lcp = common_prefix_lengths(sorted_suffixes.suffixes, suffix_lengths)
    lcp[run_starts] = 0

    def compress_byte_ranges(
        rows: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
    ) -> pa.Array:
        prefix_masks = np.tri(rows.shape[1] + 1, rows.shape[1], -1, bool)
        data = rows[prefix_masks[ends] & ~prefix_masks[starts]]
        run_offsets = lengths_to_offsets(ends - starts)[[*run_starts, -1]]
        return compress_records(
            [data[start:end] for start, end in pairwise(run_offsets)]
        )

    suffixes = make_records(
        _SUFFIX_DTYPE,
        doc_id=spans.doc_id,
        shared=lcp,
        length=suffix_lengths,
        lead_in=context_lengths,
    )
    runs = build_packets(suffixes, sorted_suffixes.receivers, block_id).append_column(
        "tails", compress_byte_ranges(sorted_suffixes.suffixes, lcp, suffix_lengths)
    )
    return runs.append_column(
        "lead_ins", compress_byte_ranges(sorted_suffixes.lead_ins, 0, context_lengths)
    )


def _make_merge_function(window_size: int):
    def merge(merge_task_id: int, runs: pa.Table) -> pa.Table:
        suffixes, run_sizes = decompress_records(runs["packet"], _SUFFIX_DTYPE)
        tail_bytes = decompress_records(runs["tails"], _BYTE_DTYPE)[0].tobytes()
        tail_offsets = lengths_to_offsets(
            suffixes["length"] - suffixes["shared"]
        ).tolist()
        tails = [tail_bytes[start:end] for start, end in pairwise(tail_offsets)]
        order, lcp = map(
            np.array,
            merge_runs(
                suffixes["shared"].tolist(),
                tails,
                lengths_to_offsets(run_sizes).tolist(),
            ),
        )
        context_bytes = decompress_records(runs["lead_ins"], _BYTE_DTYPE)[0]
        context_lengths = suffixes["lead_in"]
        left_contexts = to_padded_rows(
            context_bytes,
            lengths_to_offsets(context_lengths)[order],
            context_lengths[order],
            window_size // 2 + 1,
        )
        coverage = np.empty(len(order), COVERAGE_DTYPE)
        coverage.put(
            order,
            _find_duplicate_ranges(
                suffixes.take(order), lcp, left_contexts, window_size
            ),
        )
        return build_packets(
            coverage, np.repeat(runs["sender"].to_numpy(), run_sizes), merge_task_id
        )

    return merge


def _find_duplicate_ranges(
    suffixes: np.ndarray, lcp: np.ndarray, left_contexts: np.ndarray, window_size: int
) -> np.ndarray:
    """Given sorted suffixes, return the range of each one's span that also occurs in an earlier document.

    Two windows starting ``shift`` bytes before their suffixes are equal if those left context bytes match
    and the suffixes are in the same LCP interval, whose common prefix covers the rest of the window.
    """
    doc_ids, suffix_lengths, context_lengths = (
        suffixes[name].astype(np.int64) for name in ("doc_id", "length", "lead_in")
    )
    context_order = np.argsort(
        build_sort_keys(left_contexts, context_lengths), kind="stable"
    )
    context_lcp = common_prefix_lengths(
        left_contexts[context_order], context_lengths[context_order]
    )
    context_ranks = np.argsort(context_order)
    coverage = np.full(len(suffixes), NOT_COVERED)
    for shift in range(window_size // 2 + 1):
        candidates = np.flatnonzero(
            (context_lengths >= shift) & (suffix_lengths >= window_size - shift)
        )
        interval_ids = np.cumsum(lcp < window_size - shift)[candidates]
        context_ids = np.cumsum(context_lcp < shift)[context_ranks[candidates]]
        unique_indices, group_ids = distinct(
            interval_ids * (len(suffixes) + 1) + context_ids
        )
        min_doc_ids = doc_ids[candidates[unique_indices]]
        np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
        duplicates = candidates[doc_ids[candidates] > min_doc_ids[group_ids]]
        coverage["start"][duplicates] = context_lengths[duplicates] - shift
        coverage["end"][duplicates] = np.maximum(
            coverage["end"][duplicates],
            context_lengths[duplicates] - shift + window_size,
        )
    return coverage


def _remove_covered_bytes(
    texts: TextBuffer, is_covered: np.ndarray, is_null: np.ndarray
) -> dict[str, object]:
    spans = texts.runs(is_covered)
    starts = spans.starts - np.repeat(texts.offsets[:-1], spans.counts)
    removed_spans = pa.StructArray.from_arrays(
        [starts, spans.lengths], ["start", "length"]
    )
    keep_mask = ~is_covered
    keep_mask[texts.offsets[1:] - 1] = False
    kept_bytes = to_binary_array(
        texts.data[keep_mask], lengths_to_offsets(texts.count(keep_mask))
    )
    return {
        "n_bytes": texts.lengths,
        "removed_spans": to_list_array(removed_spans, spans.offsets),
        "kept_bytes": kept_bytes,
        "text": pa.array(
            [text.decode(errors="ignore") for text in kept_bytes.to_pylist()],
            pa.string(),
            mask=is_null,
        ),
    }
