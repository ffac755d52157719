"""Exact Jaccard similarity self-join on word shingles using prefix trees, and grouping of the matches.

1. Count shingles across the corpus and order them by ascending frequency. A shingle that occurs once cannot
   match, so documents with too many of those are pruned early. Equal-sized sets that differ only in such
   shingles (copies, filled-in templates) have the same similarity to every other set and are deduplicated.
2. Apply prefix filtering: two similar sets share a shingle between the prefix of the larger set and a shorter
   prefix of the smaller one (Xiao et al., WWW 2008). Each such shingle picks one of its sets as leader, and
   sets are grouped by leader.
3. Index each group in a prefix tree and probe it with the group's own sets (``prefix_tree``). Large groups
   are split into partitions, and each pair of partitions is joined in a separate task.
4. Each task emits only per-set link counts and connectivity, never the matching pairs.

Shingles are identified by a 57-bit hash, and whole sets by a 128-bit hash.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from runrate.llm.arrays import is_run_start, flatten, lengths_to_offsets
from runrate.llm.exchange import (
    BLOCK_BYTES,
    DocumentBlocks,
    GlobalHashCounter,
    cogroup_per_receiver,
)
from runrate.llm.frames import releasing_shuffles, table_maker
from runrate.llm.prefix_tree import TokenBitmapIndex, PrefixTree
from runrate.llm.texts import TextBuffer
from runrate.operators.components import connected_components
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize, materialized

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_id binary, clique binary, "
    "tokens binary, prefix array<long>, short_prefix long"
)
_LINK_SCHEMA = "set_id binary, root binary, n_links long"
_HASH_BITS = 57


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
    tree_tokens: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the
    other documents linked directly. ``block_bytes`` and ``tree_tokens`` only affect task size, not results.

    Null texts and texts without words have no shingles and no links. Texts are never truncated.
    Duplicate rows link to each other. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must lie above 0 and at most at 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with (
        releasing_shuffles(docs.sparkSession),
        materialized(
            _build_profiles(docs, shingle_words, exact_threshold, block_bytes)
        ) as profiles,
        materialized(_deduplicate_sets(profiles)) as sets,
        materialized(_find_links(sets, exact_threshold, tree_tokens)) as links,
    ):
        components = connected_components(
            links.select("set_id", "root").toDF("a", "b")
        ).toDF("set_id", "component")
        linked_sets = materialize(
            components.join(
                links.groupBy("set_id").agg(F.sum("n_links").alias("outward")), "set_id"
            )
        )
        members = profiles.select("doc_id", "text_hash", "n_shingles", "clique")
        singleton_columns = {"component_id": col("doc_id"), "n_links": lit(0)}
        singletons = members.where(col("clique").isNull()).withColumns(
            singleton_columns
        )
        labelled = skew_aware_join(
            filter_not_null(members, "clique"),
            _label_cliques(profiles, linked_sets),
            ["clique"],
            "inner",
        )
        return materialize(labelled.unionByName(singletons).drop("clique"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_similarity_groups``, with all its columns.

    Rows with the same id and text are deduplicated. Documents without words belong to no group and are kept.
    """
    groups = find_similarity_groups(docs, shingle_words, threshold)
    representatives = groups.where(col("doc_id").eqNullSafe(col("component_id")))
    # Use a single string key so that the join and the deduplication share a shuffle, and null ids still match.
    doc_id = col("doc_id").cast("long")
    keyed_docs = docs.select(
        concat_ws(" ", doc_id, xxhash64("text")).alias("identity"),
        struct("*").alias("row"),
    )
    matched_docs = keyed_docs.join(
        representatives.select(concat_ws(" ", doc_id, "text_hash").alias("identity")),
        "identity",
        "left_semi",
    )
    return matched_docs.dropDuplicates(["identity"]).select("row.*")


def build_shingle_sets(
    column: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    texts = TextBuffer(column, lower=True)
    words = texts.words()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = texts.word_windows(words, shingle_words, counts)
    offsets = lengths_to_offsets(counts)
    hashes = hashes >> 64 - _HASH_BITS << 64 - _HASH_BITS
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _build_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute each document's set size and, unless it is pruned, its shared shingles as globally ordered tokens.

    Documents with the same size and tokens share a ``set_id``, and also a ``clique`` if they link to each other.
    """
    blocks = DocumentBlocks.of(docs, block_bytes, xxhash64("text").alias("text_hash"))
    counter = GlobalHashCounter(blocks)
    as_table = table_maker(_PROFILE_SCHEMA)

    def profile_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(rows["text"], shingle_words)
        counts = counter.counts(responses, hashes)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
        # A prefix omits (minimum overlap - 1) tokens. The short prefix assumes the other set is at least as large.
        prefix_lengths = n_shared + 1 - _ceil_multiply(sizes, threshold)
        short_prefix_lengths = (
            n_shared + 1 - _ceil_multiply(sizes, 2 * threshold / (1 + threshold))
        )
        set_columns = {
            name: [None] * len(rows)
            for name in ("set_id", "clique", "tokens", "prefix")
        }
        for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
            row_slice = slice(offsets[row], offsets[row + 1])
            is_shared = counts[row_slice] > 1
            # Put the frequency bucket in the token's high bits so that the rarest shingles sort first.
            frequency_buckets = np.minimum(
                2 * np.log2(counts[row_slice][is_shared] - 0.5), 62
            ).astype(np.uint64)
            tokens = np.sort(
                frequency_buckets << _HASH_BITS
                | hashes[row_slice][is_shared] >> 64 - _HASH_BITS
            ).astype(np.int64)
            set_id = set_columns["set_id"][row] = xxhash.xxh3_128_digest(
                np.append(tokens, sizes[row])
            )
            set_columns["clique"][row] = (
                set_id
                if short_prefix_lengths[row] > 0
                else xxhash.xxh3_128_digest(hashes[row_slice])
            )
            set_columns["tokens"][row], set_columns["prefix"][row] = (
                tokens.tobytes(),
                tokens[: prefix_lengths[row]],
            )
        id_columns = {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"]}
        return as_table(
            {
                **id_columns,
                "n_shingles": sizes,
                **set_columns,
                "short_prefix": short_prefix_lengths,
            }
        )

    responses = counter.take(
        blocks, lambda rows: build_shingle_sets(rows["text"], shingle_words)[0]
    )
    return cogroup_per_receiver(blocks.rows, responses, profile_block, _PROFILE_SCHEMA)


def _ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return (sizes * ratio.numerator + ratio.denominator - 1) // ratio.denominator


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    first_values = [
        first(name).alias(name)
        for name in ("n_shingles", "tokens", "prefix", "short_prefix")
    ]
    return (
        filter_not_null(profiles, "set_id")
        .groupBy("set_id")
        .agg(*first_values, count("*").alias("copies"))
    )


def _label_cliques(profiles: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` per clique from each linked set's component and ``outward`` count."""
    aggregates = count("*").alias("members"), F.min("doc_id").alias("first_id")
    cliques = (
        filter_not_null(profiles, "clique").groupBy("clique", "set_id").agg(*aggregates)
    )
    clique_components = materialize(
        skew_aware_join(
            cliques, linked_sets, ["set_id"], probe=filter_not_null(profiles, "set_id")
        ).select(
            "clique",
            "first_id",
            coalesce("component", "clique").alias("component"),
            (coalesce("outward", lit(0)) + col("members") - 1).alias("n_links"),
        )
    )
    component_ids = clique_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_join(
        clique_components, component_ids, ["component"], "inner"
    ).select("clique", "component_id", "n_links")


def _find_prefix_leaders(sets: DataFrame) -> DataFrame:
    """Return, for each set, the sorted ``leaders`` of the prefix tokens that can produce a candidate pair."""
    postings = sets.select(
        "set_id",
        "n_shingles",
        "short_prefix",
        posexplode("prefix").alias("place", "token"),
    )
    can_link = (count("*") > 1) & bool_or(col("place") < col("short_prefix"))
    token_leaders = postings.groupBy("token").agg(
        when(can_link, F.min(xxhash64("set_id"))).alias("leader")
    )
    candidate_postings = skew_aware_join(
        postings, filter_not_null(token_leaders, "leader"), ["token"], "inner"
    )
    return candidate_postings.groupBy("set_id", "n_shingles").agg(
        sort_array(collect_set("leader")).alias("leaders")
    )


def _find_links(sets: DataFrame, threshold: Fraction, tree_tokens: int) -> DataFrame:
    """Return the link count and local component ``root`` of every linked set, per partition pair."""
    leaders = materialize(_find_prefix_leaders(sets))
    as_table = table_maker(_LINK_SCHEMA)
    memberships = leaders.select("n_shingles", explode("leaders").alias("leader"))
    # Add a fixed per-set overhead to bound the number of sets in a tree as well as the number of tokens.
    num_partitions = ceil(F.sum(col("n_shingles") + 200) / tree_tokens)
    large_groups = (
        memberships.groupBy("leader")
        .agg(least(num_partitions, count("*")).alias("parts"))
        .where(col("parts") > 1)
    )
    sets_by_leader = sets.join(leaders.drop("n_shingles"), "set_id").withColumn(
        "leader", explode("leaders")
    )
    with_partition_counts = skew_aware_join(
        sets_by_leader, materialize(large_groups), ["leader"], probe=memberships
    ).fillna({"parts": 1})
    replicated = with_partition_counts.withColumn(
        "part", pmod(xxhash64("set_id", "leader"), col("parts"))
    ).withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    partition_pairs = replicated.select(
        *("leader", "set_id", "n_shingles", "copies", "tokens", "leaders", "part"),
        least("part", "other").alias("stored_part"),
        greatest("part", "other").alias("probing_part"),
    ).groupBy("leader", "stored_part", "probing_part")
    return partition_pairs.applyInArrow(
        lambda key, rows: as_table(
            _join_partition_pair(rows, *(k.as_py() for k in key), threshold)
        ),
        _LINK_SCHEMA,
    )


def _join_partition_pair(
    rows: pa.Table,
    leader: int,
    build_partition: int,
    probe_partition: int,
    threshold: Fraction,
) -> dict[str, object]:
    """Join two partitions of a leader's group. Sets that share several leaders link only under the smallest one."""
    sizes, copies, partition_ids = (
        rows[name].to_numpy() for name in ("n_shingles", "copies", "part")
    )
    tokens = [np.frombuffer(packed, np.int64) for packed in rows["tokens"].to_pylist()]
    leaders, leader_counts = flatten(rows["leaders"])
    smaller_leaders = [
        row_leaders[row_leaders < leader]
        for row_leaders in np.split(leaders, np.cumsum(leader_counts)[:-1])
    ]
    build_rows = np.flatnonzero(partition_ids == build_partition)
    probe_rows = np.flatnonzero(partition_ids == probe_partition)
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree([tokens[row] for row in build_rows], sizes[build_rows])
        smaller_leader_index = TokenBitmapIndex(
            [smaller_leaders[row] for row in probe_rows]
        )
        for build_idx, probe_indices in tree.search(
            TokenBitmapIndex([tokens[row] for row in probe_rows]),
            sizes[probe_rows],
            threshold,
        ):
            row = build_rows[build_idx]
            matches = probe_rows[
                probe_indices[
                    smaller_leader_index.overlaps(smaller_leaders[row], probe_indices)
                    == 0
                ]
            ]
            if build_partition == probe_partition:
                matches = matches[matches < row]
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            is_matched_root = np.zeros(len(rows), bool)
            is_matched_root[roots[matches]] = True
            roots[is_matched_root[roots]] = roots[row]
    linked_rows = np.flatnonzero(n_links)
    set_ids = rows["set_id"]
    return {
        "set_id": set_ids.take(linked_rows),
        "root": set_ids.take(roots[linked_rows]),
        "n_links": n_links[linked_rows],
    }
