"""Merge an incoming batch into a table using joins, so that only plain Parquet is required.

The table's partitioning must be derived from the merge key, so that only the partitions affected by
the batch are read or rewritten. Given a ``load``, a merge is applied at most once. The batch is
scanned multiple times, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, first, lit, xxhash64

from runrate.errors import RefusedError
from runrate.operators.frames import greatest_per_key, select_columns, filter_not_null
from runrate.operators.joins import split_by_bloom_filter, anti_join
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Load, Partitions, Snapshot, Table

_FINGERPRINT = "_fingerprint"


class DuplicateKeyError(RefusedError):
    """Raised when an incoming batch contains duplicate merge keys."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows share a key. Rows with a null key column are ignored."""
    duplicate = (
        filter_not_null(df, *keys)
        .groupBy(*keys)
        .count()
        .where(col("count") > 1)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"the delivery repeats merge keys, for example {duplicate.asDict()}"
        )


def append_with_projection(
    table: Table,
    df: DataFrame,
    stored_as: Mapping[str, Column],
    load: Load | None = None,
) -> None:
    """Append all rows, applying the ``stored_as`` projection only after they are arranged for writing."""
    partitioning = table.current().partitioning
    table.append(
        select_columns(partitioning.arrange(df) if partitioning else df, stored_as),
        load,
        arranged=True,
    )


def insert_new_keys(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    load: Load | None = None,
    *,
    stored_as: Mapping[str, Column] | None = None,
) -> None:
    """Insert rows whose key is not yet in the table. Existing rows are unchanged and ``df`` is not deduplicated.

    ``stored_as`` derives the table's columns, including ``keys``, from a narrower ``df``, which is shuffled instead.
    """
    if table.has_applied(load):
        return
    if stored_as:
        _insert_by_fingerprint(
            table,
            df,
            stored_as,
            keys,
            load,
            lambda incoming_df, existing_df: anti_join(incoming_df, existing_df, keys),
        )
        return
    if table.has_files():
        df = anti_join(df, _find_candidate_matches(table, df, keys), keys)
    table.append(df, load)


def insert_new_rows(
    table: Table,
    df: DataFrame,
    load: Load | None = None,
    *,
    stored_as: Mapping[str, Column] | None = None,
) -> None:
    """Insert distinct rows that are not yet in the table, comparing all columns with null-safe equality.

    ``stored_as`` works as in ``insert_new_keys``, and must map distinct input rows to distinct output rows.
    """
    if table.has_applied(load):
        return
    projection = stored_as or {name: col(name) for name in df.columns}

    def find_unmatched(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        flagged_existing_df = existing_df.withColumn("_is_new", lit(False))
        combined_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
            flagged_existing_df, allowMissingColumns=True
        )
        passthrough_aggs = [
            first(name).alias(name) for name in df.columns if name not in projection
        ]
        return (
            combined_df.groupBy(*projection)
            .agg(every("_is_new").alias("_is_new"), *passthrough_aggs)
            .where("_is_new")
        )

    _insert_by_fingerprint(
        table, df, projection, list(projection), load, find_unmatched, distinct=True
    )


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], load: Load | None = None
) -> None:
    """Replace all existing rows that share a key with ``df``, and insert the rows with new keys."""
    if table.has_applied(load):
        return
    if not table.has_files():
        table.append(df, load)
        return

    def replace_matches(existing_df: DataFrame) -> DataFrame:
        return anti_join(existing_df, df, keys).unionByName(df)

    rewrite_matching_keys(
        table, table.partitions_of(df), df.select(*keys), replace_matches, load
    )


def rewrite_matching_keys(
    table: Table,
    partitions: Partitions,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    load: Load | None,
) -> None:
    """Rewrite the given partitions, applying ``transform`` only to rows whose key may be in ``keys_df``.

    All other rows are copied without a shuffle. ``transform`` must return Bloom filter false positives unchanged.
    """
    if table.has_applied(load):
        return
    partitioning = table.current().partitioning

    def transform_and_arrange(candidates_df: DataFrame) -> DataFrame:
        return (
            partitioning.arrange(transform(candidates_df))
            if partitioning
            else transform(candidates_df)
        )

    table.publish(
        stage_rewrite(table, partitions, keys_df, transform_and_arrange, load)
    )


def stage_rewrite(
    table: Table,
    partitions: Partitions,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    load: Load | None,
) -> Snapshot:
    """Stage the same rewrite as ``rewrite_matching_keys`` without publishing it.

    Here, ``transform`` must also arrange its output for writing.
    """
    candidates_df, unaffected_df = split_by_bloom_filter(
        table.read(partitions), keys_df, keys_df.columns
    )
    return table.draft(
        unaffected_df.unionByName(transform(candidates_df)),
        partitions,
        load,
        arranged=True,
    )


def upsert_greatest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    load: Load | None = None,
) -> None:
    """Upsert rows, keeping the greatest per key by ``order`` so that a stale row cannot overwrite a newer one."""
    if table.has_applied(load):
        return
    affected_partitions = table.partitions_of(df) if table.has_files() else set()
    combined_df = (
        table.read(affected_partitions).unionByName(df) if affected_partitions else df
    )
    table.replace(greatest_per_key(combined_df, keys, order), affected_partitions, load)


def add_to_totals(
    table: Table,
    changes_df: DataFrame,
    group_cols: Sequence[str],
    load: Load,
    *,
    keep: Column | None = None,
) -> None:
    """Add the non-group columns of ``changes_df`` to each group's stored totals, dropping groups that fail ``keep``."""
    if table.has_applied(load):
        return
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in changes_df.dtypes
        if name not in group_cols
    ]
    combined_df = (
        table.read().unionByName(changes_df) if table.has_files() else changes_df
    )
    totals_df = combined_df.groupBy(*group_cols).agg(*sums)
    table.replace(totals_df if keep is None else totals_df.where(keep), load=load)


def _find_candidate_matches(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that may share a key with the incoming batch.

    Most incoming rows belong to new months and cannot match. The rest may span years of historical
    partitions, which are scanned but not shuffled.
    """
    snapshot = table.current()
    shared_partitions = snapshot.partitions() & table.partitions_of(df)
    return split_by_bloom_filter(
        snapshot.read(shared_partitions),
        df.where(snapshot.partition_value().isin(shared_partitions)),
        keys,
    )[0]


def _insert_by_fingerprint(
    table: Table,
    df: DataFrame,
    stored_as: Mapping[str, Column],
    keys: Sequence[str],
    load: Load | None,
    find_unmatched: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    distinct: bool = False,
) -> None:
    """Insert the rows that match no existing key, deduplicating them if ``distinct`` is set.

    Incoming and existing rows are first compared by 64-bit key fingerprints. Only rows whose fingerprint may be
    on both sides are passed to ``find_unmatched`` for a full comparison.
    """
    if not table.has_files():
        append_with_projection(
            table, df.distinct() if distinct else df, stored_as, load
        )
        return
    snapshot = table.current()
    fingerprint = xxhash64(*keys)
    incoming_df = df.withColumns(dict(stored_as)).withColumn(_FINGERPRINT, fingerprint)
    shared_partitions = snapshot.partitions() & table.partitions_of(incoming_df)
    existing_df = (
        snapshot.read(shared_partitions)
        .select(*keys)
        .withColumn(_FINGERPRINT, fingerprint)
    )
    incoming_hashes_df = (
        incoming_df.where(snapshot.partition_value().isin(shared_partitions))
        .select(_FINGERPRINT)
        .distinct()
    )
    candidate_hashes_df, _ = split_by_bloom_filter(
        existing_df.select(_FINGERPRINT), incoming_hashes_df, [_FINGERPRINT]
    )
    with materialized(
        incoming_hashes_df.join(
            candidate_hashes_df.distinct(), _FINGERPRINT, "left_semi"
        )
    ) as shared_hashes_df:
        incoming_candidates_df, new_df = split_by_bloom_filter(
            incoming_df, shared_hashes_df, [_FINGERPRINT]
        )
        existing_candidates_df, _ = split_by_bloom_filter(
            existing_df, shared_hashes_df, [_FINGERPRINT]
        )
        inserts_df = new_df.select(*df.columns).unionByName(
            find_unmatched(incoming_candidates_df, existing_candidates_df).select(
                *df.columns
            )
        )
        append_with_projection(
            table, inserts_df.distinct() if distinct else inserts_df, stored_as, load
        )
