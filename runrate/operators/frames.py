"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def select_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select the given expressions in order, each aliased to its mapping key."""
    return df.select(*(expr.alias(name) for name, expr in columns.items()))


def join_groups(
    df: DataFrame, per_group_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Inner join ``per_group_df`` on the group columns, using null-safe equality to match ``groupBy`` semantics."""
    aliases = {name: f"_group_{name}" for name in group_cols}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(per_group_df.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


def join_before_after(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two versions of a table, each with one row per key, using null-safe equality.

    Non-key columns are returned in the structs ``before`` and ``after``, which are null where the key is absent.
    """
    key_struct = struct(*keys).alias("_key")
    value_struct = struct(*(name for name in before_df.columns if name not in keys))
    joined_df = before_df.select(key_struct, value_struct.alias("before")).join(
        after_df.select(key_struct, value_struct.alias("after")), "_key", "full"
    )
    return joined_df.select("_key.*", "before", "after")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order``, then by the remaining columns from left to right.

    Nulls sort lowest and strings compare by code point, so the result never depends on input order.
    Partial aggregation before the shuffle limits a hot key to one row per task.
    """
    sort_cols = [
        *order,
        *(name for name in df.columns if name not in keys and name not in order),
    ]
    greatest_df = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return greatest_df.select(*keys, "_winner.*").select(*df.columns)
