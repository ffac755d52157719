"""Reusable data quality checks. A check passes if it finds no violations."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)

from runrate.functions.hashing import pack_hash, unpack_hash
from runrate.operators.counted import COPIES, copies, count_by
from runrate.operators.frames import union_all
from runrate.operators.joins import split_by_bloom_filter, anti_join
from runrate.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """Row-level check that fails rows matching the SQL condition ``offends``. ``row_key`` identifies them in reports."""

    table: str
    name: str
    offends: str
    row_key: str


@dataclass(frozen=True)
class Unique:
    """Uniqueness check on ``columns``, treating nulls as equal. Each duplicated key counts as one violation.

    Only rows matching the SQL condition ``among`` are compared. A ``screened`` check scans the table twice to
    reduce the shuffle: it counts 64-bit fingerprints first, then compares rows whose fingerprint may be duplicated.
    """

    table: str
    columns: tuple[str, ...]
    among: str = "true"
    screened: bool = False

    @property
    def name(self) -> str:
        return f"{', '.join(self.columns)} is unique"


@dataclass(frozen=True)
class ForeignKey:
    """Referential integrity check: every ``column`` value must exist in ``parent``. Nulls always fail.

    ``parent_column`` defaults to ``column``. In a ``hashed`` check, ``column`` is a hash key that also identifies
    the row; the key is packed and rows are counted per key before the join.
    """

    table: str
    column: str
    parent: str
    row_key: str
    parent_column: str | None = None
    hashed: bool = False

    @property
    def name(self) -> str:
        return f"{self.column} is in {self.parent}"


Check = RowRule | Unique | ForeignKey


def not_null(table: str, column: str, *, row_key: str) -> RowRule:
    """Build a rule requiring the column to be non-null."""
    return RowRule(table, f"{column} is not null", f"{column} IS NULL", row_key)


def not_null_when(table: str, column: str, condition: str, *, row_key: str) -> RowRule:
    """Build a rule requiring the column to be non-null where the SQL condition holds."""
    return RowRule(
        table,
        f"{column} is not null when {condition}",
        f"({condition}) AND {column} IS NULL",
        row_key,
    )


def null_when(table: str, column: str, condition: str, *, row_key: str) -> RowRule:
    """Build a rule requiring the column to be null where the SQL condition holds."""
    return RowRule(
        table,
        f"{column} is null when {condition}",
        f"({condition}) AND {column} IS NOT NULL",
        row_key,
    )


def accepted_values(
    table: str, column: str, values: Iterable[str], *, row_key: str
) -> RowRule:
    """Build a rule requiring the column to be null or one of ``values``."""
    values_sql = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return RowRule(
        table,
        f"{column} is one of {values_sql}",
        f"{column} NOT IN ({values_sql})",
        row_key,
    )


def find_violations(checks: Mapping[int, Check], tables: Tables) -> DataFrame:
    """Return the checks' violations as ``check_no``, ``row_key``, ``offending_row`` (JSON) and ``failed_rows``.

    Tables may be counted DataFrames. All row rules on one table share a single scan.
    """
    violation_dfs = []
    rules_by_table: dict[str, dict[int, RowRule]] = defaultdict(dict)
    for check_no, check in checks.items():
        if isinstance(check, RowRule):
            rules_by_table[check.table][check_no] = check
        elif isinstance(check, Unique):
            violation_dfs.append(_find_duplicates(check_no, check, tables[check.table]))
        else:
            violation_dfs.append(
                _find_orphans(
                    check_no, check, tables[check.table], tables[check.parent]
                )
            )
    violation_dfs += [
        _find_rule_violations(rules, tables[table])
        for table, rules in rules_by_table.items()
    ]
    return union_all(violation_dfs)


def report(checks: Mapping[int, Check], violations_df: DataFrame) -> DataFrame:
    """Summarize the output of ``find_violations`` as one row per check with its ``failed_rows`` count."""
    check_rows = [
        (check_no, check.table, check.name, 0) for check_no, check in checks.items()
    ]
    schema = "check_no int, table_name string, check_name string, failed_rows bigint"
    counts_df = violations_df.groupBy("check_no").agg(
        F.sum("failed_rows").alias("found")
    )
    failed_rows = coalesce("found", "failed_rows")
    return (
        create_literal_df(violations_df.sparkSession, check_rows, schema)
        .join(counts_df, "check_no", "left")
        .withColumns({"failed_rows": failed_rows, "passed": failed_rows == 0})
        .drop("found")
    )


def _find_rule_violations(rules: Mapping[int, RowRule], df: DataFrame) -> DataFrame:
    rule_results = [
        struct(
            lit(check_no).alias("check_no"),
            _row_key(rule.row_key),
            expr(rule.offends).alias("offends"),
        )
        for check_no, rule in rules.items()
    ]
    return (
        df.where(" OR ".join(f"({rule.offends})" for rule in rules.values()))
        .select(inline(array(*rule_results)), *_violation_columns(df))
        .where("offends")
        .drop("offends")
    )


def _find_duplicates(check_no: int, check: Unique, df: DataFrame) -> DataFrame:
    candidates_df = df.where(check.among)
    if check.screened:
        hashed_df = candidates_df.withColumn("_fingerprint", xxhash64(*check.columns))
        candidates_df, _ = split_by_bloom_filter(
            hashed_df,
            count_by(hashed_df, "_fingerprint").where(col(COPIES) > 1),
            ["_fingerprint"],
        )
    counts_df = count_by(candidates_df, *check.columns)
    duplicates_df = counts_df.where(col(COPIES) > 1).withColumnRenamed(
        COPIES, "occurrences"
    )
    key = (
        check.columns[0] if len(check.columns) == 1 else to_json(struct(*check.columns))
    )
    return duplicates_df.select(
        lit(check_no).alias("check_no"),
        _row_key(key),
        *_violation_columns(duplicates_df),
    )


def _find_orphans(
    check_no: int, check: ForeignKey, df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    child_df = df.select(
        *dict.fromkeys([check.row_key, check.column]), copies(df).alias(COPIES)
    )
    parent_keys_df = parent_df.select(
        col(check.parent_column or check.column).alias(check.column)
    )
    if check.hashed:
        packed_key = {check.column: pack_hash(check.column)}
        counts_df = count_by(
            child_df.withColumns(packed_key), *child_df.drop(COPIES).columns
        )
        unmatched_df = counts_df.join(
            parent_keys_df.withColumns(packed_key).distinct(), check.column, "left_anti"
        )
        orphans_df = unmatched_df.withColumn(
            check.column, unpack_hash(check.column)
        ).select(*child_df.columns)
    else:
        orphans_df = anti_join(child_df, parent_keys_df, [check.column])
    return orphans_df.select(
        lit(check_no).alias("check_no"),
        _row_key(check.row_key),
        *_violation_columns(orphans_df),
    )


def _row_key(key: Column | str) -> Column:
    return (col(key) if isinstance(key, str) else key).cast("string").alias("row_key")


def _violation_columns(df: DataFrame) -> list[Column]:
    row_struct = struct(*(name for name in df.columns if name != COPIES))
    return [
        to_json(row_struct, {"ignoreNullFields": "false"}).alias("offending_row"),
        copies(df).alias("failed_rows"),
    ]
