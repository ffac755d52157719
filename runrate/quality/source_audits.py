"""Audits of raw extracts and landed files for data quality issues that staging would mask."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
)

from runrate.functions.money import zero_if_null
from runrate.functions.parsing import (
    is_not_blank,
    parse_date,
    parse_price,
    parse_text,
    parse_time,
    parse_whole_number,
)
from runrate.functions.sketching import distinct_sketch
from runrate.operators.counted import COPIES, count_by
from runrate.operators.frames import union_all
from runrate.operators.joins import skew_aware_join
from runrate.sources import landed_files
from runrate.sources.inputs import BILLING_COLUMNS
from runrate.sources.literals import create_literal_df
from runrate.sources.scratch import materialize

# The parser for each raw column that is not plain text.
TYPED_COLUMNS = {
    "raw_billing_subscriptions": {
        "monthly_price_usd": parse_price,
        "annual_price_usd": parse_price,
        "start_date": parse_date,
        "cancelled_date": parse_date,
        "trial_start_date": parse_date,
        "trial_end_date": parse_date,
        "created_at": parse_time,
        "updated_at": parse_time,
    },
    "raw_customers": {"created_at": parse_time},
    "raw_plans": {
        "base_monthly_price_usd": parse_price,
        "base_annual_price_usd": parse_price,
        "max_seats": parse_whole_number,
        "created_at": parse_time,
    },
}

_COLUMN = ["table_name", "column_name"]
_MERGE_BUCKETS = 1024


def unreadable_cells(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each typed column's blank, parseable and unparseable values, and find the most frequent unparseable one."""

    def classify_values(table: str) -> DataFrame:
        parse_results = [
            struct(
                lit(name).alias("column_name"),
                parse(name).isNotNull().alias("readable"),
                parse_text(name).alias("text"),
            )
            for name, parse in TYPED_COLUMNS[table].items()
        ]
        return extracts[table].select(
            lit(table).alias("table_name"), inline(array(*parse_results))
        )

    is_parseable = col("readable")
    bad_text = col("bad_text")
    value_count = col(COPIES)
    value_counts_df = count_by(
        union_all(map(classify_values, extracts)),
        *_COLUMN,
        "readable",
        when(~is_parseable, col("text")).alias("bad_text"),
    )
    counts_df = value_counts_df.groupBy(*_COLUMN).agg(
        F.sum(when(~is_parseable & bad_text.isNull(), value_count)).alias(
            "blank_cells"
        ),
        F.sum(when(is_parseable, value_count)).alias("readable_cells"),
        F.sum(when(bad_text.isNotNull(), value_count)).alias("unreadable_cells"),
        F.min(when(bad_text.isNotNull(), struct(-value_count, bad_text)))[
            "bad_text"
        ].alias("commonest_unreadable"),
    )
    return _fill_missing_column_counts(
        counts_df, {table: TYPED_COLUMNS[table] for table in extracts}
    )


def profile_columns(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each text column: null, blank and padded counts, maximum length and approximate distinct count.

    Scans each table once. Partition sketches are merged in buckets first, so that no task receives them all.
    """

    def build_partial_profiles(table: str) -> DataFrame:
        df = extracts[table]
        buckets = df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
            "_lane"
        )
        summaries_df = buckets.agg(
            array(*map(_column_summary, df.columns)).alias("columns")
        )
        return summaries_df.select(lit(table).alias("table_name"), inline("columns"))

    per_column = union_all(map(build_partial_profiles, extracts)).groupBy(*_COLUMN)
    counts_df = per_column.agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "null_cells", "blank_cells", "padded_cells")
        ),
        F.max("max_length").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
    )
    return _fill_missing_column_counts(
        counts_df, {table: df.columns for table, df in extracts.items()}
    )


def find_lifecycle_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row for each inconsistency in a staged subscription's status and dates."""
    output_cols = (
        "subscription_id",
        "status",
        "start_date",
        "cancelled_date",
        "trial_start_date",
        "trial_end_date",
    )
    status, start_date, cancelled_date, trial_start, trial_end = map(
        col, output_cols[1:]
    )
    conditions = {
        "no_start_date": start_date.isNull(),
        "cancelled_without_date": (status == "cancelled") & cancelled_date.isNull(),
        "active_with_cancel_date": (status == "active") & cancelled_date.isNotNull(),
        "cancelled_before_start": cancelled_date < start_date,
        "trial_reversed": trial_end < trial_start,
        "trial_ends_after_start": trial_end > start_date,
    }
    violation = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return staged_df.select(violation.alias("problem"), *output_cols).where(
        col("problem").isNotNull()
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each landed file's accepted and rejected line counts, header drift, and any file it duplicates.

    File contents are read once and never shuffled: duplicates are detected by their SHA-256 digests.
    """
    expected_columns = lit(list(BILLING_COLUMNS))
    empty_array = array().cast("array<string>")
    header_columns = coalesce(when(col("lines")[0] != "", col("header")), empty_array)
    audited_df = landed_files.split_files(files_df).select(
        "file_id",
        sha2("csv_text", 256).alias("digest"),
        array_size(landed_files.record_lines()).cast("bigint").alias("lines"),
        array_size(F.filter(landed_files.record_lines(), landed_files.is_accepted))
        .cast("bigint")
        .alias("accepted"),
        sort_array(array_except(expected_columns, header_columns)).alias("missing"),
        sort_array(array_except(header_columns, expected_columns)).alias("unknown"),
    )
    audited_df = materialize(audited_df)
    originals_df = audited_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    file_status = (
        when(col("lines") == 0, "empty")
        .when(array_size("missing") + array_size("unknown") > 0, "schema_drift")
        .when(col("accepted") < col("lines"), "bad_lines")
        .otherwise("ok")
    )
    return skew_aware_join(audited_df, originals_df, ["digest"]).select(
        "file_id",
        file_status.alias("verdict"),
        col("accepted").alias("accepted_lines"),
        (col("lines") - col("accepted")).alias("rejected_lines"),
        array_join("missing", ",").alias("missing_columns"),
        array_join("unknown", ",").alias("unknown_columns"),
        nullif(col("original"), col("file_id")).alias("copy_of"),
    )


def _column_summary(name: str) -> Column:
    parsed_text = parse_text(name)
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(name)).alias("null_cells"),
        count_if(~is_not_blank(name)).alias("blank_cells"),
        count_if(parsed_text != trim(name)).alias("padded_cells"),
        F.max(length(parsed_text)).alias("max_length"),
        distinct_sketch(parsed_text).alias("sketch"),
    )


def _fill_missing_column_counts(
    counts_df: DataFrame, columns_by_table: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Add a row with zero counts for each column of an empty table."""
    column_keys = [
        (table, name) for table, names in columns_by_table.items() for name in names
    ]
    all_columns_df = create_literal_df(
        counts_df.sparkSession, column_keys, "table_name string, column_name string"
    )
    zero_filled = {
        name: zero_if_null(name)
        for name, dtype in counts_df.dtypes
        if dtype == "bigint"
    }
    return all_columns_df.join(counts_df, _COLUMN, "left").withColumns(zero_filled)
