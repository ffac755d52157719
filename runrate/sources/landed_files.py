"""Parsing of billing CSV files from external storefronts, which may have different headers and malformed rows.

Spark's CSV reader applies one header to all files and silently repairs invalid quoting, so these files
are parsed with string functions instead. The input has one row per file: ``file_id``, ``file_name``
and ``csv_text``. Fields cannot span lines. All transformations are shuffle-free and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    call_function,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from runrate.sources.csv_files import FIELD_PATTERN
from runrate.sources.inputs import BILLING_COLUMNS

_WELL_FORMED_LINE = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_QUOTED_TEXT_PATTERN = r'"[^"]*+"'
_RECORD_START_PATTERN = r"\n(?!\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_NO_RECORDS = "no_records"


def split_files(files_df: DataFrame) -> DataFrame:
    """Add ``lines`` (including the header line) and ``header`` (column names, or null if quoting is invalid)."""
    text = col("csv_text")
    lines = split(
        when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text),
        r"\r?\n",
    )
    first_line = col("lines")[0]
    header = when(_is_well_formed(first_line), _split_fields(first_line))
    return files_df.withColumn("lines", lines).withColumn("header", header)


def read_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a row with its billing fields or a ``reject_reason``.

    For duplicate header names, the last occurrence is used. A field is null if its column is missing from
    the header, the line is too short, or the line is rejected. Only rejected lines keep their raw text. A
    file without data lines still produces one row, with the reason ``no_records``.
    """
    reverse_positions = transform(
        lit(list(BILLING_COLUMNS)), lambda name: array_position(reverse("header"), name)
    )
    field_indices = transform(
        reverse_positions,
        lambda position: when(position > 0, array_size("header") - position).cast(
            "int"
        ),
    )
    is_empty = ~col("csv_text").rlike(_RECORD_START_PATTERN)
    file_metadata = {
        "places": field_indices,
        "width": array_size("header"),
        "is_empty": is_empty,
    }
    is_record = (col("index") > 0) & (col("line") != "")
    reject_reason = when(col("is_empty"), _NO_RECORDS).otherwise(
        _reject_reason(col("line"), col("width"))
    )
    # Use an outer explode; otherwise Spark adds a non-empty check that splits every file a second time.
    lines_df = (
        split_files(files_df)
        .withColumns(file_metadata)
        .select(
            "file_id",
            "file_name",
            *file_metadata,
            posexplode_outer("lines").alias("index", "line"),
        )
        .where(when(col("is_empty"), col("index") == 0).otherwise(is_record))
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "cells", when(col("reject_reason").isNull(), _split_fields(col("line")))
        )
        .withColumn("line", when(col("reject_reason").isNotNull(), col("line")))
    )
    billing_fields = [
        get("cells", col("places")[index]).alias(name)
        for index, name in enumerate(BILLING_COLUMNS)
    ]
    return lines_df.select(
        "file_id",
        "file_name",
        (col("index") + 1).alias("line_no"),
        "line",
        "reject_reason",
        *billing_fields,
    )


def filter_accepted_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid billing records from ``read_lines`` output, with their source file ID and line number."""
    return lines_df.where(col("reject_reason").isNull()).select(
        *BILLING_COLUMNS, "file_id", "line_no"
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines from ``read_lines`` output, verbatim, for quarantine."""
    return lines_df.where(col("reject_reason") != _NO_RECORDS).drop(*BILLING_COLUMNS)


def find_files_without_records(lines_df: DataFrame) -> DataFrame:
    """Return the files in ``read_lines`` output that have no data lines."""
    empty_files_df = lines_df.where(col("reject_reason") == _NO_RECORDS)
    return empty_files_df.select(
        "file_id", "file_name", lit("the file has no records").alias("error")
    )


def record_lines() -> Column:
    """Return an array of the non-empty lines after the header, for use on ``split_files`` output."""
    return F.filter("lines", lambda line, index: (index > 0) & (line != ""))


def is_accepted(line: Column) -> Column:
    """Return whether ``read_lines`` would accept the line, for use on ``split_files`` output."""
    return _reject_reason(line, array_size("header")).isNull()


def _reject_reason(line: Column, header_field_count: Column) -> Column:
    """Return the reason a line is rejected, or null if it is valid.

    Counts commas outside quotes, which is much cheaper than splitting the line into fields.
    """
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, _QUOTED_TEXT_PATTERN, "")
    ).otherwise(line)
    has_extra_fields = (
        call_function("substring_index", unquoted_text, lit(","), header_field_count)
        != unquoted_text
    )
    return when(header_field_count.isNull() | ~_is_well_formed(line), "bad_quote").when(
        has_extra_fields, "too_many_cells"
    )


def _is_well_formed(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(_WELL_FORMED_LINE)


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner_text = cell.substr(lit(2), length(cell) - 2)
    return when(
        cell.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(cell)
