"""RFC 4180 CSV support: a header row, comma delimiters, and quotes escaped by doubling."""

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    lit,
    regexp_count,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from runrate.concurrency import run_concurrently
from runrate.errors import RefusedError
from runrate.sources.inputs import BILLING_COLUMNS, CUSTOMER_COLUMNS, PLAN_COLUMNS

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "lineSep": "\n"}
# Fields may contain line breaks, so each file is read by one task. A header/schema mismatch is an error.
CSV_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}
# A field is either fully quoted, with inner quotes doubled, or has no quotes. Possessive quantifiers
# keep matching linear in time and constant in stack depth, regardless of field length.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'

_RAW_RECORD = "_raw_record"


class InvalidExtractError(RefusedError):
    """Raised when an extract has no data rows, lacks a column, or has a record that cannot be parsed losslessly."""


def read_extract(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    keep_blanks: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with all columns as strings.

    Columns are selected by name, and extra columns are ignored. Empty or missing fields become null, or
    empty strings with ``keep_blanks``. A record with too many fields or an unpaired quote raises
    ``InvalidExtractError``. Set ``splittable`` only if no field contains a line break; it lets multiple
    tasks read one large file.
    """
    options = CSV_READ_OPTIONS | {
        "multiLine": not splittable,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    try:
        header_schema = spark.read.options(**options).csv(str(path)).schema
        validation_reader = spark.read.options(
            **options, columnNameOfCorruptRecord=_RAW_RECORD, columnPruning=False
        )
        records_df = validation_reader.csv(
            str(path),
            StructType([*header_schema, StructField(_RAW_RECORD, StringType())]),
        )
        validation_error = (
            _get_validation_error(records_df, spark.read.text(str(path)), splittable)
            if header_schema
            else "has no data rows"
        )
    except (PySparkException, Py4JJavaError) as error:
        if "Unescaped quote" not in str(error):
            raise
        raise InvalidExtractError(
            f"{path} has a quoted cell that does not end at a comma or line end"
        ) from error
    missing_cols = [name for name in columns if name not in header_schema.names]
    if validation_error or missing_cols:
        raise InvalidExtractError(
            f"{path} {validation_error or 'lacks the columns ' + ', '.join(missing_cols)}"
        )
    extract_df = (
        spark.read.options(**options).csv(str(path), header_schema).select(*columns)
    )
    return extract_df.fillna("") if keep_blanks else extract_df


def read_csv_extracts(
    spark: SparkSession,
    billing_path: str,
    customers_path: str,
    plans_path: str,
    **read_options: bool,
) -> list[DataFrame]:
    """Read the billing, customer and plan extracts concurrently, passing ``read_options`` to ``read_extract``."""
    read = partial(read_extract, spark, **read_options)
    return run_concurrently(
        spark,
        lambda: read(billing_path, BILLING_COLUMNS),
        lambda: read(customers_path, CUSTOMER_COLUMNS),
        lambda: read(plans_path, PLAN_COLUMNS),
    )


def _get_validation_error(
    records_df: DataFrame, lines_df: DataFrame, splittable: bool
) -> str | None:
    """Return a validation error message, or None if the extract is valid.

    Spark keeps the raw text of records whose field count differs from the header's. Of those, only records
    with too few fields are valid. An unclosed quote in the last field does not change the field count, so
    it is detected by counting quotes.
    """
    raw_record = col(_RAW_RECORD)
    first_field = records_df[0]
    is_short_record = raw_record.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(records_df.columns) - 2}}}+[\r\n]*\z"
    )
    malformed_sample = F.min(
        when(
            ~is_short_record,
            struct(left(raw_record, lit(200)).alias("text"), first_field),
        )
    )["text"]
    record_errors_df = records_df.agg(
        when(count("*") == 0, "has no data rows").otherwise(
            concat(lit("has the malformed record "), malformed_sample)
        )
    )
    odd_quote_lines_df = lines_df.where(
        col("value").contains('"') & (regexp_count("value", lit('"')) % 2 == 1)
    )
    invalid_files_df = (
        odd_quote_lines_df.groupBy("_metadata.file_path")
        .count()
        .where(lit(splittable) | (col("count") % 2 == 1))
    )
    quote_errors_df = invalid_files_df.agg(
        concat(lit("has an unpaired quote in "), F.min("file_path"))
    )
    return next(
        (
            message
            for (message,) in record_errors_df.union(quote_errors_df).collect()
            if message
        ),
        None,
    )
