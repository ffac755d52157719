"""Strict parsing of string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from runrate.functions.money import MONEY

PRICE_PATTERN = r"-?[0-9]{1,12}(?:[.][0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,9}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_not_blank(column: str) -> Column:
    """Check whether the value contains a non-space character; null for null input."""
    return expr(f"trim(`{column}`) != ''")


def parse_text(column: str) -> Column:
    """Return the value unchanged, or null if it is empty or only spaces."""
    return expr(f"CASE WHEN trim(`{column}`) != '' THEN `{column}` END")


def parse_price(column: str) -> Column:
    """Parse a plain decimal number and round it to cents, half away from zero."""
    return _cast_if_matches(column, PRICE_PATTERN, MONEY)


def parse_whole_number(column: str) -> Column:
    """Parse an integer of up to nine digits."""
    return _cast_if_matches(column, INTEGER_PATTERN, "int")


def parse_date(column: str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(column, DATE_PATTERN, "date")


def parse_time(column: str) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format, without a time zone."""
    return _cast_if_matches(column, TIMESTAMP_PATTERN, "timestamp_ntz")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    """Cast only values matching the pattern: a plain cast would accept ``1e3`` as a price and ``2024`` as a date."""
    trimmed = f"trim(`{column}`)"
    return expr(
        rf"CASE WHEN {trimmed} RLIKE r'\A{pattern}\z' THEN try_cast({trimmed} AS {data_type}) END"
    )
