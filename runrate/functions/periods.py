"""Calendar periods, as string keys for reports and as consecutive integers for arithmetic."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_format,
    lit,
    make_date,
    month,
    to_date,
)

# Default as-of date for reports.
REPORT_DATE = date(2024, 12, 31)

EPOCH = date(1970, 1, 1)


def year_key(date_col: Column | str) -> Column:
    """Format a date as ``yyyy``."""
    return date_format(to_date(date_col), "yyyy")


def month_key(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(to_date(date_col), "yyyy-MM")


def year_end(year: Column | str) -> Column:
    """Return 31 December of the given numeric year."""
    return make_date(year, lit(12), lit(31))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970."""
    return (F.year(date_col) - EPOCH.year) * 12 + month(date_col) - 1


def month_start(month_num: Column | str) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return add_months(lit(EPOCH), month_num)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (end - start).cast("decimal(20,6)")


def day_number(day: date) -> int:
    """Return the number of days since 1 January 1970, matching ``unix_date``."""
    return (day - EPOCH).days


def last_closed_month(report_date: date) -> int:
    """Return the ``month_number`` of the last month that ends on or before the report date."""
    next_day = report_date + timedelta(days=1)
    open_month = (next_day.year - EPOCH.year) * 12 + next_day.month - 1
    return open_month - 1


def last_closed_year(report_date: date) -> int:
    """Return the last year that ends on or before the report date."""
    return (report_date + timedelta(days=1)).year - 1
