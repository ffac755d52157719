"""Exact monetary arithmetic. Amounts are decimals, so sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

MAX_ABS_AMOUNT = 1e12


def round_to_cents(amount: str) -> Column:
    """Round a floating-point column to cents, half away from zero; null if non-finite or implausibly large."""
    return when(F.abs(amount) < MAX_ABS_AMOUNT, col(amount).try_cast(MONEY))


def zero_if_null(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def cast_to_totals(*columns: str) -> list[Column]:
    """Cast the columns back to ``TOTAL``, since repeated aggregation widens decimal precision."""
    return [col(name).cast(TOTAL).alias(name) for name in columns]


def divide_to_cents(amount: Column | str, divisor: Column | str) -> Column:
    """Divide and round to cents, half away from zero; null if the divisor is 0."""
    return try_divide(amount, divisor).cast(MONEY)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if the denominator is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
