"""Billing rules shared by the star schema, the data vault and the reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, when, year

from runrate.functions.money import MONEY


def is_annual() -> Column:
    """Check whether the billing cycle is exactly ``annual``. Any other value, including null, counts as monthly."""
    return col("billing_cycle").eqNullSafe("annual")


def contracted_arr() -> Column:
    """Return the annual price for annual subscriptions and null otherwise."""
    return when(is_annual(), col("annual_price_usd"))


def monthly_revenue() -> Column:
    """Return MRR: the annual price / 12 rounded to cents for annual subscriptions, otherwise the monthly price."""
    monthly_equivalent = (col("annual_price_usd") / 12).cast(MONEY)
    return when(is_annual(), monthly_equivalent).otherwise(col("monthly_price_usd"))


def annualize(monthly_amount: Column) -> Column:
    """Convert a monthly amount to an annual amount."""
    return (monthly_amount * 12).cast(MONEY)


def is_live(as_of_date: date) -> Column:
    """Check whether the subscription has started and is not yet cancelled on ``as_of_date``, regardless of status."""
    cancelled_date = col("cancelled_date")
    return (col("start_date") <= as_of_date) & (
        cancelled_date.isNull() | (cancelled_date > as_of_date)
    )


def anniversary(years: Column) -> Column:
    """Return the start date plus ``years`` years. 29 February maps to 28 February in non-leap years."""
    return add_months("start_date", years * 12)


def full_years(as_of_date: Column) -> Column:
    """Count the anniversaries of the start date up to and including ``as_of_date``."""
    years = year(as_of_date) - year("start_date")
    return when(anniversary(years) <= as_of_date, years).otherwise(years - 1)
