"""The three dimension tables, with one row per staged row. Duplicate keys are left for data quality checks to detect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from runrate.functions.billing import contracted_arr, monthly_revenue
from runrate.model import DIM_CUSTOMERS, DIM_PLANS, DIM_SUBSCRIPTIONS
from runrate.operators.joins import skew_aware_join

CUSTOMER_ATTRIBUTES = ("country_code", "customer_segment")
PLAN_ATTRIBUTES = ("plan_tier", "plan_category")


def with_amounts(staged: DataFrame) -> DataFrame:
    """Add ``mrr_amount`` to staged billing rows, and keep ``annual_price_usd`` only for annual subscriptions."""
    return staged.withColumns(
        {"annual_price_usd": contracted_arr(), "mrr_amount": monthly_revenue()}
    )


def build_subscription_dimension(staged: DataFrame) -> DataFrame:
    """Build the subscription dimension with prices normalised to MRR. Country is null because the extract has none."""
    null_country = lit(None).cast("string")
    return (
        with_amounts(staged)
        .withColumn("country_code", null_country)
        .select(*DIM_SUBSCRIPTIONS.columns)
    )


def with_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Fill null ``country_code`` values from ``countries``, which must have one row per ``customer_id``."""
    country_lookup = countries.select(
        "customer_id", col("country_code").alias("_known_country")
    )
    joined = skew_aware_join(df, country_lookup, ["customer_id"])
    return joined.withColumn(
        "country_code", coalesce("country_code", "_known_country")
    ).drop("_known_country")


def build_customer_dimension(staged: DataFrame) -> DataFrame:
    """Build the customer dimension with country, segment and industry."""
    return staged.select(*DIM_CUSTOMERS.columns)


def build_plan_dimension(staged: DataFrame) -> DataFrame:
    """Build the plan dimension with tier, category and list prices."""
    return staged.select(*DIM_PLANS.columns)
