"""The subscription book, deduplicated to exactly one row per subscription to prevent double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runrate.functions.parsing import is_not_blank, parse_text, parse_time
from runrate.model import DIM_SUBSCRIPTIONS
from runrate.operators.frames import greatest_per_key
from runrate.operators.joins import skew_aware_join
from runrate.sources.inputs import read_input
from runrate.star.dimensions import CUSTOMER_ATTRIBUTES, PLAN_ATTRIBUTES, with_amounts
from runrate.star.staging import stage_billing, stage_customers, stage_plans

STATE_COLUMNS = tuple(
    name for name in DIM_SUBSCRIPTIONS.columns if name != "country_code"
)


def subscription_book(
    billing: DataFrame,
    customers: DataFrame | None = None,
    plans: DataFrame | None = None,
) -> DataFrame:
    """Return the latest state of each subscription, enriched from the raw customer and plan data if provided."""
    book = get_latest_states(billing).drop("updated_at")
    join_keys = billing.select(
        *(parse_text(name).alias(name) for name in ("customer_id", "plan_id"))
    )
    if customers is not None:
        book = with_customer_attributes(
            book, build_customer_master(customers), probe=join_keys
        )
    if plans is not None:
        book = with_plan_attributes(book, build_plan_master(plans), probe=join_keys)
    return book


def read_book(
    spark: SparkSession, data_dir: str, *, customers: bool = False, plans: bool = False
) -> DataFrame:
    """Build the subscription book from the extracts in ``data_dir``, joining only the requested master tables."""
    return subscription_book(
        read_input(spark, data_dir, "raw_billing_subscriptions"),
        read_input(spark, data_dir, "raw_customers") if customers else None,
        read_input(spark, data_dir, "raw_plans") if plans else None,
    )


def get_latest_states(billing: DataFrame) -> DataFrame:
    """Return the latest priced state of each subscription in a raw extract, with ``had_trial`` and ``updated_at``."""
    return build_priced_states(get_latest_records(billing))


def get_latest_records(billing: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the raw record with the latest parseable ``updated_at`` for each non-blank id.

    Ties are broken by the highest ``tie_breakers``, then by the greatest record, compared column by column.
    """
    timestamped = billing.where(is_not_blank("id")).withColumn(
        "_updated", parse_time("updated_at")
    )
    latest = greatest_per_key(timestamped, ["id"], ["_updated", *tie_breakers])
    return latest.drop("updated_at").withColumnRenamed("_updated", "updated_at")


def build_priced_states(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage and price the output of ``get_latest_records``, preserving ``passthrough_cols``."""
    # The ids are known to be non-blank. Leaving them unparsed lets a downstream join on them avoid a shuffle.
    staged = stage_billing(records, "id", "updated_at", *passthrough_cols).withColumn(
        "subscription_id", col("id")
    )
    had_trial = col("trial_end_date").isNotNull().alias("had_trial")
    return with_amounts(staged).select(
        *STATE_COLUMNS, had_trial, "updated_at", *passthrough_cols
    )


def build_customer_master(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and stage customers, keeping the greatest raw row for each non-blank ``customer_id``."""
    return stage_customers(
        greatest_per_key(raw_df.where(is_not_blank("customer_id")), ["customer_id"])
    )


def build_plan_master(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and stage plans, keeping the greatest raw row for each non-blank ``plan_id``."""
    return stage_plans(
        greatest_per_key(raw_df.where(is_not_blank("plan_id")), ["plan_id"])
    )


def with_customer_attributes(
    df: DataFrame, customers: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add country and segment from the output of ``build_customer_master``; null for unmatched customers."""
    return skew_aware_join(
        df,
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
        ["customer_id"],
        probe=probe,
    )


def with_plan_attributes(
    df: DataFrame, plans: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add tier and category from the output of ``build_plan_master``; null for unmatched plans."""
    return skew_aware_join(
        df, plans.select("plan_id", *PLAN_ATTRIBUTES), ["plan_id"], probe=probe
    )
