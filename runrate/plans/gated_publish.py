"""Publish behind a quality gate: validate billing rows first and quarantine those that would fail the checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from runrate import model
from runrate.concurrency import run_concurrently
from runrate.functions.billing import is_annual, monthly_revenue
from runrate.functions.money import zero_if_null, total
from runrate.operators.counted import COPIES, count_by
from runrate.operators.joins import skew_aware_join
from runrate.operators.sizes import with_size_statistics
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Release, Warehouse
from runrate.star import marts
from runrate.star.dimensions import (
    CUSTOMER_ATTRIBUTES,
    PLAN_ATTRIBUTES,
    build_subscription_dimension,
    with_amounts,
)
from runrate.star.fact import is_start_event, build_lifecycle_events
from runrate.star.tables import Star

PUBLISHED = "published"


def validate_billing(
    staged: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with each staged row's first rejection reason, or ``published`` if it is valid.

    A valid customer or plan has exactly one row, so the validation joins also add the attributes for the fact table.
    """
    duplicate_ids = count_by(staged, "subscription_id").where(col(COPIES) > 1)
    joined = skew_aware_join(
        staged, with_size_statistics(duplicate_ids), ["subscription_id"]
    )
    joined = skew_aware_join(
        joined,
        _filter_unique_keys(customers, "customer_id", CUSTOMER_ATTRIBUTES),
        ["customer_id"],
        probe=staged,
    )
    joined = skew_aware_join(
        joined,
        _filter_unique_keys(plans, "plan_id", PLAN_ATTRIBUTES),
        ["plan_id"],
        probe=staged,
    )
    outcome = (
        when(col("subscription_id").isNull(), "missing_id")
        .when(col(COPIES).isNotNull(), "repeated_id")
        .when(~col("billing_cycle").isin(*model.BILLING_CYCLES), "bad_cycle")
        .when(is_annual() & col("annual_price_usd").isNull(), "missing_price")
        .when(col("country_code").isNull(), "bad_customer")
        .when(col("plan_tier").isNull(), "bad_plan")
        .otherwise(PUBLISHED)
    )
    return joined.withColumn("outcome", outcome).drop(COPIES)


def publish_validated(
    warehouse: Warehouse, billing: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Publish the valid billing rows along with the dimensions, the fact table and both marts.

    Readers see the previous tables until all new ones are written. Returns the billing row count,
    MRR and number of events written, per outcome and start year.
    """
    star = Star(billing, customers, plans)
    validated = materialize(
        validate_billing(
            star.stg_billing_subscriptions, star.dim_customers, star.dim_plans
        )
    )
    accepted = validated.where(col("outcome") == PUBLISHED)
    rejected = validated.where(col("outcome") != PUBLISHED).withColumnRenamed(
        "outcome", "reason"
    )
    events = build_lifecycle_events(with_amounts(accepted))

    with Release(warehouse) as release:
        events, *_ = run_concurrently(
            warehouse.spark,
            lambda: release.replace(
                warehouse.declared(model.FCT_EVENTS), events
            ).read(),
            lambda: release.replace(
                warehouse.declared(model.STG_BILLING),
                accepted.select(*model.STG_BILLING.columns),
            ),
            lambda: release.replace(
                warehouse.declared(model.DIM_SUBSCRIPTIONS),
                build_subscription_dimension(accepted),
            ),
            lambda: release.replace(
                warehouse.declared(model.DIM_CUSTOMERS), star.dim_customers
            ),
            lambda: release.replace(
                warehouse.declared(model.DIM_PLANS), star.dim_plans
            ),
            lambda: release.replace(
                warehouse.table("quarantine", "billing_rows"), rejected
            ),
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.replace(
                warehouse.declared(model.MART_ARR), marts.build_arr_mart(events)
            ),
            lambda: release.replace(
                warehouse.declared(model.MART_REVENUE), marts.revenue_summary(events)
            ),
        )
    return _summarize_outcomes(validated, events)


def _filter_unique_keys(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the keys that occur exactly once, with their attributes."""
    counts = dimension.groupBy(key).agg(
        count("*").alias("_rows"), *(F.max(name).alias(name) for name in attributes)
    )
    return counts.where(col("_rows") == 1).drop("_rows")


def _summarize_outcomes(validated: DataFrame, events: DataFrame) -> DataFrame:
    billing_rows = validated.select(
        "outcome", "start_date", lit(1).alias("row"), monthly_revenue().alias("mrr")
    )
    event_counts = events.groupBy("subscription_id").agg(
        lit(PUBLISHED).alias("outcome"),
        F.max(when(is_start_event(), col("event_date"))).alias("start_date"),
        count("*").alias("events"),
    )
    return (
        billing_rows.unionByName(event_counts, allowMissingColumns=True)
        .groupBy("outcome", year("start_date").alias("start_year"))
        .agg(
            count("row").alias("billing_rows"),
            zero_if_null(F.sum("events")).alias("events"),
            total("mrr").alias("mrr_usd"),
        )
    )
