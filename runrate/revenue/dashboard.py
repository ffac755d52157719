"""Datasets for the revenue dashboard: a monthly trend and an OLAP cube."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, to_date, when

from runrate.functions.money import (
    TOTAL,
    divide_to_cents,
    zero_if_null,
    safe_ratio,
    total,
)
from runrate.functions.periods import month_number
from runrate.operators.counted import weight_by_copies
from runrate.operators.joins import skew_aware_join
from runrate.operators.sizes import with_size_statistics
from runrate.sources.scratch import materialize
from runrate.star.marts import get_start_events

CUBE_DIMENSIONS = (
    "year_key",
    "plan_tier",
    "plan_category",
    "country_code",
    "customer_segment",
)


def compute_revenue_trend(summary_df: DataFrame) -> DataFrame:
    """Compute started MRR and ARR per month and tier, with year-to-date ARR and a year-over-year comparison."""
    monthly_df = (
        summary_df.where(col("month_key").isNotNull())
        .groupBy("year_key", "month_key", "plan_tier")
        .agg(
            total("total_mrr_usd").alias("started_mrr_usd"),
            total("total_arr_usd").alias("started_arr_usd"),
        )
    )
    month = month_number(to_date("month_key", "yyyy-MM"))
    arr = col("started_arr_usd")
    prior_year_window = (
        Window.partitionBy("plan_tier").orderBy(month).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("plan_tier", "year_key").orderBy("month_key")
    prior_year_arr = col("prior_year_arr_usd")
    return monthly_df.withColumn(
        "prior_year_arr_usd", zero_if_null(F.max(arr).over(prior_year_window))
    ).select(
        "month_key",
        "plan_tier",
        "started_mrr_usd",
        arr,
        F.sum(arr).over(ytd_window).cast(TOTAL).alias("ytd_arr_usd"),
        prior_year_arr,
        safe_ratio(arr - prior_year_arr, prior_year_arr).alias("arr_growth"),
    )


def build_revenue_cube(events_df: DataFrame) -> DataFrame:
    """Aggregate started subscriptions, MRR and ARR over all 32 grouping sets, with exact distinct counts.

    ``total_mask`` has a bit set for each rolled-up dimension, with the first dimension as the highest bit.
    A plain cube would replicate every event 32 times. Subscriptions whose start events all fall in one
    cell are additive, so they are pre-aggregated to one row per cell. Only multi-cell subscriptions
    keep their ID, so that they are counted once in each subtotal.
    """
    subscription_cells_df = materialize(
        get_start_events(events_df)
        .groupBy("subscription_id", *CUBE_DIMENSIONS)
        .agg(
            total(weight_by_copies(events_df, "mrr_amount")).alias("mrr"),
            total(weight_by_copies(events_df, "arr_amount")).alias("arr"),
            (count("arr_amount") > 0).alias("has_arr"),
        )
    )
    multi_cell_df = (
        subscription_cells_df.groupBy("subscription_id").count().where(col("count") > 1)
    )
    multi_cell_ids_df = multi_cell_df.select(
        "subscription_id", col("subscription_id").alias("scattered_id")
    )
    cells_df = (
        skew_aware_join(
            subscription_cells_df,
            with_size_statistics(multi_cell_ids_df),
            ["subscription_id"],
        )
        .groupBy("scattered_id", *CUBE_DIMENSIONS)
        .agg(
            count("subscription_id").alias("ids"),
            count(when(col("has_arr"), col("subscription_id"))).alias("annual_ids"),
            total("mrr").alias("mrr"),
            total("arr").alias("arr"),
        )
    )

    def merge_distinct_counts(name: str) -> Column:
        return (
            when(col("scattered_id").isNull(), F.sum(name))
            .otherwise(F.max(name))
            .alias(name)
        )

    grouping_sets = [
        ["scattered_id", *dims]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    subtotals_df = cells_df.groupingSets(
        grouping_sets, "scattered_id", *CUBE_DIMENSIONS
    ).agg(
        grouping_id().cast("int").alias("total_mask"),
        merge_distinct_counts("ids"),
        merge_distinct_counts("annual_ids"),
        total("mrr").alias("mrr"),
        total("arr").alias("arr"),
    )
    return subtotals_df.groupBy("total_mask", *CUBE_DIMENSIONS).agg(
        F.sum("ids").alias("subscriptions"),
        total("mrr").alias("total_mrr_usd"),
        total("arr").alias("total_arr_usd"),
        divide_to_cents(total("arr"), F.sum("annual_ids")).alias("avg_arr_usd"),
    )
