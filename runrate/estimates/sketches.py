"""Approximate distinct counts and quantiles using mergeable sketches, so no task holds an entire group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    year,
)

from runrate.functions.periods import month_key, year_key
from runrate.functions.sketching import distinct_sketch
from runrate.operators.frames import filter_not_null

QUANTILES = {"p50_mrr": 0.5, "p90_mrr": 0.9, "p99_mrr": 0.99}
# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Grouping columns for each rollup level of the account counts.
LEVELS = {
    "month_country": ("month_key", "country_code"),
    "year_country": ("year_key", "country_code"),
    "year": ("year_key", None),
    "total": (None, None),
}


def paying_account_sketches(feed_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of accounts with an active subscription per load month and country."""
    active_df = filter_not_null(feed_df, "user_id", "load_dts").where(
        col("status") == "active"
    )
    group_cols = (
        year_key("load_dts").alias("year_key"),
        month_key("load_dts").alias("month_key"),
        "country_code",
    )
    return active_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), distinct_sketch("user_id").alias("accounts")
    )


def estimate_account_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts at each rollup level by merging monthly sketches instead of summing their counts."""
    null_col = lit(None).cast("string")
    rollup_keys = [
        struct(
            lit(level).alias("rollup_level"),
            (col(period) if period else null_col).alias("period_key"),
            (col(country) if country else null_col).alias("country_code"),
        )
        for level, (period, country) in LEVELS.items()
    ]
    return (
        sketches_df.select(inline(array(*rollup_keys)), "row_count", "accounts")
        .groupBy("rollup_level", "period_key", "country_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("customers"),
        )
    )


def estimate_mrr_quantiles(subscriptions_df: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and approximate quantiles of MRR per start year and billing cycle."""
    quantiles = percentile_approx(
        "mrr_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(subscriptions_df, "mrr_amount")
        .groupBy(year("start_date").alias("start_year"), "billing_cycle")
        .agg(
            count("*").alias("row_count"),
            F.min("mrr_amount").alias("min_mrr"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("mrr_amount").alias("max_mrr"),
        )
    )
