"""Estimate missing annual prices from each plan's annual-to-monthly price ratio, improving on the 12x fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    percentile,
    pmod,
)

from runrate.concurrency import run_concurrently
from runrate.functions.billing import is_annual, annualize
from runrate.functions.parsing import parse_price
from runrate.operators.counted import COPIES, count_by
from runrate.operators.joins import skew_aware_join
from runrate.sources.scratch import materialize
from runrate.star.book import get_latest_records
from runrate.star.staging import stage_billing

NUM_FOLDS = 10
# Weight of the global median in a plan's ratio, as a pseudo-count of that plan's observed prices.
PRIOR_PRICES = 0.5
# Round log ratios to this many decimals to bound the distinct values buffered for each median.
LOG_DECIMALS = 3


def annual_subscriptions(billing_df: DataFrame) -> DataFrame:
    """Return the latest record of each annual subscription with a positive monthly price, and any known annual price."""
    staged_df = stage_billing(
        get_latest_records(billing_df),
        parse_price("annual_price_usd").alias("known_annual_usd"),
    )
    return staged_df.where(is_annual() & (col("monthly_price_usd") > 0)).select(
        "subscription_id",
        "plan_id",
        "monthly_price_usd",
        "known_annual_usd",
        annualize(col("monthly_price_usd")).alias("fallback_annual_usd"),
    )


def predict(subscriptions_df: DataFrame) -> DataFrame:
    """Add ``predicted_annual_usd``: the monthly price times the plan's median ratio, shrunk toward the global median.

    The medians are cross-fitted: IDs are hashed into folds, and each fold is predicted from the
    other folds only. Every prediction is therefore out of sample and can be compared with the known price.
    """
    df = materialize(
        subscriptions_df.withColumn(
            "fold", pmod(F.hash("subscription_id"), lit(NUM_FOLDS))
        )
    )
    log_ratio = F.round(
        log("known_annual_usd") - log("monthly_price_usd"), LOG_DECIMALS
    )
    counts_df = count_by(
        df.where(col("known_annual_usd") > 0),
        "plan_id",
        "fold",
        log_ratio.alias("log_multiple"),
    )
    train_df = counts_df.withColumn(
        "fold", explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    )

    median = percentile("log_multiple", 0.5, col(COPIES))
    plan_df = train_df.groupBy("plan_id", "fold").agg(
        median.alias("of_plan"), F.sum(COPIES).alias("prices")
    )
    global_df = train_df.groupBy("fold").agg(median.alias("of_all"))
    plan_df, global_df = run_concurrently(
        df.sparkSession, lambda: materialize(plan_df), lambda: materialize(global_df)
    )

    joined_df = skew_aware_join(
        skew_aware_join(df, plan_df, ["plan_id", "fold"]), global_df, ["fold"], probe=df
    )
    global_median = coalesce("of_all", log(lit(12.0)))
    plan_effect = (
        (col("of_plan") - global_median)
        * col("prices")
        / (col("prices") + PRIOR_PRICES)
    )
    prediction = col("monthly_price_usd") * exp(
        global_median + coalesce(plan_effect, lit(0.0))
    )
    return joined_df.select(
        *subscriptions_df.columns, prediction.alias("predicted_annual_usd")
    )
