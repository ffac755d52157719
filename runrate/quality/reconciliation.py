"""Reconciliations that compare the same data across two sources and report the differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from runrate.functions.billing import is_annual
from runrate.functions.money import MONEY, TOTAL, zero_if_null, total
from runrate.functions.periods import year_key
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.star.marts import started_arr
from runrate.vault.records import compute_annual_revenue


def reconcile_arr_with_prices(mart_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Split the ARR mart, by year and plan, into active prices, inactive prices and duplicate-key inflation."""
    is_active = col("status").eqNullSafe("active")
    price = col("annual_price_usd")
    prices_df = staged_df.where(is_annual() & price.isNotNull()).select(
        year_key("start_date").alias("year_key"),
        "plan_id",
        when(is_active, price).alias("active"),
        when(~is_active, price).alias("inactive"),
    )
    combined_df = mart_df.select("year_key", "plan_id", "total_arr_usd").unionByName(
        prices_df, allowMissingColumns=True
    )
    mart_arr = total("total_arr_usd")
    active_arr = total("active")
    inactive_arr = total("inactive")
    return combined_df.groupBy("year_key", "plan_id").agg(
        mart_arr.alias("mart_arr_usd"),
        active_arr.alias("active_arr_usd"),
        inactive_arr.alias("inactive_arr_usd"),
        (mart_arr - active_arr - inactive_arr).cast(TOTAL).alias("inflation_usd"),
        (mart_arr == active_arr).alias("passed"),
    )


def star_against_vault(star_fact_df: DataFrame, vault_fact_df: DataFrame) -> DataFrame:
    """Compare the two ARR marts by year and plan. A subscription in two countries counts once.

    They differ by design: the vault adds a price once per status event, and the star schema once per fact row.
    """
    star_arr_df = started_arr(star_fact_df, ["year_key", "plan_id"]).select(
        col("year_key").cast("int"),
        "plan_id",
        col("total_arr_usd").alias("star_arr"),
        col("active_subscription_count").alias("star_count"),
    )
    vault_arr_df = compute_annual_revenue(
        vault_fact_df, ["year_key", "plan_key"]
    ).select(
        "year_key",
        col("plan_key").alias("plan_id"),
        col("arr").alias("vault_arr"),
        col("active_annual_subscriptions").alias("vault_count"),
    )
    return (
        star_arr_df.unionByName(vault_arr_df, allowMissingColumns=True)
        .groupBy("year_key", "plan_id")
        .agg(
            zero_if_null(F.sum("star_count")).alias("star_subscriptions"),
            zero_if_null(F.sum("vault_count")).alias("vault_subscriptions"),
            total("star_arr").alias("star_arr_usd"),
            total("vault_arr").alias("vault_arr_usd"),
            (total("vault_arr") - total("star_arr"))
            .cast(TOTAL)
            .alias("difference_usd"),
        )
    )


def find_mispriced_events(events_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the distinct annual events whose ARR differs from their subscription's current annual price."""
    annual_df = filter_not_null(events_df, "subscription_id").where(is_annual())
    prices_df = current_df.select(
        "subscription_id",
        col("billing_cycle").alias("current_cycle"),
        col("annual_price_usd").alias("current_annual_price_usd"),
    )
    return (
        skew_aware_join(
            annual_df.select("event_id", "subscription_id", "arr_amount"),
            prices_df,
            ["subscription_id"],
            "inner",
        )
        .where(~col("arr_amount").eqNullSafe(col("current_annual_price_usd")))
        .distinct()
        .withColumn(
            "difference",
            (
                zero_if_null("current_annual_price_usd") - zero_if_null("arr_amount")
            ).cast(MONEY),
        )
    )


def extract_against_feed(
    book_df: DataFrame, current_versions_df: DataFrame
) -> DataFrame:
    """Return subscriptions that differ between the book and the feed's latest state, with the first ``finding``."""

    def select_state(
        df: DataFrame, alias: str, plan_col: str, customer_col: str
    ) -> DataFrame:
        state = struct(
            "status",
            col(plan_col).alias("plan"),
            col(customer_col).alias("customer"),
            "mrr_amount",
        )
        return df.select("subscription_id", state.alias(alias))

    extract, feed = col("extract"), col("feed")
    differs = {
        name: ~extract[name].eqNullSafe(feed[name])
        for name in ("status", "plan", "customer", "mrr_amount")
    }
    finding = (
        when(feed.isNull(), "extract_only")
        .when(extract.isNull(), "feed_only")
        .when(differs["status"], "status_differs")
        .when(differs["plan"], "plan_differs")
        .when(differs["customer"], "customer_differs")
        # The feed zeroes MRR in some other states, so amounts are comparable only while active.
        .when((extract["status"] == "active") & differs["mrr_amount"], "mrr_differs")
    )
    joined_df = select_state(book_df, "extract", "plan_id", "customer_id").join(
        select_state(current_versions_df, "feed", "plan_code", "user_id"),
        "subscription_id",
        "full",
    )
    return joined_df.select(
        "subscription_id",
        finding.alias("finding"),
        extract["status"].alias("extract_status"),
        feed["status"].alias("feed_status"),
        extract["plan"].alias("extract_plan"),
        feed["plan"].alias("feed_plan"),
        extract["mrr_amount"].alias("extract_mrr"),
        feed["mrr_amount"].alias("feed_mrr"),
    ).where(col("finding").isNotNull())
