"""Subscription prices compared with plan list prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from runrate.functions.billing import is_annual
from runrate.functions.money import zero_if_null, total
from runrate.model import BILLING_CYCLES
from runrate.operators.counted import COPIES, count_by
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.operators.ranking import with_cumulative_counts, quantile

# A price band of this width contains at most 100,000 distinct prices.
PRICE_BAND_USD = 1000


def summarize_discounts(book: DataFrame, plan_master: DataFrame) -> DataFrame:
    """Summarize discounts for each plan and billing cycle with a positive list price.

    Returns subscription counts below and above list price, the total discount and the exact median price.
    """
    group_cols = ["plan_id", "billing_cycle"]
    contract_price = when(is_annual(), col("annual_price_usd")).otherwise(
        col("mrr_amount")
    )
    base_price = when(is_annual(), col("base_annual_price_usd")).otherwise(
        col("base_monthly_price_usd")
    )
    price_counts_df = count_by(
        book.where(col("billing_cycle").isin(*BILLING_CYCLES)),
        *group_cols,
        contract_price.alias("price")
    )
    ranked_df = with_cumulative_counts(
        filter_not_null(price_counts_df, "plan_id", "price"),
        group_cols,
        "price",
        PRICE_BAND_USD,
    )
    price = col("price")
    list_price = col("list_price_usd")
    subscription_count = col(COPIES)
    return (
        skew_aware_join(ranked_df, plan_master, ["plan_id"], "inner")
        .withColumn("list_price_usd", base_price)
        .where(list_price > 0)
        .groupBy(*group_cols, list_price)
        .agg(
            F.sum(subscription_count).alias("subscriptions"),
            zero_if_null(F.sum(when(price < list_price, subscription_count))).alias(
                "below_list"
            ),
            zero_if_null(F.sum(when(price > list_price, subscription_count))).alias(
                "above_list"
            ),
            total((list_price - price) * subscription_count).alias("discount_usd"),
            quantile("price", 50).alias("median_price_usd"),
        )
    )
