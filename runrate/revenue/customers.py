"""Reports with one row per customer, or per customer and active period, built from the subscription book."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from runrate.functions.billing import is_live
from runrate.functions.money import TOTAL, safe_ratio, total
from runrate.operators.balances import (
    PERIOD,
    Span,
    compute_net_changes,
    cumulative_window,
)
from runrate.operators.frames import join_groups, filter_not_null
from runrate.operators.ranking import with_global_rank

# A customer falls in the first band whose limit exceeds the percentage of total MRR held by higher-ranked customers.
BAND_LIMITS = {"A": 80, "B": 95}
LAST_BAND = "C"


def get_top_customers_by_arr(
    book_df: DataFrame, report_date: date, top_n: int
) -> DataFrame:
    """Return the top customers by contracted ARR in each country and segment, with their share of the group's ARR.

    Spark applies the rank limit within each task first, so a large group is never fully sorted.
    """
    group_cols = ["country_code", "customer_segment"]
    contracts_df = filter_not_null(book_df, "customer_id").where(
        is_live(report_date) & (col("annual_price_usd") > 0)
    )
    customers_df = contracts_df.groupBy(*group_cols, "customer_id").agg(
        count("*").alias("annual_subscriptions"),
        total("annual_price_usd").alias("arr_usd"),
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("arr_usd"), "customer_id")
    )
    top_customers_df = customers_df.withColumn("place", rank).where(
        col("place") <= top_n
    )
    group_totals_df = contracts_df.groupBy(*group_cols).agg(
        total("annual_price_usd").alias("group_arr")
    )
    share = safe_ratio("arr_usd", "group_arr").alias("group_share")
    return join_groups(top_customers_df, group_totals_df, group_cols).select(
        *group_cols, "place", "customer_id", "annual_subscriptions", "arr_usd", share
    )


def compute_mrr_concentration(book_df: DataFrame, report_date: date) -> DataFrame:
    """Rank all paying customers by descending MRR, with their cumulative MRR share and ABC band."""
    paying_df = filter_not_null(book_df, "customer_id").where(
        is_live(report_date) & (col("mrr_amount") > 0)
    )
    customers_df = paying_df.groupBy("customer_id").agg(
        total("mrr_amount").alias("mrr_usd")
    )
    ranked_df = with_global_rank(
        customers_df, [desc("mrr_usd"), asc("customer_id")], "mrr_usd"
    )
    preceding_mrr = col("running_total") - col("mrr_usd")
    bands = [
        when(preceding_mrr * 100 < col("grand_total") * limit, name)
        for name, limit in BAND_LIMITS.items()
    ]
    return ranked_df.select(
        "customer_id",
        "place",
        "mrr_usd",
        col("running_total").cast(TOTAL).alias("cumulative_mrr_usd"),
        safe_ratio("running_total", "grand_total").alias("cumulative_share"),
        coalesce(*bands, lit(LAST_BAND)).alias("band"),
    )


def compute_active_periods(book_df: DataFrame) -> DataFrame:
    """Return each customer's contiguous periods with a live subscription, and the gap before each period.

    Starts and ends are netted per day first, so a subscription that starts as another ends extends the period.
    """
    start = unix_date("start_date")
    end = unix_date("cancelled_date")
    valid_df = filter_not_null(book_df, "customer_id", "start_date").where(
        end.isNull() | (end > start)
    )
    spans = (
        Span(start, end, {"change": lit(1)}),
        Span.from_then_on(start, {"starts": lit(1)}),
    )
    customer_window = cumulative_window("customer_id")
    daily_df = (
        compute_net_changes(valid_df, ["customer_id"], *spans)
        .withColumn("live", F.sum("change").over(customer_window))
        .withColumn(
            "spell_no",
            count_if(col("live") == col("change")).over(customer_window).cast("int"),
        )
    )
    change_date = date_from_unix_date(PERIOD)
    periods_df = daily_df.groupBy("customer_id", "spell_no").agg(
        F.min(change_date).alias("spell_start"),
        F.max(when(col("live") == 0, change_date)).alias("spell_end"),
        F.sum("starts").alias("subscriptions"),
    )
    previous_end = lag("spell_end").over(
        Window.partitionBy("customer_id").orderBy("spell_no")
    )
    return periods_df.withColumn("gap_days", datediff("spell_start", previous_end))
