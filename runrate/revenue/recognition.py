"""Billing and revenue recognition for prepaid annual subscriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    last_day,
    least,
    lit,
    sequence,
)

from runrate.functions.billing import full_years
from runrate.functions.money import TOTAL, cast_to_totals, total
from runrate.functions.periods import (
    last_closed_month,
    month_key,
    month_number,
    month_start,
)
from runrate.operators.balances import PERIOD, Span, compute_balances, cumulative_window
from runrate.operators.frames import filter_not_null


def deferred_revenue(book: DataFrame, report_date: date) -> DataFrame:
    """Compute annual terms billed, recognized revenue and the deferred balance for each closed month.

    A subscription is billed its annual price on its start date and on each anniversary while it is
    active. Each term recognizes its MRR for eleven months, starting with the billing month, and the
    remainder of the price in the twelfth. Cancellations are not refunded.

    Subscriptions are pre-aggregated by start month and term count before exploding to one row per term.
    """
    last_month = last_closed_month(report_date)
    last_active_date = least(
        date_sub("cancelled_date", 1), last_day(month_start(lit(last_month)))
    )
    cohorts_df = (
        filter_not_null(book, "annual_price_usd")
        .where(col("start_date") <= last_active_date)
        .groupBy(
            month_number("start_date").alias("start_month"),
            full_years(last_active_date).alias("renewals"),
        )
        .agg(
            count("*").alias("terms"),
            total("annual_price_usd").alias("price"),
            total("mrr_amount").alias("mrr"),
        )
    )
    terms_df = cohorts_df.withColumn("term", explode(sequence(lit(0), "renewals")))
    billing_month = col("start_month") + 12 * col("term")
    price = col("price")
    mrr = col("mrr")
    spans = (
        Span(
            billing_month,
            billing_month + 1,
            {"billed_terms": col("terms"), "billed_usd": price},
        ),
        Span(billing_month, billing_month + 11, {"recognized_usd": mrr}),
        Span(
            billing_month + 11, billing_month + 12, {"recognized_usd": price - 11 * mrr}
        ),
    )
    deferred_balance = F.sum(col("billed_usd") - col("recognized_usd")).over(
        cumulative_window()
    )
    return (
        compute_balances(terms_df, [], *spans, last=last_month)
        .select(PERIOD, "billed_terms", *cast_to_totals("billed_usd", "recognized_usd"))
        .select(
            month_key(month_start(PERIOD)).alias("month_key"),
            "*",
            deferred_balance.cast(TOTAL).alias("deferred_usd"),
        )
        .drop(PERIOD)
    )
