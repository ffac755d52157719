"""Check that every live day of an annual subscription is covered by exactly one invoice."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
)

from runrate.functions.money import TOTAL
from runrate.operators.frames import filter_not_null


def compute_paid_terms(invoices_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Return each invoice's paid interval, ``[term_start, paid_until)``, which its earliest refund may shorten."""
    earliest_refunds_df = (
        filter_not_null(refunds_df, "invoice_id")
        .groupBy("invoice_id")
        .agg(F.min("unused_from").alias("unused_from"))
    )
    terms_df = filter_not_null(invoices_df, "subscription_id").where(
        col("term_end") > col("term_start")
    )
    paid_until = greatest("term_start", least("term_end", "unused_from")).alias(
        "paid_until"
    )
    return terms_df.join(earliest_refunds_df, "invoice_id", "left").select(
        "subscription_id", "term_start", paid_until
    )


def find_gaps_and_overlaps(
    book_df: DataFrame, terms_df: DataFrame, report_date: date
) -> DataFrame:
    """Return the maximal ranges of live days covered by no term or by multiple terms, with their prorated amounts.

    Days before a subscription's first term are skipped, since they may have been billed monthly.
    Only interval boundaries are processed, and they are aggregated per day before the window,
    so each subscription's window partition has at most one row per calendar day.
    """
    end_date = least("cancelled_date", lit(report_date + timedelta(days=1)))
    subscriptions_df = filter_not_null(book_df, "annual_price_usd").where(
        col("start_date") < end_date
    )
    live_deltas_df = subscriptions_df.select(
        "subscription_id",
        "annual_price_usd",
        _ends(col("start_date"), end_date, "live"),
    )
    invoice_deltas_df = terms_df.select(
        "subscription_id", _ends(col("term_start"), col("paid_until"), "invoices")
    )
    daily_deltas_df = (
        live_deltas_df.unionByName(invoice_deltas_df, allowMissingColumns=True)
        .groupBy("subscription_id", "first_day")
        .agg(
            F.sum("live").alias("live"),
            F.sum("invoices").alias("invoices"),
            F.max("annual_price_usd").alias("price"),
        )
    )
    subscription_window = Window.partitionBy("subscription_id")
    running_window = subscription_window.orderBy("first_day")
    invoice_count = when(count("invoices").over(subscription_window) == 0, 0).otherwise(
        F.sum("invoices").over(running_window)
    )
    finding = when(
        F.sum("live").over(running_window) > 0,
        when(invoice_count == 0, "unbilled").when(invoice_count > 1, "overbilled"),
    )
    intervals_df = (
        daily_deltas_df.withColumns(
            {"finding": finding, "price": F.max("price").over(subscription_window)}
        )
        .withColumn(
            "goes_on", col("finding").eqNullSafe(lag("finding").over(running_window))
        )
        .where(~col("goes_on"))
        .withColumn("last_day", date_sub(lead("first_day").over(running_window), 1))
    )
    num_days = datediff("last_day", "first_day") + 1
    return filter_not_null(intervals_df, "finding").select(
        "subscription_id",
        "first_day",
        "last_day",
        "finding",
        num_days.alias("days"),
        (col("price") * num_days / 365).cast(TOTAL).alias("amount_usd"),
    )


def _ends(start: Column, end: Column, delta_col: str) -> Column:
    """Expand an interval into two rows: +1 on its start date and -1 on its exclusive end date."""
    return stack(lit(2), start, lit(1), end, lit(-1)).alias("first_day", delta_col)
