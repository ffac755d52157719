"""Point-in-time subscription snapshots, based on what the feed had loaded by each date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    date_sub,
    explode,
    last_day,
    lit,
    when,
)

from runrate.functions.billing import contracted_arr
from runrate.functions.money import cast_to_totals
from runrate.functions.periods import last_closed_month, month_start
from runrate.history.versions import (
    next_version_value,
    get_month_end_versions,
    get_timestamped_states,
)
from runrate.operators.as_of import join_as_of
from runrate.operators.balances import PERIOD, Span, compute_balances
from runrate.operators.frames import filter_not_null


def compute_month_end_totals(feed: DataFrame, report_date: date) -> DataFrame:
    """Compute month-end subscription counts, MRR and ARR by status and cycle, carrying the latest state forward."""
    last_month = last_closed_month(report_date)
    group_cols = ["status", "billing_cycle"]
    states = get_month_end_versions(feed, last_month).withColumn(
        "next_month", next_version_value("month")
    )
    measures = {
        "subscriptions": lit(1),
        "mrr_usd": col("mrr_amount"),
        "arr_usd": contracted_arr(),
    }
    totals = compute_balances(
        states,
        group_cols,
        Span(col("month"), col("next_month"), measures),
        last=last_month,
    )
    return totals.where(col("subscriptions") > 0).select(
        last_day(month_start(PERIOD)).alias("snapshot_date"),
        *group_cols,
        "subscriptions",
        *cast_to_totals("mrr_usd", "arr_usd"),
    )


def get_states_as_of_events(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each event to its end-of-day version: the same day for starts, the previous day for cancellations."""
    dates_by_kind = create_map(
        lit("start"), "start_date", lit("cancellation"), "cancelled_date"
    )
    events = book.select(
        "subscription_id",
        explode(dates_by_kind).alias("event_kind", "event_date"),
        col("mrr_amount").alias("current_mrr"),
    )
    as_of_date = date_sub(
        "event_date", when(col("event_kind") == "start", 0).otherwise(1)
    )
    dated_events = filter_not_null(events, "event_date")
    history = get_timestamped_states(feed)
    joined = join_as_of(
        dated_events,
        history,
        "subscription_id",
        "load_dts",
        day=as_of_date,
        name="then",
    )
    return joined.select(
        *events.columns,
        col("then.load_dts").alias("version_from"),
        col("then.status").alias("status_then"),
        col("then.plan_code").alias("plan_then"),
        col("then.mrr_amount").alias("mrr_then"),
    )
