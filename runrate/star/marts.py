"""Revenue marts built from the event fact table, in either its stored or its counted form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_distinct, when

from runrate.errors import RefusedError
from runrate.functions.billing import is_annual
from runrate.functions.money import TOTAL, divide_to_cents, total
from runrate.functions.periods import month_key, year_end, year_key
from runrate.model import MART_ARR, TableModel
from runrate.operators.counted import weight_by_copies
from runrate.star.fact import arr_delta, is_start_event

SUMMARY_GRAIN = (
    "year_key",
    "month_key",
    "plan_tier",
    "plan_category",
    "country_code",
    "customer_segment",
)


class NonAdditiveMeasureError(RefusedError):
    """Raised on an attempt to sum a measure that the model does not declare additive."""


def build_arr_mart(events: DataFrame) -> DataFrame:
    """Aggregate new ARR from annual subscriptions by year, plan and country.

    Only start events are counted, so a later cancellation reduces neither the count nor the total.
    """
    return started_arr(events, MART_ARR.primary_key).withColumns(
        {
            "avg_arr_per_subscription_usd": divide_to_cents(
                "total_arr_usd", "active_subscription_count"
            ),
            "snapshot_date": year_end(col("year_key").cast("int")),
        }
    )


def started_arr(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ARR mart's subscription count and total ARR at the given grain."""
    starts = get_start_events(events).where(is_annual() & col("arr_amount").isNotNull())
    return starts.groupBy(*by).agg(
        count_distinct("subscription_id").alias("active_subscription_count"),
        total(weight_by_copies(events, "arr_amount")).alias("total_arr_usd"),
    )


def revenue_summary(events: DataFrame, by: Sequence[str] = SUMMARY_GRAIN) -> DataFrame:
    """Aggregate subscription starts, MRR and ARR across all billing cycles. MRR is null where no start has a price."""
    return (
        get_start_events(events)
        .groupBy(*by)
        .agg(
            count_distinct("subscription_id").alias("active_subscriptions"),
            F.sum(weight_by_copies(events, "mrr_amount"))
            .cast(TOTAL)
            .alias("total_mrr_usd"),
            total(weight_by_copies(events, "arr_amount")).alias("total_arr_usd"),
        )
    )


def build_mrr_mart(events: DataFrame) -> DataFrame:
    """Aggregate started, cancelled and closing MRR by month, plan and country. Closing MRR excludes undated events."""
    deltas = events.withColumn("arr_delta", arr_delta())
    mrr = weight_by_copies(deltas, "mrr_amount")
    monthly_totals = deltas.groupBy(
        month_key("event_date").alias("month_key"), "plan_id", "country_code"
    ).agg(
        total(when(is_start_event(), mrr)).alias("started_mrr_usd"),
        total(when(~is_start_event(), mrr)).alias("cancelled_mrr_usd"),
        total(weight_by_copies(deltas, "mrr_delta")).alias("net_mrr_usd"),
        total(weight_by_copies(deltas, "arr_delta")).alias("net_arr_usd"),
    )
    cumulative_window = Window.partitionBy("plan_id", "country_code").orderBy(
        asc_nulls_first("month_key")
    )
    dated_net_mrr = when(col("month_key").isNotNull(), col("net_mrr_usd"))
    return monthly_totals.withColumn(
        "closing_mrr_usd", F.sum(dated_net_mrr).over(cumulative_window).cast(TOTAL)
    )


def roll_up(
    rows: DataFrame, model: TableModel, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures to a coarser grain. Raises ``NonAdditiveMeasureError`` unless the model declares them additive."""
    non_additive = [name for name in measures if name not in model.additive]
    if non_additive:
        raise NonAdditiveMeasureError(
            f"{model.name} cannot be summed over {', '.join(non_additive)}"
        )
    return rows.groupBy(*by).agg(*(total(name).alias(name) for name in measures))


def get_start_events(events: DataFrame) -> DataFrame:
    """Return the start events with ``year_key`` and ``month_key`` added."""
    period_columns = {
        "year_key": year_key("event_date"),
        "month_key": month_key("event_date"),
    }
    return events.where(is_start_event()).withColumns(period_columns)
