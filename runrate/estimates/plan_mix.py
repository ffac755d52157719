"""Markov chain projection of current subscriptions across plans and the cancelled state."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    stack,
    when,
)

from runrate.functions.money import safe_ratio
from runrate.functions.periods import last_closed_month
from runrate.history.versions import next_version_value, get_month_end_versions
from runrate.sources.scratch import materialize

# Truncate the lineage after this many joins to keep query planning fast.
_MONTHS_PER_PLAN = 4


def count_transitions(feed_df: DataFrame, report_date: date) -> DataFrame:
    """Count month-end transitions from ``state`` to ``next_state``, including self-transitions.

    Every state has a self-transition row, which also holds its subscription count for the last closed month.
    """
    last_month = last_closed_month(report_date)
    state = when(col("status") == "cancelled", "cancelled").otherwise(
        coalesce("plan_code", lit("unknown"))
    )
    intervals_df = (
        get_month_end_versions(feed_df, last_month)
        .select("subscription_id", "month", state.alias("state"))
        .withColumns(
            {
                "then": next_version_value("state"),
                "until": coalesce(next_version_value("month"), lit(last_month + 1)),
            }
        )
    )
    is_last = col("then").isNull().cast("int")
    self_loops = (col("state"), col("until") - col("month") - 1, is_last)
    exits = (coalesce("then", "state"), 1 - is_last, lit(0))
    transitions_df = intervals_df.select(
        "state",
        stack(lit(2), *self_loops, *exits).alias(
            "next_state", "moves", "subscriptions"
        ),
    )
    return transitions_df.groupBy("state", "next_state").agg(
        *(F.sum(name).alias(name) for name in ("moves", "subscriptions"))
    )


def project_plan_mix(transitions_df: DataFrame, horizon: int = 24) -> DataFrame:
    """Project expected subscriptions per state for months 0 to ``horizon``. States with no transitions are absorbing.

    The transition matrix has one row per plan pair, regardless of subscription count. Each month takes one
    join with it, in which a state's self-transition row carries forward the array of its earlier values.
    """
    probability = coalesce(
        safe_ratio("moves", F.sum("moves").over(Window.partitionBy("state"))), lit(1.0)
    )
    matrix_df = materialize(transitions_df.withColumn("probability", probability))
    states_df = matrix_df.groupBy("state").agg(
        array(F.sum("subscriptions").cast("double")).alias("months")
    )
    history = F.max(when(col("state") == col("next_state"), col("months")))
    updated_history = array_append(
        history, F.sum(element_at("months", -1) * col("probability"))
    )
    for month in range(1, horizon + 1):
        states_df = (
            matrix_df.join(states_df, "state")
            .groupBy("next_state")
            .agg(updated_history)
            .toDF("state", "months")
        )
        if month % _MONTHS_PER_PLAN == 0:
            states_df = materialize(states_df)
    projection_df = states_df.select(
        "state", posexplode("months").alias("months_ahead", "expected_subscriptions")
    )
    return projection_df.select("months_ahead", "state", "expected_subscriptions")
