"""Compute balances over time from amounts that each apply to a span of periods.

Joining every row to every period it covers would multiply the row count. Instead, each span
becomes two deltas, one at its start and one at its end. Deltas are summed per group and period
before windowing, so a window holds at most one row per period, even for a skewed group.
Periods are consecutive integers representing days, months or years.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from runrate.functions.money import zero_if_null

PERIOD = "period"


@dataclass(frozen=True)
class Span:
    """Amounts that apply from period ``since`` (inclusive) to ``until`` (exclusive, or open-ended if null).

    A span with a null ``since`` is ignored. A span with ``until <= since`` contributes nothing, but its
    group still appears in the output from ``since`` onward.
    """

    since: Column
    until: Column
    amounts: Mapping[str, Column]

    @classmethod
    def from_then_on(cls, since: Column, amounts: Mapping[str, Column]) -> "Span":
        """Create an open-ended span."""
        return cls(since, lit(None).cast("int"), amounts)


def cumulative_window(*group_cols: str) -> WindowSpec:
    """Return a window from each group's first period through the current one."""
    return Window.partitionBy(*group_cols).orderBy(PERIOD)


def compute_net_changes(
    df: DataFrame, group_cols: Sequence[str], *spans: Span, last: int | None = None
) -> DataFrame:
    """Compute the net change in each amount per group and period through ``last``. Null amounts count as 0."""
    amount_cols = list(dict.fromkeys(name for span in spans for name in span.amounts))
    deltas = []
    for span in spans:
        amounts = {name: span.amounts.get(name, lit(0)) for name in amount_cols}
        until = when(span.until > span.since, span.until).when(
            span.until <= span.since, span.since
        )
        deltas.append(
            struct(
                span.since.alias(PERIOD),
                *(value.alias(name) for name, value in amounts.items())
            )
        )
        deltas.append(
            struct(
                until.alias(PERIOD),
                *((-value).alias(name) for name, value in amounts.items())
            )
        )
    changes_df = df.select(*group_cols, inline(array(*deltas)))
    in_range = col(PERIOD).isNotNull() if last is None else col(PERIOD) <= last
    return sum_per_period(changes_df.where(in_range), group_cols)


def sum_per_period(changes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by ``group_cols`` and period, and sum all remaining columns."""
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in _get_amount_columns(changes_df, group_cols)
    ]
    return changes_df.groupBy(*group_cols, PERIOD).agg(*sums)


def compute_running_totals(
    changes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Accumulate the net changes per group and period into closing balances."""
    window = cumulative_window(*group_cols)
    return changes_df.withColumns(
        {
            name: F.sum(name).over(window)
            for name in _get_amount_columns(changes_df, group_cols)
        }
    )


def forward_fill(df: DataFrame, group_cols: Sequence[str], last: int) -> DataFrame:
    """Fill each group's missing periods through ``last`` by repeating the preceding row."""
    end_period = lead(PERIOD, default=last + 1).over(cumulative_window(*group_cols)) - 1
    periods = explode(sequence(PERIOD, "_through"))
    return (
        df.withColumn("_through", end_period)
        .withColumn(PERIOD, periods)
        .drop("_through")
    )


def compute_balances(
    df: DataFrame, group_cols: Sequence[str], *spans: Span, last: int
) -> DataFrame:
    """Compute the balance of each amount for every period from a group's first through ``last``."""
    return forward_fill(
        compute_running_totals(
            compute_net_changes(df, group_cols, *spans, last=last), group_cols
        ),
        group_cols,
        last,
    )


def _get_amount_columns(changes_df: DataFrame, group_cols: Sequence[str]) -> list[str]:
    return [
        name for name in changes_df.columns if name != PERIOD and name not in group_cols
    ]
