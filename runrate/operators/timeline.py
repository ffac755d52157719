"""Skew-aware lag and lead operations over each key's history.

A window partitioned by key sends a key's entire history to one task. That works for regular
keys, which are shuffled once here. Hot keys are split into time slices instead: the window
runs per slice, and one summary row per slice propagates values across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from runrate.functions.periods import EPOCH, seconds_between
from runrate.operators.frames import greatest_per_key, filter_not_null
from runrate.operators.skew import find_hot_keys
from runrate.sources.scratch import materialize

_SLICE = "_slice"
_MAX_SLICES = 4096


@dataclass(frozen=True)
class Timeline:
    """A history with one row per key and timestamp.

    ``whole`` holds the regular keys; ``sliced`` holds the hot keys, split into up to ``slices`` time slices.
    """

    key: str
    time: str
    whole: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        time_col: str,
        order: Sequence[str] = (),
        derived: Sequence[Column] = (),
    ) -> Timeline:
        """Build a timeline from rows with a non-null key and timestamp, deduplicated on both by ``greatest_per_key``.

        The ``derived`` columns are added after repartitioning by key to reduce the shuffle size.
        """
        df = filter_not_null(df, key, time_col)
        hot_keys = find_hot_keys(df, [key])
        regular_df = df if hot_keys is None else df.where(~hot_keys.matches)
        regular_history_df = greatest_per_key(
            regular_df.repartition(key).select("*", *derived), [key, time_col], order
        )
        if hot_keys is None:
            return cls(key, time_col, regular_history_df)
        hot_df = df.where(hot_keys.matches).select("*", *derived)
        hot_history_df = materialize(greatest_per_key(hot_df, [key, time_col], order))
        num_slices = min(hot_keys.pieces, _MAX_SLICES)
        return cls(
            key,
            time_col,
            regular_history_df,
            _assign_time_slices(hot_history_df, time_col, num_slices),
            num_slices,
        )

    def frame(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> Timeline:
        """Filter the timeline. Subsequent operations see only the rows that match ``condition``."""
        return self._step(
            self.whole.where(condition), lambda sliced_df: sliced_df.where(condition)
        )

    def with_earlier(self, name: str, value: Column) -> Timeline:
        """Add the last non-null ``value`` from the key's preceding rows. Pass a struct to get the previous row."""

        def transform_sliced(sliced_df: DataFrame) -> DataFrame:
            last_in_slice = max_by(value, when(value.isNotNull(), col(self.time)))
            last_before_slice = last(last_in_slice, ignorenulls=True).over(
                _preceding_rows_window(self._slices())
            )
            previous_in_slice = last(value, ignorenulls=True).over(
                _preceding_rows_window(self._rows(_SLICE))
            )
            joined_df = self._with_slice_summary(
                sliced_df, {"_carried": last_before_slice}
            )
            return joined_df.withColumn(
                name, coalesce(previous_in_slice, "_carried")
            ).drop("_carried")

        previous_value = last(value, ignorenulls=True).over(
            _preceding_rows_window(self._rows())
        )
        return self._step(self.whole.withColumn(name, previous_value), transform_sliced)

    def with_ranges(self, row_number_col: str, end_time_col: str) -> Timeline:
        """Add the 1-based row number per key as ``row_number_col`` and the next row's timestamp as ``end_time_col``."""

        def transform_sliced(sliced_df: DataFrame) -> DataFrame:
            summary_cols = {
                "_rows_before": coalesce(
                    F.sum(count("*")).over(_preceding_rows_window(self._slices())),
                    lit(0),
                ),
                "_next_begins": lead(F.min(self.time)).over(self._slices()),
            }
            range_cols = {
                row_number_col: col("_rows_before")
                + row_number().over(self._rows(_SLICE)),
                end_time_col: coalesce(
                    lead(self.time).over(self._rows(_SLICE)), "_next_begins"
                ),
            }
            return (
                self._with_slice_summary(sliced_df, summary_cols)
                .withColumns(range_cols)
                .drop(*summary_cols)
            )

        key_window = self._rows()
        range_cols = {
            row_number_col: row_number().over(key_window).cast("bigint"),
            end_time_col: lead(self.time).over(key_window),
        }
        return self._step(self.whole.withColumns(range_cols), transform_sliced)

    def _step(
        self, regular_df: DataFrame, transform_sliced: Callable[[DataFrame], DataFrame]
    ) -> Timeline:
        return replace(
            self,
            whole=regular_df,
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _rows(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy(self.time)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE)

    def _with_slice_summary(
        self, sliced_df: DataFrame, summary_cols: Mapping[str, Column]
    ) -> DataFrame:
        summary_df = sliced_df.groupBy(self.key, _SLICE).agg(
            *(expr.alias(name) for name, expr in summary_cols.items())
        )
        # Repartition explicitly: one key's rows compress so well that adaptive execution would coalesce the slices.
        return sliced_df.repartition(self.slices, self.key, _SLICE).join(
            summary_df, [self.key, _SLICE]
        )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_time_slices(df: DataFrame, time_col: str, num_slices: int) -> DataFrame:
    """Assign rows to time slices of roughly equal row count. Boundaries affect only load balancing, never results."""
    epoch_seconds_df = df.withColumn(
        "_clock",
        seconds_between(lit(EPOCH).cast("timestamp_ntz"), col(time_col)).cast("double"),
    )
    boundaries = epoch_seconds_df.approxQuantile(
        "_clock", [i / num_slices for i in range(1, num_slices)], 1 / (4 * num_slices)
    )
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    sliced_df = Bucketizer(
        splits=splits, inputCol="_clock", outputCol=_SLICE
    ).transform(epoch_seconds_df)
    return sliced_df.withColumn(_SLICE, col(_SLICE).cast("int")).drop("_clock")
