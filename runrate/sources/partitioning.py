"""Table partitioning, so that jobs can read or overwrite individual partitions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from runrate.functions.periods import month_key

UNDATED = "undated"

# Below this average row count per file, avoiding small files is worth a shuffle.
_MIN_ROWS_PER_FILE = 10_000


class Partitioning(NamedTuple):
    """Monthly partitioning on a date or timestamp ``column``."""

    column: str

    @property
    def name(self) -> str:
        """The partition column name, as in ``event_date_month=2024-01``."""
        return f"{self.column}_month"

    def value(self) -> Column:
        """Return each row's partition value as a string."""
        return coalesce(month_key(self.column), lit(UNDATED))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing: a small partition gets one file, and a large one is split across tasks."""
        return (
            df.withColumn(self.name, self.value())
            .hint("rebalance", self.name)
            .drop(self.name)
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Pre-sort each task's rows in writer order, so that columns added later are not sorted or spilled."""
        return df.sortWithinPartitions(self.value())

    def arrange_if_scattered(self, df: DataFrame) -> DataFrame:
        """Rebalance with ``arrange`` if writing as is would produce many small files; otherwise only ``sort``.

        The check scans ``column``, so use this on DataFrames read directly from files.
        """
        task_month_groups = df.select(
            spark_partition_id().alias("task"), self.value().alias("month")
        ).groupBy("task", "month")
        file_count = count("*")
        baseline_file_count = count_distinct("task") + count_distinct("month")
        needs_rebalance = (file_count > 2 * baseline_file_count) & (
            avg("count") < _MIN_ROWS_PER_FILE
        )
        return (
            self.arrange(df)
            if task_month_groups.count().agg(needs_rebalance).first()[0]
            else self.sort(df)
        )


def partition_by_month(column: str) -> Partitioning:
    """Return monthly partitioning for tables loaded and read by period. Null dates go to the ``undated`` partition."""
    return Partitioning(column)


def year_of(month: str) -> str:
    """Return the year of a month partition value; ``undated`` is returned unchanged."""
    return month.rpartition("-")[0] or month
