"""DataFrame size estimates for choosing between a broadcast and a shuffle. They never affect results."""

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.scratch import materialize


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold. Does not trigger a Spark job."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df.sparkSession)


def with_size_statistics(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so the optimizer knows its actual size, unless it is already broadcastable.

    Use this after a highly selective filter on a large table. The optimizer assumes the result is as large as
    the table, and would shuffle anything joined to it.
    """
    return df if is_broadcastable(df) else materialize(df)
