"""As-of join: look up the state of each row's key at the end of a given day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_date

from runrate.operators.frames import filter_not_null
from runrate.operators.skew import pre_deduplicate_hot_keys


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    *,
    day: Column,
    name: str
) -> DataFrame:
    """Add a struct column ``name`` with the latest history record for each row's key on or before ``day``.

    Timestamp ties resolve to the greatest record. ``df`` should have few rows per key.
    Both sides are unioned and sorted per key, which avoids joining each row to all of its earlier history.
    """
    dated_history_df = pre_deduplicate_hot_keys(
        filter_not_null(history_df, key, time_col).withColumn(
            "_day", to_date(time_col)
        ),
        key,
        "_day",
        [time_col],
    )
    state_struct = struct(time_col, *history_df.drop(key, time_col).columns)
    states_df = dated_history_df.select(
        key, "_day", lit(False).alias("_asks"), state_struct.alias(name)
    )
    lookups_df = df.withColumns({"_day": day, "_asks": lit(True)})
    running_window = (
        Window.partitionBy(key)
        .orderBy("_day", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookups_df.unionByName(states_df, allowMissingColumns=True)
        .withColumn(name, F.max(name).over(running_window))
        .where("_asks")
        .drop("_day", "_asks")
    )
