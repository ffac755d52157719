"""Audits of the star schema tables against the declared model. Any table may be pre-aggregated with row counts."""

from collections.abc import Callable, Iterable, Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from runrate.functions.money import TOTAL, zero_if_null, total
from runrate.model import MART_REVENUE, TableModel
from runrate.operators.assertions import Tables
from runrate.operators.counted import COPIES, weight_by_copies, copies, count_by
from runrate.operators.frames import union_all
from runrate.sources.literals import create_literal_df
from runrate.sources.partitioning import partition_by_month
from runrate.sources.warehouse import Snapshot, Warehouse
from runrate.star.marts import roll_up


def repeated_keys(df: DataFrame, model: TableModel) -> DataFrame:
    """Return duplicate values of a single-column primary key. ``variants`` is 1 for exact duplicates."""
    (key,) = model.primary_key
    return (
        count_by(df, *model.columns)
        .groupBy(lit(model.name).alias("table_name"), col(key).alias("key_value"))
        .agg(F.sum(COPIES).alias("occurrences"), count("*").alias("variants"))
        .where(col("occurrences") > 1)
    )


def count_primary_key_violations(df: DataFrame, model: TableModel) -> DataFrame:
    """Return one row counting a table's duplicate and fully or partly null primary keys."""
    is_key_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in model.primary_key)
    )
    occurrences = col(COPIES)
    return (
        count_by(df, *model.primary_key)
        .agg(
            lit(model.name).alias("table_name"),
            zero_if_null(F.sum(occurrences)).alias("row_count"),
            zero_if_null(F.sum(when(~is_key_complete, occurrences))).alias(
                "null_key_rows"
            ),
            count_if(is_key_complete & (occurrences > 1)).alias("repeated_keys"),
            zero_if_null(F.sum(when(is_key_complete, occurrences - 1))).alias(
                "surplus_rows"
            ),
        )
        .withColumn("passed", (col("null_key_rows") == 0) & (col("repeated_keys") == 0))
    )


def find_domain_violations(df: DataFrame, model: TableModel) -> DataFrame:
    """Return each value outside its column's accepted values, with its row count. Nulls are allowed."""
    column_checks = [
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*accepted), col(name)).alias("bad_value"),
        )
        for name, accepted in model.domains.items()
    ]
    invalid_df = df.select(
        inline(array(*column_checks)), copies(df).alias(COPIES)
    ).where(col("bad_value").isNotNull())
    counts_df = count_by(
        invalid_df, lit(model.name).alias("table_name"), "column_name", "bad_value"
    )
    return counts_df.withColumnRenamed(COPIES, "row_count")


def find_orphan_keys(tables: Tables, fact_model: TableModel) -> DataFrame:
    """Return the fact's foreign keys missing from their dimensions, with the affected event count and MRR.

    Events are aggregated per key before the join, in one scan for all foreign keys.
    """
    events_df = tables[fact_model.name]
    foreign_keys = fact_model.foreign_keys.items()
    key_structs = [
        struct(lit(parent).alias("parent_table"), col(key).alias("missing_key"))
        for key, parent in foreign_keys
    ]
    fact_keys_df = (
        events_df.select(inline(array(*key_structs)), "*")
        .groupBy("parent_table", "missing_key")
        .agg(
            F.sum(copies(events_df)).alias("events"),
            total(weight_by_copies(events_df, "mrr_delta")).alias("mrr_delta_usd"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    dimension_keys_df = union_all(
        tables[parent].select(
            lit(parent).alias("parent_table"), col(key).alias("missing_key")
        )
        for key, parent in foreign_keys
    )
    return fact_keys_df.join(
        dimension_keys_df.distinct(), ["parent_table", "missing_key"], "left_anti"
    )


def find_grain_violations(summary_df: DataFrame) -> DataFrame:
    """Return the revenue summary's declared grain keys that are split across multiple rows by plan category."""
    grouped = summary_df.groupBy(*MART_REVENUE.primary_key)
    counts_df = grouped.agg(
        count("*").alias("mart_rows"), total("total_mrr_usd").alias("total_mrr_usd")
    )
    return counts_df.where(col("mart_rows") > 1)


def additivity(
    mart_df: DataFrame,
    model: TableModel,
    aggregate_fact: Callable[[Sequence[str]], DataFrame],
    group_col: str = "year_key",
) -> DataFrame:
    """Compare each additive measure rolled up from a mart with the result of ``aggregate_fact`` at that grain."""

    def unpivot_totals(df: DataFrame, value_col: str) -> DataFrame:
        return roll_up(df, model, [group_col], model.additive).unpivot(
            group_col, model.additive, "measure_name", value_col
        )

    combined_df = unpivot_totals(mart_df, "mart_total").unionByName(
        unpivot_totals(aggregate_fact([group_col]), "fact_total"),
        allowMissingColumns=True,
    )
    difference = (col("mart_total") - col("fact_total")).cast(TOTAL)
    return (
        combined_df.groupBy(
            lit(model.name).alias("mart_name"), "measure_name", group_col
        )
        .agg(
            total("mart_total").alias("mart_total"),
            total("fact_total").alias("fact_total"),
        )
        .withColumns({"difference": difference, "passed": difference == 0})
    )


def detect_schema_drift(
    warehouse: Warehouse, models: Iterable[TableModel]
) -> DataFrame:
    """Return one row per declared or stored column, with any difference between the stored table and its model."""
    findings = [
        row
        for model in models
        for row in _compare_schema(model, warehouse.declared(model).current())
    ]
    schema = "table_name string, column_name string, declared_type string, stored_type string, difference string"
    return create_literal_df(warehouse.spark, findings, schema).withColumn(
        "passed", col("difference").isNull()
    )


def _compare_schema(model: TableModel, snapshot: Snapshot) -> Iterator[tuple]:
    """Yield one comparison per column, using file footers for types and folders for partitioning when available."""
    table_error = None if snapshot.version else "missing_table"
    try:
        stored_columns = snapshot.columns_in_files() or snapshot.columns
    except (PySparkException, Py4JJavaError) as error:
        stored_columns, table_error = {}, (
            "files_disagree" if "CANNOT_MERGE" in str(error) else "unreadable_files"
        )
    partition_names = {
        folder.partition("/")[2].partition("=")[0] for folder in snapshot.folders
    }
    partition_names = partition_names or {
        snapshot.partitioning and snapshot.partitioning.name
    }
    for name in {**model.columns, **stored_columns}:
        declared_type = model.columns.get(name)
        stored_type = stored_columns.get(name)
        if table_error:
            difference = table_error
        elif stored_type is None:
            difference = "missing_column"
        elif declared_type is None:
            difference = "undeclared_column"
        elif stored_type != declared_type:
            difference = "other_type"
        elif (name == model.partition_key) != (
            partition_names == {partition_by_month(name).name}
        ):
            difference = "other_partitioning"
        else:
            difference = None
        yield model.name, name, declared_type, stored_type, difference
