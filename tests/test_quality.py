"""Test the data quality checks and the audits that have no SQL definition."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from runrate import model
from runrate.operators import assertions
from runrate.plans.full_refresh import store_star
from runrate.quality import model_audits, queries
from runrate.quality.suite import STAR_CHECKS
from runrate.sources.inputs import EXTRACTS, input_path, read_extracts
from runrate.sources.literals import create_literal_df
from runrate.star.staging import stage_customers
from runrate.star.tables import Star
from tests.support.compare import collect_lines, collect_rows
from tests.support.records import (
    billing,
    customer,
    customers,
    plan,
    plans,
    subscription,
)


def test_each_check_type_reports_its_violations(spark):
    rows = [("a", "it's", None), ("a", "other", 1), (None, None, 2), (None, "it's", 3)]
    tables = {
        "child": create_literal_df(spark, rows, "key string, kind string, size int"),
        "parent": create_literal_df(spark, [("a",), (None,)], "key string"),
    }
    checks = {
        1: assertions.Unique("child", ("key",)),
        2: assertions.not_null("child", "kind", row_key="size"),
        3: assertions.accepted_values("child", "kind", ["it's"], row_key="size"),
        4: assertions.not_null_when("child", "key", "size > 2", row_key="size"),
        5: assertions.null_when("child", "size", "kind = 'other'", row_key="size"),
        6: assertions.ForeignKey("child", "key", "parent", row_key="size"),
        7: assertions.Unique("child", ("key", "kind")),
    }
    violations_df = assertions.find_violations(checks, tables)
    violation_keys = collect_lines(violations_df, "check_no", "row_key")
    assert violation_keys == [
        "1 | null",
        "1 | a",
        "2 | 2",
        "3 | 1",
        "4 | 3",
        "5 | 1",
        "6 | 2",
        "6 | 3",
    ]
    assert collect_lines(violations_df.where("check_no = 2"), "offending_row") == [
        '{"key":null,"kind":null,"size":2}'
    ]
    report_df = assertions.report(checks, violations_df).select(
        "check_no", "failed_rows"
    )
    assert dict(collect_rows(report_df)) == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 0}


def test_every_star_check_can_fail(spark):
    star = Star(
        billing(
            spark,
            *[subscription("twice")] * 2,
            subscription("", billing_cycle="weekly"),
            subscription("free", billing_cycle="annual", monthly_price_usd=""),
            subscription("orphan", customer_id="nobody", plan_id="nothing"),
        ),
        customers(
            spark,
            customer(),
            customer("c2"),
            customer("c2"),
            customer("", country_code=""),
        ),
        plans(
            spark,
            plan(),
            plan(plan_category="Self-Service"),
            plan("bare", plan_tier=""),
        ),
    )
    # No extract can produce a monthly event with an ARR amount, so corrupt one deliberately.
    fact_df = star.fct_subscription_events.withColumn(
        "arr_amount", when(col("subscription_id") == "orphan", 1)
    )
    violations_df = assertions.find_violations(
        STAR_CHECKS, {**star, model.FCT_EVENTS.name: fact_df}
    )
    report_df = assertions.report(STAR_CHECKS, violations_df).select(
        "check_no", "failed_rows"
    )
    assert dict(collect_rows(report_df)) == dict.fromkeys(range(1, 17), 1)


def test_detects_file_schema_drift_when_table_metadata_is_unchanged(spark, warehouse):
    def collect_differences():
        findings_df = model_audits.detect_schema_drift(warehouse, [model.DIM_CUSTOMERS])
        failed_df = findings_df.where(
            "NOT passed AND column_name IN ('industry', 'memo')"
        )
        return collect_lines(failed_df, "column_name", "difference")

    (data_dir,) = (
        warehouse.declared(model.DIM_CUSTOMERS)
        .replace(stage_customers(customers(spark, customer())))
        .paths()
    )
    spark.sql("SELECT 'x' AS memo").write.mode("append").parquet(data_dir)
    assert collect_differences() == ["memo | undeclared_column"]
    spark.sql("SELECT 7 AS industry").write.mode("append").parquet(data_dir)
    assert collect_differences() == ["industry | files_disagree"]


def test_newly_built_star_has_no_schema_drift(spark, warehouse, small_data):
    store_star(warehouse, *read_extracts(spark, small_data))
    findings = model_audits.detect_schema_drift(warehouse, model.STAR_TABLES).collect()
    assert len(findings) == sum(len(table.columns) for table in model.STAR_TABLES)
    assert all(finding.passed for finding in findings)


def test_reports_each_type_of_schema_drift(spark, warehouse):
    star = Star(
        billing(spark, subscription()),
        customers(spark, customer()),
        plans(spark, plan()),
    )
    drifted_df = star.fct_subscription_events.drop("plan_tier").withColumn(
        "mrr_delta", lit(1.0)
    )
    warehouse.table(model.FCT_EVENTS.layer, model.FCT_EVENTS.name).create(
        drifted_df.schema
    )
    findings_df = model_audits.detect_schema_drift(warehouse, [model.FCT_EVENTS]).where(
        "NOT passed"
    )
    assert collect_lines(findings_df, "column_name", "difference") == [
        "copies | undeclared_column",
        "event_date | other_partitioning",
        "mrr_delta | other_type",
        "plan_tier | missing_column",
    ]
    assert set(
        collect_lines(
            model_audits.detect_schema_drift(warehouse, [model.MART_ARR]), "difference"
        )
    ) == {"missing_table"}


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_source_profile_matches_brute_force_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tables = {name: pd.read_parquet(input_path(data_dir, name)) for name in EXTRACTS}
    profile = queries.approx_source_profile(spark, data_dir).collect()
    assert len(profile) == 27
    for stats in profile:
        column = tables[stats.table_name][stats.column_name]
        non_null = list(column.dropna())
        non_blank = [value for value in non_null if value.strip(" ")]
        assert (stats.row_count, stats.null_cells) == (
            len(column),
            len(column) - len(non_null),
        )
        assert stats.blank_cells == len(non_null) - len(non_blank)
        assert stats.padded_cells == sum(
            value != value.strip(" ") for value in non_blank
        )
        assert stats.max_length == max(map(len, non_blank), default=None)
        assert stats.distinct_values == pytest.approx(
            len(set(non_blank)), rel=0.05, abs=2
        )
