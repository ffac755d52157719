"""Test the physical plan properties that determine how jobs scale to very large inputs."""

import re

import pytest

from runrate.catalog import all_queries
from runrate.sources.inputs import read_extracts
from runrate.star.tables import Star
from tests.support.plans import get_physical_plan


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("check_lifecycle_dates", 0),
        ("subscription_versions", 1),
        ("hash_diff_blind_spots", 1),
        ("normalized_arr", 2),
    ],
)
def test_job_has_single_scan_and_expected_shuffle_count(
    spark, small_data, name, shuffles
):
    plan = get_physical_plan(all_queries()[name](spark, small_data))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, shuffles)


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(
        all_queries()["cancellation_arrival_lag"](spark, small_data)
    )
    assert re.search(r"PushedFilters: .*EqualTo\(status,cancelled\)", plan)
    assert "mrr_amount" not in plan


def test_arr_mart_prunes_unused_columns(spark, small_data):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)",
            get_physical_plan(Star(*read_extracts(spark, small_data)).mart_arr),
        )
    )
    assert not re.search(
        "customer_name|industry|created_at|updated_at|status|plan_name", read_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "subscription_book",
        "fct_events_keep_blanks",
        "daily_mrr_balance",
        "events_state_as_of",
        "mrr_forecast",
    ],
)
def test_large_inputs_avoid_broadcasts_nested_loop_joins_and_python_udfs(
    strained, small_data, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python",
        get_physical_plan(all_queries()[name](strained, small_data)),
    )
