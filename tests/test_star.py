"""Test the business rules of the star schema tables on minimal inputs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from runrate import model
from runrate.operators.counted import COPIES, expand_copies
from runrate.star import book, dimensions, fact, maintenance, marts, staging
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


def make_star(spark, *subscriptions, accounts=None):
    return Star(
        billing(spark, *subscriptions),
        customers(spark, *accounts or [customer()]),
        plans(spark, plan()),
    )


def test_missing_annual_price_defaults_to_twelve_times_rounded_monthly_price(spark):
    raw_df = billing(
        spark,
        subscription("blank", monthly_price_usd="1.005", annual_price_usd="  "),
        subscription("neither", monthly_price_usd=None),
        subscription("stated", annual_price_usd="0"),
        subscription("unreadable", annual_price_usd="TBD"),
    )
    prices = collect_lines(
        staging.stage_billing(raw_df), "subscription_id", "annual_price_usd"
    )
    assert prices == [
        "blank | 12.12",
        "neither | null",
        "stated | 0.00",
        "unreadable | 120.00",
    ]


def test_load_timestamp_is_independent_of_session_time_zone(strained):
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30)
    assert collect_rows(
        staging.with_loaded_at(strained.range(1), dst_gap_timestamp)
    ) == [(0, dst_gap_timestamp)]


def test_cancellation_date_produces_second_event_regardless_of_status(spark):
    star = make_star(
        spark,
        subscription(
            "a",
            billing_cycle="annual",
            annual_price_usd="100",
            cancelled_date="2024-06-01",
        ),
        subscription(
            "b", status="cancelled", trial_end_date="2024-01-14", customer_id="unknown"
        ),
        subscription(None, start_date=""),
    )
    columns = (
        "event_id",
        "event_date",
        "event_type",
        "arr_amount",
        "mrr_delta",
        "country_code",
    )
    assert collect_lines(expand_copies(star.fct_subscription_events), *columns) == [
        "null | null | new_subscription | null | 10.00 | US",
        "a_cancel | 2024-06-01 | cancellation | 100.00 | -8.33 | US",
        "a_new | 2024-01-15 | new_subscription | 100.00 | 8.33 | US",
        "b_new | 2024-01-15 | trial_conversion | null | 10.00 | null",
    ]


def test_duplicate_keys_multiply_totals_without_materializing_join_fan_out(spark):
    star = make_star(spark, *[subscription()] * 3000, accounts=[customer()] * 1000)
    assert collect_rows(
        star.fct_subscription_events.agg(count("*"), F.sum(COPIES))
    ) == [(3000, 9_000_000_000)]
    assert collect_lines(
        star.mart_revenue_summary, "active_subscriptions", "total_mrr_usd"
    ) == ["1 | 90000000000.00"]


def test_missing_customer_country_falls_back_to_subscription_country(spark):
    star = make_star(
        spark, subscription("known"), subscription("orphan", customer_id="unknown")
    )
    subscriptions_df = star.dim_subscriptions.withColumn("country_code", lit("JP"))
    events_df = fact.build_event_fact(
        star.stg_billing_subscriptions,
        subscriptions_df,
        star.dim_customers,
        star.dim_plans,
    )
    assert collect_lines(events_df, "subscription_id", "country_code") == [
        "known | US",
        "orphan | JP",
    ]


def test_closing_balance_excludes_undated_events(spark):
    star = make_star(
        spark,
        subscription("a", cancelled_date="2024-03-01"),
        subscription("b", start_date=""),
    )
    mart_df = marts.build_mrr_mart(star.fct_subscription_events)
    balances = collect_lines(mart_df, "month_key", "net_mrr_usd", "closing_mrr_usd")
    assert balances == [
        "null | 10.00 | null",
        "2024-01 | 10.00 | 10.00",
        "2024-03 | -10.00 | 0.00",
    ]


def test_roll_up_rejects_non_additive_measures(spark):
    mart_df = make_star(spark, subscription(billing_cycle="annual")).mart_arr
    assert collect_lines(
        marts.roll_up(mart_df, model.MART_ARR, ["year_key"], ["total_arr_usd"])
    ) == ["2024 | 120.00"]
    with pytest.raises(marts.NonAdditiveMeasureError):
        marts.roll_up(
            mart_df, model.MART_ARR, ["year_key"], ["avg_arr_per_subscription_usd"]
        )


def test_subscription_book_keeps_latest_record_and_breaks_ties_by_raw_text(spark):
    raw_df = billing(
        spark,
        subscription("a", monthly_price_usd="9.00"),
        subscription("a", monthly_price_usd="10.00"),
        subscription("a", monthly_price_usd="99.00", updated_at="yesterday"),
        subscription(" "),
    )
    customers_df = customers(
        spark, customer(country_code="DE"), customer(country_code="FR")
    )
    assert collect_lines(
        book.subscription_book(raw_df, customers_df), "mrr_amount", "country_code"
    ) == ["9.00 | FR"]


def test_merge_subscriptions_ignores_stale_updates(spark, warehouse):
    maintenance.merge_subscriptions(
        warehouse, billing(spark, subscription("stale"), subscription("tied"))
    )
    updates_df = billing(
        spark,
        subscription("new"),
        subscription("stale", status="cancelled", updated_at="2020-01-01 00:00:00"),
        subscription("tied", status=""),
    )
    merged_df = maintenance.merge_subscriptions(warehouse, updates_df)
    assert collect_lines(merged_df, "subscription_id", "change_type") == [
        "new | inserted",
        "stale | kept",
        "tied | updated",
    ]
    maintenance.merge_subscriptions(warehouse, updates_df)
    stored = collect_lines(
        maintenance.get_current_subscriptions_table(warehouse).read(),
        "subscription_id",
        "status",
    )
    assert stored == ["new | active", "stale | active", "tied | null"]


def test_customer_updates_with_duplicate_or_missing_id_are_quarantined(
    spark, warehouse
):
    table = warehouse.declared(model.DIM_CUSTOMERS)
    existing_df = customers(spark, customer("a"), customer("a"), customer("b"))
    table.replace(
        dimensions.build_customer_dimension(staging.stage_customers(existing_df))
    )
    updates_df = customers(
        spark, *(customer(key, country_code="JP") for key in ("a", "b", "b", "c", ""))
    )
    for _ in range(2):
        maintenance.merge_customers(warehouse, updates_df)
        assert collect_lines(table.read(), "customer_id", "country_code") == [
            "a | JP",
            "a | JP",
            "b | US",
            "c | JP",
        ]
    quarantined = collect_lines(
        warehouse.table("quarantine", "customer_updates").read(),
        "customer_id",
        "reason",
    )
    assert quarantined == ["null | missing_id", "b | repeated_id", "b | repeated_id"]


def test_backfill_rewrites_only_partitions_with_resolved_rows(spark, warehouse):
    star = make_star(
        spark,
        subscription("has"),
        subscription("late", customer_id="late", start_date="2024-02-01"),
        subscription("lost", customer_id="lost", start_date="2024-03-01"),
    )
    table = warehouse.declared(model.FCT_EVENTS)
    before = table.replace(expand_copies(star.fct_subscription_events))
    updates_df = customers(
        spark, customer("c1", country_code="JP"), customer("late", country_code="DE")
    )

    report_df = maintenance.backfill_countries(warehouse, updates_df)
    after = table.current()
    assert collect_lines(report_df, "event_id", "resolved") == [
        "late_new | True",
        "lost_new | False",
    ]
    assert collect_lines(after.read(), "subscription_id", "country_code") == [
        "has | US",
        "late | DE",
        "lost | null",
    ]
    assert set(before.paths()) - set(after.paths()) == set(before.paths({"2024-02"}))

    maintenance.backfill_countries(warehouse, updates_df)
    assert table.current().version == after.version
