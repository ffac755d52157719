"""Test revenue and history reports against small hand-calculated scenarios with their own report dates."""

from datetime import date

import pytest

from runrate.estimates import projections
from runrate.history import accounts, changes, snapshots, versions
from runrate.revenue import recognition, retention, standing
from runrate.revenue import customers as customer_reports
from runrate.star.book import subscription_book
from tests.support.compare import collect_lines
from tests.support.records import (
    billing,
    customer,
    customers,
    feed,
    plan,
    plans,
    state,
    subscription,
)


@pytest.fixture
def book_of(spark):
    return lambda *rows: subscription_book(
        billing(spark, *rows), customers(spark, customer()), plans(spark, plan())
    )


def monthly(subscription_id, price, start_date, cancelled_date="", **overrides):
    return subscription(
        subscription_id,
        monthly_price_usd=price,
        start_date=start_date,
        cancelled_date=cancelled_date,
        **overrides,
    )


def annual(subscription_id, price, start_date, cancelled_date=""):
    return subscription(
        subscription_id,
        billing_cycle="annual",
        annual_price_usd=price,
        start_date=start_date,
        cancelled_date=cancelled_date,
    )


# One customer who signs up, expands, contracts, churns and reactivates.
CHURN_SUBSCRIPTIONS = (
    monthly("a", "10", "2021-01-10", "2021-04-01"),
    monthly("b", "5", "2021-02-28", "2021-03-31"),
    monthly("c", "7", "2021-06-01"),
)


def test_mrr_bridge_classifies_each_movement_type(book_of):
    assert collect_lines(
        retention.movements(book_of(*CHURN_SUBSCRIPTIONS), date(2021, 7, 30))
    ) == [
        "2021-01 | 0.00 | 10.00 | 0.00 | 0.00 | 0.00 | 0.00 | 10.00",
        "2021-02 | 10.00 | 0.00 | 0.00 | 5.00 | 0.00 | 0.00 | 15.00",
        "2021-03 | 15.00 | 0.00 | 0.00 | 0.00 | 5.00 | 0.00 | 10.00",
        "2021-04 | 10.00 | 0.00 | 0.00 | 0.00 | 0.00 | 10.00 | 0.00",
        "2021-05 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00 | 0.00",
        "2021-06 | 0.00 | 0.00 | 7.00 | 0.00 | 0.00 | 0.00 | 7.00",
    ]


def test_adjacent_subscriptions_merge_into_one_active_period(book_of):
    book_df = book_of(
        *CHURN_SUBSCRIPTIONS, monthly("d", "1", "2021-04-01", "2021-05-01")
    )
    assert collect_lines(customer_reports.compute_active_periods(book_df)) == [
        "c1 | 1 | 2021-01-10 | 2021-05-01 | 3 | null",
        "c1 | 2 | 2021-06-01 | null | 1 | 31",
    ]


def test_daily_balance_counts_distinct_customers(book_of):
    book_df = book_of(
        monthly("a", "10", "2021-01-01", "2021-01-03"),
        annual("b", "120", "2021-01-02", "2021-01-03"),
    )
    assert collect_lines(standing.compute_daily_balance(book_df, date(2021, 1, 3))) == [
        "2021-01-01 | 1 | 1 | 10.00 | 0.00",
        "2021-01-02 | 2 | 1 | 20.00 | 120.00",
        "2021-01-03 | 0 | 0 | 0.00 | 0.00",
    ]


def test_expansion_increases_net_but_not_gross_retention(book_of):
    book_df = book_of(monthly("a", "10", "2021-01-01"), monthly("b", "5", "2021-08-01"))
    result_df = retention.revenue_retention(book_df, date(2022, 1, 31))
    assert collect_lines(
        result_df, "month_key", "net_retention", "gross_retention"
    ) == ["2022-01 | 1.5 | 1.0"]


def test_leap_day_contract_renews_on_february_28(book_of):
    result_df = standing.renewals(
        book_of(annual("a", "365", "2020-02-29")), date(2022, 2, 17)
    )
    assert collect_lines(result_df, "renewal_month", "unearned_usd") == [
        "2022-02 | 10.00"
    ]


def test_prepaid_term_is_fully_recognized_and_renews_only_while_active(book_of):
    book_df = book_of(
        annual("ends", "100", "2021-01-15", "2022-01-15"),
        annual("renews", "0", "2021-01-15", "2022-01-16"),
    )
    schedule = collect_lines(recognition.deferred_revenue(book_df, date(2022, 2, 10)))
    assert schedule[0] == "2021-01 | 2 | 100.00 | 8.33 | 91.67"
    assert schedule[11:] == [
        "2021-12 | 0 | 0.00 | 8.37 | 0.00",
        "2022-01 | 1 | 0.00 | 0.00 | 0.00",
    ]


def test_concentration_band_ends_when_cumulative_share_reaches_threshold(book_of):
    prices = {"a": "80", "b": "15", "c": "5"}
    book_df = book_of(
        *(
            monthly(key, price, "2021-01-01", customer_id=key)
            for key, price in prices.items()
        )
    )
    result_df = customer_reports.compute_mrr_concentration(book_df, date(2021, 1, 1))
    assert collect_lines(result_df, "place", "cumulative_share", "band") == [
        "1 | 0.8 | A",
        "2 | 0.95 | B",
        "3 | 1.0 | C",
    ]


def test_survival_censors_active_subscriptions_at_current_tenure(book_of):
    book_df = book_of(
        monthly("a", "1", "2021-01-01", "2021-01-03"),
        monthly("b", "1", "2021-01-01", "2021-01-09"),
        monthly("c", "1", "2021-01-01", "2021-02-01"),
        monthly("d", "1", "2021-01-06"),
    )
    curve_df = projections.survival(book_df, date(2021, 1, 10))
    assert collect_lines(curve_df, "tenure_days", "at_risk", "survival") == [
        "2 | 4 | 0.75",
        "8 | 2 | 0.375",
    ]


def test_declining_forecast_is_floored_at_zero(book_of):
    book_df = book_of(
        monthly("a", "10", "2020-01-01", "2021-02-01"), monthly("b", "15", "2020-01-01")
    )
    forecast_df = projections.linear_forecast(
        book_df, date(2021, 2, 28), fitted_months=2, horizon=2
    )
    actual = collect_lines(
        forecast_df, "month_key", "monthly_trend_usd", "forecast_mrr_usd"
    )
    assert actual == ["2021-03 | -10.0 | 5.0", "2021-04 | -10.0 | 0.0"]


def test_state_is_forward_filled_across_months_without_rows(spark):
    feed_df = feed(
        spark,
        state(at="2021-01-31 23:59:59.999999"),
        state(at="2021-03-01", status="paused"),
    )
    actual = collect_lines(
        snapshots.compute_month_end_totals(feed_df, date(2021, 3, 31)),
        "snapshot_date",
        "status",
    )
    assert actual == [
        "2021-01-31 | active",
        "2021-02-28 | active",
        "2021-03-31 | paused",
    ]


def test_plan_changes_skip_versions_with_null_plan(spark):
    plan_codes = ("basic", None, "pro", "unlisted", "pro", "basic")
    feed_df = feed(
        spark,
        *(
            state(at=f"2021-01-0{day}", plan_code=code)
            for day, code in enumerate(plan_codes, start=1)
        ),
    )
    result_df = changes.classify_plan_changes(
        versions.build_timeline(feed_df),
        plans(spark, plan(), plan("basic", plan_tier="Starter")),
    )
    event_types = [row.event_type for row in result_df.orderBy("changed_at").collect()]
    assert event_types == [
        "plan_upgrade",
        "plan_switch",
        "plan_switch",
        "plan_downgrade",
    ]


def test_accounts_are_grouped_transitively_by_transfers(spark):
    owners = [
        ("s1", "c"),
        ("s1", "b"),
        ("s2", "c"),
        ("s2", "a"),
        ("s3", "d"),
        ("", "d"),
        ("", "a"),
    ]
    result_df = accounts.group_related_accounts(
        feed(spark, *(state(key, user_id=owner) for key, owner in owners))
    )
    assert collect_lines(result_df) == [
        "a | a | 3 | 2",
        "b | a | 3 | 2",
        "c | a | 3 | 2",
        "d | d | 1 | 1",
    ]
