"""Test jobs on small synthetic inputs against expected values calculated by hand, independently of any code."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from runrate.catalog import all_queries
from tests.support.compare import collect_lines
from tests.support.records import (
    customer,
    file_records,
    invoice,
    plan,
    state,
    subscription,
    write_inputs,
)

BILLING = "raw_billing_subscriptions"
CUSTOMERS = "raw_customers"
PLANS = "raw_plans"
FEED = "billing_feed"


class Case(NamedTuple):
    tables: dict
    expected: list[str]
    where: str = "true"
    columns: str = "*"


def annual_subscription(key, price, start_date, **values):
    return subscription(
        key,
        billing_cycle="annual",
        annual_price_usd=price,
        start_date=start_date,
        **values
    )


def annual_state(key="s1", at="2024-01-15", price=96.0, **values):
    return state(
        key,
        at,
        billing_cycle="annual",
        annual_price_usd=price,
        mrr_amount=price / 12,
        **values
    )


def cancellation(key, day, loaded_at):
    return state(key, loaded_at, status="cancelled", cancelled_date=date(2024, 1, day))


MASTERS = {CUSTOMERS: [customer(), customer("c2")], PLANS: [plan()]}
BOOK = MASTERS | {
    BILLING: [
        annual_subscription("a", "100", "2023-11-05"),
        annual_subscription("b", "300", "2024-11-10", customer_id="c2"),
        annual_subscription(
            "gone", "60", "2024-11-20", cancelled_date="2024-12-31", status="cancelled"
        ),
        subscription("m", monthly_price_usd="8", start_date="2024-11-30"),
    ]
}
HISTORY = {
    FEED: [
        state(at="2024-01-01", status="trialing", mrr_amount=0.0),
        state(at="2024-01-15"),
        state(at="2024-02-01", plan_code="team"),
        annual_state(at="2024-03-01", plan_code="team"),
        state("s2", "2024-01-02", status="trialing"),
        state("s2", "2024-01-03 12:00:00", status="cancelled"),
        state("s3", "2024-01-04", status="trialing"),
        state("s4", "2024-01-31", status="trialing"),
    ]
}
# Join fan-out: the plan has two categories and ID "twice" has two rows, so it gets 2 * 2 * 2 events; other IDs get 2.
FAULTY = {
    BILLING: [
        *[annual_subscription("twice", "120", "2024-01-15")] * 2,
        subscription("orphan", customer_id="nobody", status="Active"),
    ],
    CUSTOMERS: [customer(), customer("c2", country_code=" ")],
    PLANS: [plan(), plan(plan_category="Self-Service")],
}
DELIVERIES = {
    FEED: [annual_state(), annual_state("s2", "2024-02-01", country_code="DE")],
    "billing_feed_delta": [
        annual_state(at="2025-01-01", price=120.0),
        annual_state(at="2025-01-02", price=240.0),
        *[state("s3", None)] * 2,
    ],
}
HEADER = ",".join(subscription())

CASES = {
    "arr_at_year_end": Case(
        BOOK,
        [
            "2023-12-31 | pro | US | 1 | 100.00 | 100.00",
            "2024-12-31 | pro | US | 2 | 400.00 | 200.00",
        ],
    ),
    "normalized_arr": Case(BOOK, ["pro | 3 | 2 | 495.96 | 400.00 | -0.04"]),
    "arr_trend": Case(
        BOOK,
        [
            "2023-11 | Pro | 8.33 | 100.00 | 100.00 | 0.00 | null",
            "2024-11 | Pro | 38.00 | 360.00 | 360.00 | 100.00 | 2.6",
        ],
    ),
    "revenue_cube": Case(
        BOOK,
        [
            "15 | 2023 | 1 | 8.33 | 100.00",
            "15 | 2024 | 3 | 38.00 | 180.00",
            "31 | null | 4 | 46.33 | 153.33",
        ],
        "total_mask IN (15, 31)",
        "total_mask year_key subscriptions total_mrr_usd avg_arr_usd",
    ),
    "monthly_churn_rate": Case(
        BOOK,
        ["annual | 3 | 1 | 38.33 | 5.00", "monthly | 1 | 0 | 8.00 | 0.00"],
        "month_key = '2024-12'",
        "billing_cycle opening_subscriptions churned_subscriptions opening_mrr_usd churned_mrr_usd",
    ),
    "cohort_retention": Case(
        BOOK,
        [
            "2024-11 | True | 0 | 2 | 2 | 30.00 | 1.0",
            "2024-11 | True | 1 | 2 | 1 | 25.00 | 0.5",
        ],
        "cohort_month = '2024-11' AND is_annual",
    ),
    "top_customers_by_arr": Case(
        BOOK,
        [
            "US | SMB | 1 | c2 | 1 | 300.00 | 0.75",
            "US | SMB | 2 | c1 | 1 | 100.00 | 0.25",
        ],
    ),
    "discount_against_list": Case(
        BOOK,
        [
            "pro | annual | 100.00 | 3 | 1 | 1 | -160.00 | 100.00",
            "pro | monthly | 10.00 | 1 | 1 | 0 | 2.00 | 8.00",
        ],
    ),
    "billing_gaps_and_overlaps": Case(
        {
            BILLING: [
                annual_subscription("s1", "365", "2023-01-01"),
                annual_subscription("never", "730", "2024-12-22"),
            ],
            "billing_invoices": [
                invoice(1, "2024-01-01", "2024-07-01"),
                invoice(2, "2024-06-21", "2025-06-21"),
                invoice(3, "2024-06-25", "2024-07-03"),
                invoice(4, "2023-05-01", "2023-05-01"),
            ],
            "billing_refunds": [
                {"refund_id": 1, "invoice_id": 2, "unused_from": date(2024, 12, 1)}
            ],
        },
        [
            "never | 2024-12-22 | 2024-12-31 | unbilled | 10 | 20.00",
            "s1 | 2024-06-21 | 2024-07-02 | overbilled | 12 | 12.00",
            "s1 | 2024-12-01 | 2024-12-31 | unbilled | 31 | 31.00",
        ],
    ),
    "billing_cycle_switches": Case(
        HISTORY, ["2024-03 | annual | 1 | 1 | -2.00 | 96.00"]
    ),
    "status_transitions": Case(
        HISTORY,
        [
            "trialing | active | 1 | 1 | 0.5 | 14.0 | 14.0",
            "trialing | cancelled | 1 | 1 | 0.5 | 1.5 | 1.5",
        ],
    ),
    "trial_conversion_rate": Case(
        HISTORY, ["2024-01 | pro | 4 | 1 | 1 | 2 | 0.25 | 10.00"]
    ),
    "events_state_as_of": Case(
        HISTORY
        | {
            BILLING: [subscription(monthly_price_usd="99", cancelled_date="2024-03-01")]
        },
        [
            "s1 | cancellation | 2024-03-01 | 99.00 | 2024-02-01 00:00:00 | active | team | 10.00",
            "s1 | start | 2024-01-15 | 99.00 | 2024-01-15 00:00:00 | active | pro | 10.00",
        ],
    ),
    "hash_diff_blind_spots": Case(
        HISTORY, ["2024-02-01 00:00:00 | plan_code"], columns="load_dts changed_columns"
    ),
    "cancellation_arrival_lag": Case(
        {
            FEED: [
                cancellation("a", 10, "2024-01-11"),
                cancellation("a", 10, "2024-05-01"),
                cancellation("b", 30, "2024-02-02"),
                cancellation("c", 1, "2024-01-21"),
            ]
        },
        ["2024-01 | webhook | 3 | 1 | 3 | 20 | 20"],
    ),
    "merge_source_conflicts": Case(
        DELIVERIES,
        [
            "s1 | 2024-01-15 | activated | 2 | 2 | 2025-01-02 00:00:00 | True",
            "s3 | 2024-01-15 | activated | 2 | 1 | null | False",
        ],
    ),
    "reconcile_arr": Case(
        FAULTY, ["2024 | pro | 960.00 | 240.00 | 0.00 | 720.00 | False"]
    ),
    "reconcile_event_prices": Case(
        BOOK
        | {
            "raw_billing_updates": [
                annual_subscription("a", "130", "2023-11-05"),
                subscription("b"),
            ]
        },
        [
            "a_new | a | 100.00 | annual | 130.00 | 30.00",
            "b_new | b | 300.00 | monthly | null | -300.00",
        ],
    ),
    "reconcile_extract_with_feed": Case(
        {
            BILLING: [subscription(key) for key in ("same", "lost", "owner", "price")],
            FEED: [
                state("same"),
                state("extra"),
                state("owner", user_id="c2"),
                state("price", mrr_amount=9.99),
            ],
        },
        [
            "extra | feed_only",
            "lost | extract_only",
            "owner | customer_differs",
            "price | mrr_differs",
        ],
        columns="subscription_id finding",
    ),
    "reconcile_star_with_vault": Case(
        {
            BILLING: [annual_subscription("s1", "100", "2024-01-15")],
            CUSTOMERS: [customer(), customer(country_code="DE")],
            FEED: [annual_state(), annual_state(status="paused", country_code="DE")],
        },
        ["2024 | pro | 1 | 1 | 200.00 | 192.00 | -8.00"],
    ),
    "check_unique_keys": Case(
        FAULTY,
        [
            "dim_plans | pro | 2 | 2",
            "dim_subscriptions | twice | 2 | 1",
            "fct_subscription_events | orphan_new | 2 | 2",
            "fct_subscription_events | twice_new | 8 | 2",
        ],
    ),
    "check_required_values": Case(FAULTY, ["10 | c2 | 1", "15 | orphan_new | 2"]),
    "check_accepted_values": Case(
        FAULTY, ["stg_billing_subscriptions | status | Active | 1"]
    ),
    "check_orphan_events": Case(
        FAULTY, ["dim_customers | nobody | 2 | 20.00 | 2024-01-15 | 2024-01-15"]
    ),
    "check_mart_grain": Case(
        FAULTY,
        [
            "2024 | 2024-01 | Pro | null | null | 2 | 20.00",
            "2024 | 2024-01 | Pro | US | SMB | 2 | 80.00",
        ],
    ),
    "check_primary_keys": Case(
        FAULTY,
        [
            "fct_subscription_events | 10 | 0 | 2 | 8 | False",
            "mart_arr | 1 | 0 | 0 | 0 | True",
            "mart_revenue_summary | 4 | 2 | 1 | 1 | False",
        ],
        "table_name RLIKE '^(fct|mart)'",
    ),
    "check_additivity": Case(
        FAULTY,
        [
            "mart_revenue_summary | active_subscriptions | 2024 | 4.00 | 2.00 | 2.00 | False"
        ],
        "NOT passed",
    ),
    "check_unreadable_cells": Case(
        {
            BILLING: [
                subscription(monthly_price_usd=price)
                for price in ("TBD", "TBD", "1,250.00", " ", " 7 ")
            ]
        },
        ["raw_billing_subscriptions | monthly_price_usd | 1 | 1 | 3 | TBD"],
        "unreadable_cells > 0",
    ),
    "check_lifecycle_dates": Case(
        {
            BILLING: [
                subscription(),
                subscription("a", cancelled_date="2024-01-14"),
                subscription("b", status="cancelled"),
            ]
        },
        [
            "active_with_cancel_date | a",
            "cancelled_before_start | a",
            "cancelled_without_date | b",
        ],
        columns="problem subscription_id",
    ),
    "check_export_files": Case(
        {
            "billing_export_files": file_records(
                [HEADER + rest for rest in ("\na\nb", '\na\n"b', ",memo\na", "", "")]
            )
        },
        [
            "1 | ok | 2 | 0 |  |  | null",
            "2 | bad_lines | 1 | 1 |  |  | null",
            "3 | schema_drift | 1 | 0 |  | memo | null",
            "4 | empty | 0 | 0 |  |  | null",
            "5 | empty | 0 | 0 |  |  | 4",
        ],
    ),
    "raw_feed_reload": Case(
        DELIVERIES,
        [
            "1 | 2024-01 | 1 | 1",
            "1 | 2024-02 | 1 | 1",
            "2 | null | 2 | 1",
            "2 | 2025-01 | 2 | 1",
        ],
        columns="load_no load_month row_count subscriptions",
    ),
    "vault_incremental_load": Case(
        DELIVERIES,
        [
            "2024 | pro | DE | 96.00 | 96.00 | 0.00 | 1 | 1",
            "2024 | pro | US | 96.00 | 240.00 | 144.00 | 1 | 1",
        ],
    ),
    "dim_subscriptions_country": Case(
        FAULTY | {CUSTOMERS: [customer(country_code="DE"), customer()]},
        ["orphan | null", "twice | US", "twice | US"],
        columns="subscription_id country_code",
    ),
    "star_plan_restatement": Case(
        MASTERS
        | {
            BILLING: [subscription(), subscription("s2", plan_id="unsure")],
            "raw_plan_updates": [
                plan(plan_tier="Enterprise"),
                plan("unsure"),
                plan("unsure"),
            ],
        },
        ["Enterprise | added | null | 10.00", "Pro | removed | 10.00 | null"],
        columns="plan_tier change_type mrr_before mrr_after",
    ),
    "stream_csv_to_dimension": Case(
        {
            "billing_export_files": file_records(
                [
                    "id,monthly_price_usd,updated_at\na,5,2024-02-01 00:00:00\nb,1\nb,2",
                    "id,monthly_price_usd\na,9",
                ]
            )
        },
        ["a | 5.00 | 1 | 2", "b | 2.00 | 1 | 4"],
        columns="subscription_id mrr_amount file_id line_no",
    ),
    "stream_revenue_summary": Case(
        BOOK,
        [
            "2023-11 | Pro | US | SMB | 1 | 0 | 8.33 | 100.00",
            "2024-11 | Pro | US | SMB | 3 | 0 | 38.00 | 360.00",
            "2024-12 | Pro | US | SMB | 0 | 1 | -5.00 | -60.00",
        ],
    ),
    "stream_feed_quality": Case(
        {
            FEED: [
                state(),
                state(None, billing_cycle="weekly"),
                state(billing_cycle="annual"),
                state(at=None, start_date=None),
            ]
        },
        [
            "null | webhook | 1 | 0 | 1 | 0 | 0 | 1",
            "2024-01-15 | webhook | 3 | 1 | 0 | 1 | 1 | 2",
        ],
    ),
}


@pytest.fixture(scope="module")
def found_lines(request, spark, tmp_path_factory):
    """Start the selected tests' jobs concurrently and yield their futures, keyed by job name."""

    def run_job(name: str, data_dir: str) -> list[str]:
        return collect_lines(
            all_queries()[name](spark, data_dir).where(CASES[name].where),
            *CASES[name].columns.split()
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    data_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), CASES[name].tables)
        for name in job_names
    }
    yield {
        name: pool.submit(run_job, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_results(found_lines, name):
    assert found_lines[name].result() == CASES[name].expected
