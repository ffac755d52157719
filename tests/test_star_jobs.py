"""Test the star schema jobs end to end: full refresh, gated publish and incremental refresh."""

import pytest

from runrate import model
from runrate.errors import RefusedError
from runrate.functions.periods import REPORT_DATE
from runrate.plans import (
    full_refresh,
    gated_publish,
    incremental_refresh,
    period_close,
    queries,
)
from runrate.sources.csv_files import InvalidExtractError, read_csv_extracts
from runrate.sources.exports import get_exports
from runrate.sources.warehouse import Warehouse
from runrate.star.book import subscription_book
from tests.support import example
from tests.support.compare import assert_same_rows, collect_lines
from tests.support.faults import failing_publish
from tests.support.records import (
    billing,
    customer,
    customers,
    plan,
    plans,
    subscription,
    write_inputs,
)

REVENUE_TABLES = (model.FCT_EVENTS, model.MART_ARR, model.MART_REVENUE)
EVENT_COLUMNS = (
    *(
        "event_id",
        "event_type",
        "event_date",
        "mrr_delta",
        "subscription_id",
        "customer_id",
        "plan_id",
    ),
    *(
        "billing_cycle",
        "mrr_amount",
        "arr_amount",
        "country_code",
        "customer_segment",
        "plan_tier",
        "plan_category",
    ),
)


def expected_events(keep_blanks: bool) -> list[str]:
    """Return the example's expected events. Keeping blanks gives each subscription a trial and an undated cancellation."""
    events = []
    for record, values in zip(example.BILLING, example.EVENT_VALUES, strict=True):
        mrr = values.split(" | ")[4]
        start_event_type = (
            "trial_conversion"
            if keep_blanks or record["trial_end_date"]
            else "new_subscription"
        )
        events += [
            f"{record['id']}_cancel | cancellation | null | -{mrr} | {values}"
        ] * keep_blanks
        events.append(
            f"{record['id']}_new | {start_event_type} | {record['start_date']} | {mrr} | {values}"
        )
    return events


@pytest.fixture(scope="module")
def masters(spark):
    return customers(spark, customer()), plans(spark, plan())


def test_full_refresh_matches_worked_example_with_and_without_keep_blanks(
    spark, warehouse, tmp_path
):
    paths = example.write_extracts(tmp_path).values()
    exports = get_exports(warehouse)
    event_counts_by_mode = {
        False: ["new_subscription | 8", "trial_conversion | 2"],
        True: ["cancellation | 10", "trial_conversion | 10"],
    }
    for keep_blanks, expected in event_counts_by_mode.items():
        extracts = read_csv_extracts(spark, *paths, keep_blanks=keep_blanks)
        result = full_refresh.refresh_star(
            warehouse, *extracts, keep_blanks=keep_blanks
        )
        assert (
            collect_lines(
                result.tables[model.FCT_EVENTS.name].groupBy("event_type").count()
            )
            == expected
        )
        assert collect_lines(
            result.tables[model.FCT_EVENTS.name], *EVENT_COLUMNS
        ) == expected_events(keep_blanks)
        assert (
            collect_lines(full_refresh.read_export(exports, model.MART_ARR))
            == example.MART_ARR
        )
        assert (
            collect_lines(full_refresh.read_export(exports, model.MART_REVENUE))
            == example.MART_REVENUE_SUMMARY
        )
    assert all(
        exports.header(table.name) == ",".join(table.columns)
        for table in model.STAR_TABLES
    )
    quality_results_df = warehouse.table("quality", "verdicts").read()
    assert (
        collect_lines(quality_results_df, "passed_checks", "failed_checks", "passed")
        == ["16 | 0 | True"] * 2
    )


def test_empty_extract_aborts_refresh_before_any_write(spark, warehouse, tmp_path):
    inputs_without_plans = write_inputs(
        tmp_path,
        {"raw_billing_subscriptions": [subscription()], "raw_customers": [customer()]},
    )
    with pytest.raises(InvalidExtractError):
        queries.star_full_refresh(spark, inputs_without_plans, warehouse.location)
    assert not any(warehouse.declared(table).exists() for table in model.STAR_TABLES)


def test_gated_publish_quarantines_invalid_rows_with_first_reject_reason(
    spark, warehouse, masters
):
    raw_df = billing(
        spark,
        subscription("", billing_cycle="weekly"),
        subscription("cycle", billing_cycle="weekly", plan_id="unknown"),
        subscription("owner", customer_id="unknown", plan_id="unknown"),
        subscription("plan", plan_id=""),
        subscription("price", billing_cycle="annual", monthly_price_usd=""),
        subscription("sound", billing_cycle=""),
        *[subscription("twice")] * 2,
    )
    gated_publish.publish_validated(warehouse, raw_df, *masters)
    assert collect_lines(
        warehouse.table("quarantine", "billing_rows").read(),
        "subscription_id",
        "reason",
    ) == [
        "null | missing_id",
        "cycle | bad_cycle",
        "owner | bad_customer",
        "plan | bad_plan",
        "price | missing_price",
        "twice | repeated_id",
        "twice | repeated_id",
    ]
    assert collect_lines(warehouse.declared(model.FCT_EVENTS).read(), "event_id") == [
        "sound_new"
    ]


def test_late_failure_in_gated_publish_preserves_published_tables(
    spark, warehouse, masters, monkeypatch
):
    def fail(_):
        raise OSError("made-up failure")

    gated_publish.publish_validated(
        warehouse, billing(spark, subscription("old")), *masters
    )
    monkeypatch.setattr(gated_publish.marts, "revenue_summary", fail)
    with pytest.raises(OSError, match="made-up"):
        gated_publish.publish_validated(
            warehouse, billing(spark, subscription("new")), *masters
        )
    assert collect_lines(warehouse.declared(model.FCT_EVENTS).read(), "event_id") == [
        "old_new"
    ]


def test_period_close_publish_failure_preserves_all_previous_amounts(
    spark, warehouse, masters
):
    def run_period_close(price):
        book_df = subscription_book(
            billing(spark, subscription(monthly_price_usd=price)), *masters
        )
        period_close.close_period(warehouse, book_df, REPORT_DATE)

    def read_amounts():
        amount_columns = {
            period_close.BOOK: "mrr_amount",
            "normalized_arr": "normalized_arr_usd",
        }
        return [
            collect_lines(warehouse.table(period_close.LAYER, name).read(), column)
            for name, column in amount_columns.items()
        ]

    run_period_close("10")
    with failing_publish("normalized_arr"), pytest.raises(OSError, match="made-up"):
        run_period_close("20")
    assert read_amounts() == [["10.00"], ["120.00"]]
    run_period_close("30")
    assert read_amounts() == [["30.00"], ["360.00"]]


class TestIncrementalRefresh:
    UNTOUCHED = subscription(
        "untouched", billing_cycle="annual", start_date="2024-05-01"
    )
    FIRST = (
        UNTOUCHED,
        subscription("moved", billing_cycle="annual", start_date="2023-02-01"),
    )
    UPDATES = (
        subscription("moved", billing_cycle="annual", cancelled_date="2024-09-09"),
        subscription("new"),
    )

    @pytest.fixture(scope="class")
    @classmethod
    def rebuilt(cls, spark, masters):
        warehouse = Warehouse(spark)
        incremental_refresh.build_star(
            warehouse, billing(spark, cls.UNTOUCHED, *cls.UPDATES), *masters
        )
        return warehouse

    @pytest.fixture
    def update(self, spark, warehouse, masters):
        incremental_refresh.build_star(warehouse, billing(spark, *self.FIRST), *masters)
        return lambda: incremental_refresh.apply_billing(
            warehouse, billing(spark, *self.UPDATES)
        )

    def test_matches_full_rebuild_and_rewrites_only_changed_partitions(
        self, warehouse, update, rebuilt
    ):
        fact_table = warehouse.declared(model.FCT_EVENTS)
        unchanged_paths = fact_table.current().paths({"2024-05"})
        assert collect_lines(update(), "month_key", "change_type") == [
            "2023-02 | removed",
            "2024-01 | added",
        ]
        assert fact_table.current().partitions() == {"2024-01", "2024-05", "2024-09"}
        assert fact_table.current().paths({"2024-05"}) == unchanged_paths
        for table in REVENUE_TABLES:
            assert_same_rows(
                warehouse.declared(table).read(), rebuilt.declared(table).read()
            )

        version = fact_table.current().version
        assert update().isEmpty()
        assert fact_table.current().version == version

    def test_rerun_recovers_from_failure_between_table_writes(
        self, warehouse, update, rebuilt
    ):
        with failing_publish(model.MART_ARR.name), pytest.raises(
            OSError, match="made-up"
        ):
            update()
        update()
        for table in REVENUE_TABLES:
            assert_same_rows(
                warehouse.declared(table).read(), rebuilt.declared(table).read()
            )

    def test_rejects_fact_table_rebuilt_by_another_job(self, warehouse, update):
        fact_table = warehouse.declared(model.FCT_EVENTS)
        fact_table.replace(fact_table.read())
        with pytest.raises(RefusedError, match="another job"):
            update()
