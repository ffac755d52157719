"""Tests for the Data Vault tables, load idempotency and recovery from interrupted loads."""

from datetime import date
from hashlib import sha256

import pytest

from runrate.operators.merge import DuplicateKeyError
from runrate.plans import vault_load
from runrate.quality.vault_checks import build_integrity_report
from runrate.sources.warehouse import Warehouse
from runrate.vault.records import stage_feed
from runrate.vault.store import FACT, HUB, SATELLITE, Vault
from tests.support.compare import collect_lines
from tests.support.faults import failing_publish
from tests.support.records import feed, state


@pytest.fixture
def vault(warehouse):
    return Vault(warehouse)


def make_staged_feed(spark, *rows):
    return stage_feed(feed(spark, *rows))


def annual(subscription_id, at="2024-01-15", **overrides):
    return (
        state(
            subscription_id,
            at,
            billing_cycle="annual",
            annual_price_usd=1188.0,
            mrr_amount=99.0,
        )
        | overrides
    )


def test_hub_keeps_existing_row_when_earlier_timestamp_arrives(spark, vault):
    vault.load_hub(
        make_staged_feed(spark, state("a", None), state("a", "2024-02-01"), state(None))
    )
    vault.load_hub(make_staged_feed(spark, state("a", "2020-01-01"), state("", None)))
    assert collect_lines(
        vault.hub.read(), "subscription_bk", "subscription_hk", "load_dts"
    ) == [
        f" | {sha256(b'').hexdigest()} | null",
        f"a | {sha256(b'a').hexdigest()} | 2024-02-01 00:00:00",
    ]


def test_link_inserts_one_row_per_new_user_or_plan(spark, vault):
    staged_df = make_staged_feed(
        spark,
        state(),
        state(plan_code="team"),
        state(user_id="c2"),
        state(user_id=None),
    )
    for _ in range(2):
        vault.load_link(staged_df)
        assert vault.link.read().count() == 3


def test_satellite_skips_existing_load_timestamps_regardless_of_payload(spark, vault):
    vault.load_satellite(
        make_staged_feed(spark, state(at="2024-01-01"), state(at=None))
    )
    vault.load_satellite(
        make_staged_feed(
            spark,
            state(at="2024-01-01", status="paused"),
            state(at=None),
            state(at="2024-01-02"),
        )
    )
    assert collect_lines(vault.satellite.read(), "load_dts", "status") == [
        "null | active",
        "null | active",
        "2024-01-01 00:00:00 | active",
        "2024-01-02 00:00:00 | active",
    ]
    assert vault.satellite.current().partitions() == {"2024-01", "undated"}


def test_satellite_schema_evolves_without_rewriting_existing_data(spark, vault):
    vault.load_satellite(
        make_staged_feed(spark, annual("a")).drop("billing_cycle", "annual_price_usd")
    )
    old_folders = set(vault.satellite.current().folders)
    vault.load_satellite(make_staged_feed(spark, annual("a", "2024-01-16")))
    assert collect_lines(vault.satellite.read(), "billing_cycle", "hash_diff") == [
        f"null | {sha256(b'active|99.00').hexdigest()}",
        f"annual | {sha256(b'active|99.00|annual|1188.00').hexdigest()}",
    ]
    assert old_folders < set(vault.satellite.current().folders)


def test_late_rows_remove_redundant_changes_and_restore_skipped_changes(spark, vault):
    deliveries = ({"02": "active", "04": "active"}, {"01": "active", "03": "paused"})
    for statuses in deliveries:
        staged_df = make_staged_feed(
            spark,
            *(
                state(at=f"2024-{month}-01", status=status)
                for month, status in statuses.items()
            ),
        )
        vault.load_satellite(staged_df)
        vault.load_changes(staged_df)
    changes_df = vault.changes.read().selectExpr("month(load_dts)", "status")
    assert collect_lines(changes_df) == ["1 | active", "3 | paused", "4 | active"]


def test_fact_upsert_prefers_latest_delivery_regardless_of_event_time(spark, vault):
    vault.load_fact(
        make_staged_feed(
            spark, state(at="2024-06-01"), state(status="trialing"), state(status=None)
        )
    )
    vault.load_fact(
        make_staged_feed(
            spark,
            state(at="2024-02-01", mrr_amount=7.0),
            state(status=None),
            state(start_date=None),
        )
    )
    assert collect_lines(
        vault.events(), "event_type", "mrr_amount", "is_new_business"
    ) == [
        "null | 10.00 | null",
        "null | 10.00 | null",
        "activated | 7.00 | True",
        "trial_start | 10.00 | False",
    ]


def test_states_as_of_prunes_later_partitions(spark, vault):
    staged_df = make_staged_feed(
        spark, state(at="2024-01-31 23:59:59"), state(at="2024-02-01", status="paused")
    )
    vault.load_hub(staged_df)
    vault.load_satellite(staged_df)
    as_of_df = vault.states_as_of(date(2024, 1, 31))
    assert collect_lines(as_of_df, "subscription_id", "status") == ["s1 | active"]
    assert not any("=2024-02" in path for path in as_of_df.inputFiles())


def test_integrity_checks_detect_orphaned_rows(spark, vault):
    vault.load_hub(make_staged_feed(spark, state("a")))
    vault.load_satellite(make_staged_feed(spark, state("a"), state("b")))
    vault.load_fact(make_staged_feed(spark, state("b"), state("c")))
    assert collect_lines(
        build_integrity_report(vault).where("NOT passed"), "check_no", "failed_rows"
    ) == ["5 | 1", "10 | 2"]


def test_mart_counts_only_annual_non_churn_events_with_known_status(spark, vault):
    feed_df = feed(
        spark,
        annual("a"),
        annual("b", country_code="JP"),
        annual("cancelled", status="cancelled"),
        annual("unknown", status=None),
        state("monthly"),
    )
    for _ in range(2):
        vault_load.load_delivery(vault, feed_df, "january")
        assert collect_lines(vault.mart.read()) == [
            "2024 | pro | JP | 1188.00 | 1",
            "2024 | pro | US | 1188.00 | 1",
        ]
        assert vault.events().count() == 5


def test_replay_of_earlier_delivery_is_skipped(spark, vault):
    deliveries = {
        "A": feed(spark, annual("a"), state(status=None)),
        "B": feed(spark, annual("a", annual_price_usd=200.0)),
    }
    for delivery_id in "ABA":
        vault_load.load_delivery(vault, deliveries[delivery_id], delivery_id)
    assert collect_lines(vault.mart.read(), "arr") == ["200.00"]
    assert vault.events().count() == 2


def test_attach_registers_vault_tables_in_new_session(spark, warehouse, vault):
    vault_load.load_delivery(vault, feed(spark, annual("a")))
    session = spark.newSession()
    Vault(Warehouse(session, warehouse.location)).attach()
    assert collect_lines(session.sql("SELECT * FROM mart.mart_arr")) == [
        "2024 | pro | US | 1188.00 | 1"
    ]
    assert (
        session.table("vault.fct_subscription_events").columns == vault.events().columns
    )


def test_strict_load_rejects_duplicate_keys_before_writing(spark, vault):
    with pytest.raises(DuplicateKeyError):
        vault_load.load_delivery(vault, feed(spark, state(), state()), strict=True)
    assert not vault.raw.exists()


def test_out_of_order_steps_and_overlapping_deliveries_are_rejected(spark, vault):
    with pytest.raises(vault_load.StepOrderError, match="raw"):
        vault_load.run_step(vault, "stage")
    vault_load.begin_delivery(vault, feed(spark, state()))
    with pytest.raises(vault_load.StepOrderError, match="stage, hub, satellite"):
        vault_load.run_step(vault, "fact")
    with pytest.raises(vault_load.StepOrderError, match="previous delivery"):
        vault_load.begin_delivery(vault, feed(spark, state()))


class TestInterruptedLoads:
    """Recovery tests using rows with null merge keys, for which only load tracking prevents duplicates."""

    DELIVERY = (annual("a"), state("b", None), state("c", status=None))
    TOTALS = (
        "hub_subscription | 3 | 3 | null",
        "sat_subscription_status | 3 | 3 | 119.00",
        "vault_fct_events | 3 | 3 | 119.00",
        "vault_mart_arr | 1 | null | 1188.00",
        "vault_stage | 3 | 3 | 119.00",
    )

    @pytest.mark.parametrize(
        ("table", "waiting"), [(HUB, ["hub", "fact", "mart"]), (FACT, ["fact", "mart"])]
    )
    def test_resume_runs_only_pending_steps(
        self, spark, warehouse, vault, table, waiting
    ):
        with failing_publish(table), pytest.raises(OSError, match="made-up"):
            vault_load.load_delivery(vault, feed(spark, *self.DELIVERY))
        assert vault.fact.read().isEmpty()

        restarted_vault = Vault(Warehouse(spark, warehouse.location))
        assert vault_load.resume(restarted_vault) == waiting
        assert vault_load.resume(restarted_vault) == []
        assert (
            tuple(collect_lines(vault_load.compute_control_totals(restarted_vault)))
            == self.TOTALS
        )

    @pytest.mark.parametrize("afterwards", [False, True])
    def test_transient_failure_is_retried_without_duplicating_rows(
        self, spark, vault, afterwards
    ):
        with failing_publish(SATELLITE, times=1, afterwards=afterwards):
            vault_load.load_delivery(vault, feed(spark, *self.DELIVERY))
        assert (
            tuple(collect_lines(vault_load.compute_control_totals(vault)))
            == self.TOTALS
        )
