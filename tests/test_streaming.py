"""Tests that streaming jobs match the batch results regardless of arrival order or point of failure."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from runrate.definitions import load_definition
from runrate.errors import RefusedError
from runrate.sources.inputs import FEED_SCHEMA, input_path, read_input
from runrate.streaming import queries
from runrate.streaming.arrivals import read_stream
from runrate.streaming.live_mrr import LiveMrr
from runrate.streaming.loads import SatelliteAppend, VaultLoad
from runrate.streaming.trials import TrialActivations
from runrate.vault.records import build_satellite_rows, stage_feed
from runrate.vault.store import Vault
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_lines
from tests.support.faults import failing_publish
from tests.support.records import state, write_file


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes feed rows to a new file and restarts a job from its checkpoint."""

    def write_and_run(job_class, *rows):
        write_file(tmp_path / "arrivals", "billing_feed", rows)
        return job_class(warehouse).catch_up(
            read_stream(spark, tmp_path / "arrivals", FEED_SCHEMA)
        )

    return write_and_run


@pytest.mark.parametrize(
    ("job", "last_table_written"),
    [
        (queries.stream_vault_load, "vault_fct_events"),
        (queries.stream_vault_load, "vault_mart_arr"),
        (queries.stream_satellite_append, "sat_subscription_status"),
        (queries.stream_csv_to_dimension, "storefront_subscription_changes"),
        (queries.stream_revenue_summary, "live_revenue_summary"),
        (queries.stream_feed_quality, "feed_counts"),
        (queries.stream_live_mrr, "live_mrr"),
        (queries.stream_trial_activations, "active_sightings"),
    ],
)
def test_replayed_batch_is_applied_exactly_once(
    spark, warehouse, awkward_data, job, last_table_written
):
    with failing_publish(last_table_written, afterwards=True), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        job(spark, awkward_data, warehouse.location, files_per_batch=1)
    result_df = job(spark, awkward_data, warehouse.location, files_per_batch=2)
    assert_matches_sql(result_df.toArrow(), load_definition(job.__name__), awkward_data)
    if job is queries.stream_vault_load:
        vault = Vault(warehouse)
        staged_df = stage_feed(read_input(spark, awkward_data, "billing_feed"))
        assert_matches_sql(
            vault.mart.read().toArrow(),
            load_definition("vault_full_load"),
            awkward_data,
        )
        assert_same_rows(vault.satellite.read(), build_satellite_rows(staged_df))


def test_feed_quality_counts_each_row_once_as_files_are_added(
    spark, warehouse, tmp_path
):
    for num_files in range(1, 5):
        write_file(
            Path(input_path(tmp_path, "billing_feed")),
            "billing_feed",
            [state(), state()],
        )
        counts_df = queries.stream_feed_quality(spark, tmp_path, warehouse.location)
        assert collect_lines(counts_df, "row_count") == [str(2 * num_files)]


def test_streaming_satellite_keeps_duplicate_keys_across_batches(deliver, warehouse):
    deliver(VaultLoad, state())
    deliver(VaultLoad, state(status="cancelled"), state())
    assert collect_lines(Vault(warehouse).satellite.read(), "status") == [
        "active",
        "active",
        "cancelled",
    ]
    with pytest.raises(RefusedError, match="another job"):
        SatelliteAppend(warehouse)


def test_live_mrr_retracts_previous_amounts_and_ignores_stale_rows(deliver):
    assert collect_lines(deliver(LiveMrr, state(at="2024-02-01"))) == [
        "pro | US | 1 | 10.00 | 0.00"
    ]
    upgraded = ["team | US | 1 | 25.00 | 0.00"]
    assert (
        collect_lines(
            deliver(LiveMrr, state(at="2024-03-01", plan_code="team", mrr_amount=25.0))
        )
        == upgraded
    )
    assert (
        collect_lines(deliver(LiveMrr, state(at="2024-01-01", status="cancelled")))
        == upgraded
    )
    assert (
        collect_lines(deliver(LiveMrr, state(at="2024-04-01", status="cancelled")))
        == []
    )


def test_live_mrr_uses_no_stateful_operators(spark, warehouse, tmp_path):
    write_file(tmp_path / "arrivals", "billing_feed", [state("a"), state("b")])
    query = LiveMrr(warehouse).start(
        read_stream(spark, tmp_path / "arrivals", FEED_SCHEMA)
    )
    query.awaitTermination()
    assert [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ] == []
    assert collect_lines(LiveMrr(warehouse).result()) == ["pro | US | 2 | 20.00 | 0.00"]


def test_live_mrr_compaction_drops_superseded_states(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(LiveMrr, "most_folders", 1)
    for day in (1, 3, 2):
        totals_df = deliver(LiveMrr, state(at=f"2024-01-0{day}", mrr_amount=float(day)))
    assert collect_lines(totals_df) == ["pro | US | 1 | 3.00 | 0.00"]
    assert collect_lines(LiveMrr(warehouse).states.read(), "mrr_amount") == ["3.00"]


def test_live_mrr_raises_if_totals_exist_without_state_table(warehouse):
    warehouse.table("mart", "live_mrr").create("plan_code string")
    with pytest.raises(RefusedError, match="missing"):
        LiveMrr(warehouse)


def test_streaming_append_compacts_target_table(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(SatelliteAppend, "most_folders", 1)
    for day in (1, 2, 3):
        satellite_df = deliver(
            SatelliteAppend, state(at=f"2024-01-0{day}", mrr_amount=float(day))
        )
    assert collect_lines(satellite_df, "mrr_amount") == ["1.00", "2.00", "3.00"]
    assert len(Vault(warehouse).satellite.current().folders) == 1


def test_trial_outcome_updates_with_event_time_and_late_rows(deliver):
    arrivals = [
        (state(at="2024-03-01", status="trialing"), "pending"),
        (state("other", at="2024-04-15 00:00:01", status="paused"), "expired"),
        (state(at="2024-04-15"), "converted"),
        (state(at="2024-02-29", status="trialing"), "expired"),
    ]
    for row, expected_outcome in arrivals:
        assert collect_lines(deliver(TrialActivations, row), "outcome") == [
            expected_outcome
        ]


def test_feed_rows_with_null_key_or_timestamp_are_quarantined(deliver, warehouse):
    assert deliver(SatelliteAppend, state(), state(None), state(at=None)).count() == 1
    assert deliver(SatelliteAppend, state(), state(status="paused")).count() == 2
    assert warehouse.table("quarantine", "feed_rows").read().count() == 2
