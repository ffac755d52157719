"""Tests that vault jobs keep per-row shuffle and storage costs low, even though each hex hash takes 64 bytes."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, col, explode, length, lit, sequence

from runrate.functions.hashing import pack_hash, unpack_hash
from runrate.plans import vault_load
from runrate.quality.vault_checks import build_integrity_report
from runrate.sources.literals import create_literal_df
from runrate.sources.warehouse import Load
from runrate.streaming.loads import SatelliteAppend, VaultLoad
from runrate.vault.records import stage_feed
from runrate.vault.store import Vault
from tests.support.compare import assert_same_rows
from tests.support.plans import measure_shuffle_bytes, get_shuffle_rows_written
from tests.support.records import feed, state

ROWS = 20_000
HEX_HASH_BYTES = 64 * ROWS


@pytest.fixture
def vault(warehouse):
    return Vault(warehouse)


def delivery(spark, at="2024-01-10"):
    """Build a staged feed of ``ROWS`` subscriptions that all have the same state."""
    subscription_ids = explode(sequence(lit(1), lit(ROWS)))
    feed_df = feed(spark, state(at=at)).withColumn("subscription_id", subscription_ids)
    return stage_feed(
        feed_df.withColumn("subscription_id", col("subscription_id").cast("string"))
    )


def test_pack_hash_halves_digest_size_and_round_trips_any_string(spark):
    digest = sha256(b"a").hexdigest()
    texts = [digest, digest.upper(), digest + "\n", digest[:32], "", "é", None]
    packed_df = create_literal_df(
        spark, [(text,) for text in texts], "text string"
    ).withColumn("packed", pack_hash("text"))
    assert dict(packed_df.select("text", unpack_hash("packed")).collect()) == {
        text: text for text in texts
    }
    assert [row.text for row in packed_df.where(length("packed") == 32).collect()] == [
        digest
    ]


def test_compact_satellite_does_not_shuffle_or_store_hex_hashes(spark, vault):
    initial_df = delivery(spark)
    late_df = delivery(spark, "2024-01-05")
    vault.load_satellite(initial_df)
    assert (
        measure_shuffle_bytes(spark, lambda: vault.load_changes(initial_df))
        < 2 * HEX_HASH_BYTES
    )
    assert (
        0
        < sum(
            file.stat().st_size for file in Path(vault.changes.path).rglob("*.parquet")
        )
        < HEX_HASH_BYTES
    )
    assert (
        measure_shuffle_bytes(spark, lambda: vault.load_satellite(late_df))
        < HEX_HASH_BYTES
    )
    vault.load_changes(late_df)
    assert_same_rows(
        vault.changes.read(), vault.satellite.read().where("day(load_dts) = 5")
    )


def test_integrity_checks_do_not_shuffle_hex_hashes(spark, vault):
    vault.load_hub(delivery(spark).where("subscription_id != '7'"))
    vault.load_satellite(
        delivery(spark).unionByName(delivery(spark).where("subscription_id = '7'"))
    )
    failures = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: failures.extend(
            build_integrity_report(vault).where("NOT passed").collect()
        ),
    )
    assert {row.check_no: row.failed_rows for row in failures} == {3: 1, 5: 2}
    assert shuffle_bytes < 2 * HEX_HASH_BYTES


def test_initial_fact_load_shuffles_each_event_once(spark, vault):
    shuffle_rows_before = get_shuffle_rows_written(spark)
    vault.load_fact(delivery(spark))
    assert get_shuffle_rows_written(spark) - shuffle_rows_before < 1.1 * ROWS
    assert vault.events().count() == ROWS


def test_micro_batch_shuffles_less_than_one_hash_per_row_across_all_tables(
    spark, warehouse, vault
):
    job = VaultLoad(warehouse)
    assert (
        measure_shuffle_bytes(
            spark, lambda: job.apply(delivery(spark), Load(job.name, "0"))
        )
        < HEX_HASH_BYTES
    )
    assert [
        table.read().count() for table in (vault.hub, vault.satellite, vault.fact)
    ] == [ROWS] * 3


def test_streaming_satellite_shuffles_hashes_only_for_duplicates(spark, warehouse):
    job = SatelliteAppend(warehouse)
    job.apply(delivery(spark), Load(job.name, "0"))
    batch_df = delivery(spark, "2024-01-11").unionByName(
        delivery(spark).where("length(subscription_id) < 3")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.apply(batch_df, Load(job.name, "1")))
        < HEX_HASH_BYTES
    )
    assert job.result().count() == 2 * ROWS


def test_control_totals_count_hash_keys_without_shuffling_hex_hashes(spark, vault):
    vault.create_tables()
    vault.load_hub(delivery(spark))
    vault.load_satellite(delivery(spark))
    totals = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: totals.extend(vault_load.compute_control_totals(vault).collect())
    )
    assert [row.subscriptions for row in totals if row.row_count] == [ROWS, ROWS]
    assert shuffle_bytes < 1.5 * HEX_HASH_BYTES


@pytest.mark.parametrize(
    ("month", "is_shuffled"), [("id div 100", False), ("id % 12", True)]
)
def test_raw_load_shuffles_only_if_input_is_not_clustered_by_month(
    spark, vault, month, is_shuffled
):
    load_dates_df = spark.range(1200, numPartitions=12).selectExpr(
        f"make_date(2024, 1 + {month}, 1) AS load_dts"
    )
    shuffle_rows_before = get_shuffle_rows_written(spark)
    vault.load_raw(
        load_dates_df.crossJoin(broadcast(feed(spark, state()).drop("load_dts")))
    )
    assert (
        get_shuffle_rows_written(spark) - shuffle_rows_before >= 1200
    ) == is_shuffled
    assert (vault.raw.read().count(), len(vault.raw.read().inputFiles())) == (1200, 12)


def test_incremental_load_shuffles_less_than_two_hashes_per_row(spark, vault):
    vault_load.load_delivery(vault, delivery(spark))
    incremental_df = delivery(spark, "2024-01-11")
    assert (
        measure_shuffle_bytes(
            spark, lambda: vault_load.load_delivery(vault, incremental_df)
        )
        < 2 * HEX_HASH_BYTES
    )
    assert [
        table.read().count() for table in (vault.hub, vault.satellite, vault.fact)
    ] == [ROWS, 2 * ROWS, ROWS]
