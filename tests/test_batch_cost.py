"""Test that a small batch shuffles about the same number of rows regardless of stored data volume."""

import pytest
from pyspark.sql.functions import col, explode, format_string, lit, sequence, xxhash64

from runrate.sources.inputs import input_path
from runrate.sources.warehouse import Warehouse
from runrate.star.maintenance import merge_subscriptions
from runrate.streaming import queries
from runrate.vault.records import stage_feed
from runrate.vault.store import Vault
from tests.support.plans import get_shuffle_rows_written
from tests.support.records import billing, feed, state, subscription


def states(spark, count, load_date):
    """Build a change feed with a trial and an activation record for each of ``count`` subscriptions."""
    activation = state(
        at=f"{load_date} 12:00:00", billing_cycle="annual", annual_price_usd=9.0
    )
    base_df = feed(spark, state(at=load_date, status="trialing"), activation)
    return base_df.withColumn(
        "subscription_id", explode(sequence(lit(1), lit(count)).cast("array<string>"))
    )


def ingest_batch(spark, job_name, data_dir, batch_df):
    if job_name == "sat_status_changes":
        vault = Vault(Warehouse(spark, data_dir / "warehouse"))
        vault.load_satellite(stage_feed(batch_df))
        vault.load_changes(stage_feed(batch_df))
        return
    text = format_string(
        "id,updated_at\n%s,%s", "subscription_id", col("load_dts").cast("string")
    )
    files_df = batch_df.select(
        xxhash64(text).alias("file_id"),
        lit("shop.csv").alias("file_name"),
        text.alias("csv_text"),
    )
    input_df, table_name = (
        (files_df, "billing_export_files")
        if "csv" in job_name
        else (batch_df, "billing_feed")
    )
    input_df.write.mode("append").parquet(input_path(data_dir, table_name))
    getattr(queries, job_name)(spark, str(data_dir), str(data_dir / "warehouse"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_vault_load",
        "stream_live_mrr",
        "stream_trial_activations",
        "stream_csv_to_dimension",
        "sat_status_changes",
    ],
)
def test_batch_shuffle_does_not_grow_with_stored_state(spark, tmp_path, name):
    shuffle_counts = []
    for stored_count in (500, 5000):
        ingest_batch(
            spark,
            name,
            tmp_path / str(stored_count),
            states(spark, stored_count, "2024-01-10"),
        )
        baseline = get_shuffle_rows_written(spark)
        ingest_batch(
            spark, name, tmp_path / str(stored_count), states(spark, 10, "2024-01-20")
        )
        shuffle_counts.append(get_shuffle_rows_written(spark) - baseline)
    assert 0 < shuffle_counts[1] <= 1.2 * shuffle_counts[0]


def test_small_extract_does_not_shuffle_stored_dimension(spark, warehouse):
    def make_extract(count):
        ids = sequence(lit(1), lit(count)).cast("array<string>")
        return billing(spark, subscription("any")).withColumn("id", explode(ids))

    merge_subscriptions(warehouse, make_extract(5000))
    baseline = get_shuffle_rows_written(spark)
    merged_df = merge_subscriptions(warehouse, make_extract(10))
    assert get_shuffle_rows_written(spark) - baseline < 200
    assert dict(merged_df.groupBy("change_type").count().collect()) == {
        "kept": 4990,
        "updated": 10,
    }
