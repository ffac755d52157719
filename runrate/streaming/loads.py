"""Streaming loads for the Data Vault and the subscription dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct

from runrate.concurrency import run_concurrently
from runrate.operators import merge
from runrate.operators.frames import greatest_per_key, filter_not_null
from runrate.sources import landed_files
from runrate.sources.partitioning import partition_by_month
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Load, Warehouse
from runrate.star.book import get_latest_records, build_priced_states
from runrate.streaming.job import StreamingJob
from runrate.vault.records import satellite_columns, select_satellite_states, stage_feed
from runrate.vault.store import Vault


class VaultLoad(StreamingJob):
    """Incrementally loads the hub, satellite, fact table and mart.

    The stream is treated as one delivery: the satellite keeps every row, and the fact table the latest event per key.
    """

    name = "vault_load"
    source = "billing_feed"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.vault = Vault(warehouse)
        self.appended_tables = [self.vault.hub, self.claim(self.vault.satellite)]
        self.vault.create_tables()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage_feed(stream)

    def apply(self, batch: DataFrame, load: Load) -> None:
        vault = self.vault
        run_concurrently(
            self.spark,
            lambda: vault.load_events_part(batch, load),
            lambda: merge.append_with_projection(
                vault.satellite, batch, satellite_columns(batch), load
            ),
            lambda: vault.load_hub(batch, load),
        )

    def result(self) -> DataFrame:
        return self.vault.events()


class SatelliteAppend(StreamingJob):
    """Appends distinct satellite rows, deduplicating against the stored month partitions with no time limit."""

    name = "satellite_append"
    source = "billing_feed"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.satellite = self.claim(Vault(warehouse).satellite)
        self.quarantine = warehouse.table("quarantine", "feed_rows")
        self.appended_tables = [self.satellite, self.quarantine]

    def apply(self, batch: DataFrame, load: Load) -> None:
        valid_rows = select_satellite_states(
            filter_not_null(stage_feed(batch), "load_dts")
        )
        invalid_rows = batch.where(
            col("subscription_id").isNull() | col("load_dts").isNull()
        )
        run_concurrently(
            self.spark,
            lambda: merge.insert_new_rows(
                self.satellite,
                valid_rows,
                load,
                stored_as=satellite_columns(valid_rows),
            ),
            lambda: self.quarantine.append(invalid_rows, load),
        )

    def result(self) -> DataFrame:
        return self.satellite.read()


class CsvToDimension(StreamingJob):
    """Maintains the latest record per subscription from landed CSV files, breaking ties by highest file ID and line.

    Spark's state store holds that record. Each batch appends only the records that have become the latest,
    so the dimension is stored as a change log in which the last change per ID is the current row.
    """

    name = "csv_to_dimension"
    source = "billing_export_files"
    output_mode = "update"

    _ORIGIN = ("file_id", "line_no")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.changes = warehouse.table(
            "dimensions",
            "storefront_subscription_changes",
            partition_by_month("updated_at"),
        )
        self.quarantine = warehouse.table("quarantine", "streamed_billing_lines")
        self.appended_tables = [self.changes, self.quarantine]

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = landed_files.read_lines(stream)
        # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
        batch_time = current_timestamp()
        records = landed_files.filter_accepted_records(lines).withColumn(
            "arrived_at", batch_time
        )
        changed_records = get_latest_records(records, *self._ORIGIN).where(
            col("arrived_at") == batch_time
        )
        states = (
            build_priced_states(changed_records, *self._ORIGIN)
            .drop("had_trial")
            .select(struct("*").alias("state"))
        )
        rejects = landed_files.rejected_lines(lines).select(struct("*").alias("reject"))
        return states.unionByName(rejects, allowMissingColumns=True)

    def apply(self, batch: DataFrame, load: Load) -> None:
        with materialized(batch) as rows:
            run_concurrently(
                self.spark,
                lambda: self.changes.append(
                    filter_not_null(rows, "state").select("state.*"), load
                ),
                lambda: self.quarantine.append(
                    filter_not_null(rows, "reject").select("reject.*"), load
                ),
            )

    def result(self) -> DataFrame:
        return greatest_per_key(
            self.changes.read(), ["subscription_id"], ["updated_at", *self._ORIGIN]
        )
