"""Data Vault tables and their batch loading logic."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date, xxhash64

from runrate.concurrency import run_concurrently
from runrate.functions.periods import month_key
from runrate.operators import merge
from runrate.operators.frames import greatest_per_key
from runrate.operators.joins import split_by_bloom_filter
from runrate.sources.inputs import FEED_SCHEMA
from runrate.sources.literals import create_empty_df
from runrate.sources.partitioning import partition_by_month, year_of
from runrate.sources.scratch import materialized
from runrate.sources.views import register_table_view
from runrate.sources.warehouse import Load, Snapshot, Warehouse
from runrate.vault import records

HUB = "hub_subscription"
LINK = "link_subscription_user_plan"
SATELLITE = "sat_subscription_status"
FACT = "vault_fct_events"

# SQL view names for the tables populated by a full load.
SQL_NAMES = {
    "raw": "raw.billing_subscriptions",
    "stage": "vault.stg_billing__subscriptions",
    "hub": "vault.hub_subscription",
    "satellite": "vault.sat_subscription_status",
    "fact": "vault.fct_subscription_events",
    "mart": "mart.mart_arr",
}


class Vault:
    """The raw, vault and mart layers in a warehouse. A method given a ``load`` applies it at most once."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.is_attached = False
        self.raw = warehouse.table(
            "raw", "billing_feed", partition_by_month("load_dts")
        )
        self.past_deliveries = warehouse.table("raw", "past_deliveries")
        self.stage = warehouse.table("vault", "vault_stage")
        self.hub = warehouse.table("vault", HUB)
        self.link = warehouse.table("vault", LINK)
        self.satellite = warehouse.table(
            "vault", SATELLITE, partition_by_month("load_dts")
        )
        self.changes = warehouse.table(
            "vault", "sat_status_changes", partition_by_month("load_dts")
        )
        self.fact = warehouse.table("vault", FACT, partition_by_month("event_date"))
        self.mart = warehouse.table("mart", "vault_mart_arr")

    def create_tables(self) -> None:
        """Create any missing tables required by a full load, with their schemas."""
        if all(
            table.exists()
            for table in (
                self.raw,
                self.stage,
                self.hub,
                self.satellite,
                self.fact,
                self.mart,
            )
        ):
            return
        staged = records.stage_feed(create_empty_df(self.spark, FEED_SCHEMA))
        events = records.build_status_events(staged)
        self.raw.create(FEED_SCHEMA)
        self.stage.create(staged.schema)
        self.hub.create(records.build_hub_rows(staged).schema)
        self.satellite.create(records.build_satellite_rows(staged).schema)
        self.fact.create(events.schema)
        self.mart.create(records.compute_annual_revenue(events).schema)

    def attach(self) -> None:
        """Register the tables as views under their ``SQL_NAMES``. Subsequent loads keep the views up to date."""

        def register_view(table_attr: str) -> None:
            hidden_columns = records.EVENT_PROVENANCE if table_attr == "fact" else ()
            register_table_view(
                getattr(self, table_attr),
                *SQL_NAMES[table_attr].split("."),
                hidden_columns
            )

        self.create_tables()
        run_concurrently(
            self.spark,
            *(partial(register_view, table_attr) for table_attr in SQL_NAMES)
        )
        self.is_attached = True

    def load_raw(self, feed: DataFrame, load: Load | None = None) -> None:
        """Overwrite the entire raw table with a batch."""
        columns = self.raw.create(FEED_SCHEMA).current().columns
        typed = feed.select(
            *(col(name).cast(data_type) for name, data_type in columns.items())
        )
        self.raw.replace(
            self.raw.partitioning.arrange_if_scattered(typed), load=load, arranged=True
        )

    def load_stage(self, feed: DataFrame, load: Load | None = None) -> None:
        """Overwrite the staging table with a batch's staged rows."""
        self.stage.replace(records.stage_feed(feed), load=load)

    def load_hub(self, staged: DataFrame, load: Load | None = None) -> None:
        """Insert new subscriptions. Existing rows are never updated, even if an earlier load timestamp arrives."""
        merge.insert_new_keys(
            self.hub, records.build_hub_rows(staged), ["subscription_bk"], load
        )

    def load_link(self, staged: DataFrame, load: Load | None = None) -> None:
        """Insert new (subscription, customer, plan) combinations."""
        merge.insert_new_keys(
            self.link, records.build_link_rows(staged), list(records.LINK_KEYS), load
        )

    def load_satellite(
        self, staged: DataFrame, load: Load | None = None, *, in_months: bool = False
    ) -> None:
        """Append rows with a new (subscription, load timestamp) key, whether or not the payload changed.

        New payload columns are first added to the satellite's schema and read as null for existing rows.
        ``in_months`` skips the initial load's shuffle for input already partitioned by month, as in the raw table.
        """
        satellite_df = records.build_satellite_rows(staged)
        self.satellite.create(satellite_df.schema).add_columns(satellite_df.schema)
        if self.satellite.has_files():
            states = records.select_satellite_states(staged)
            columns = records.satellite_columns(staged)
            merge.insert_new_keys(
                self.satellite, states, records.SATELLITE_KEY, load, stored_as=columns
            )
        else:
            # The two hashes are larger than the rest of the row, so the initial (largest) load computes them last.
            partitioning = self.satellite.partitioning
            arranged = (
                partitioning.sort(staged)
                if in_months
                else partitioning.arrange_if_scattered(staged)
            )
            self.satellite.append(
                records.build_satellite_rows(arranged), load, arranged=True
            )

    def load_changes(
        self, staged: DataFrame, load: Load | None = None, *, is_first: bool = False
    ) -> None:
        """Update the change-only satellite. Call this after ``load_satellite`` has loaded the same batch.

        A late-arriving row can make a stored change redundant or turn a skipped row into a change, but only affects
        later rows. Changes for the batch's subscriptions are therefore recomputed from their earlier stored changes
        plus their full history from the batch's first day onward. A month partition is rewritten only if one of
        these subscriptions has rows in it at or after its own earliest timestamp in the batch.
        With ``is_first``, the batch is the satellite's entire history, so the satellite is not read back.
        """
        if self.changes.has_applied(load):
            return
        arrange = self.changes.partitioning.arrange
        if is_first:
            self.changes.replace(
                records.detect_staged_state_changes(staged, arrange),
                load=load,
                arranged=True,
            )
            return
        if not self.changes.exists():
            self.changes.replace(
                records.detect_state_changes(self.satellite.read(), arrange),
                load=load,
                arranged=True,
            )
            return
        incoming = records.build_satellite_rows(staged)
        keys = incoming.select("subscription_hk")
        key_hash = xxhash64("subscription_hk").alias("key")
        first_day = incoming.agg(to_date(F.min("load_dts"))).first()[0] or date.max
        history, _ = split_by_bloom_filter(
            self.satellite.current().read_period(first_day), keys, keys.columns
        )
        prior_changes, _ = split_by_bloom_filter(
            self.changes.current().read_period(last=first_day), keys, keys.columns
        )
        # Hash collisions can only select extra month partitions, which are rewritten unchanged.
        earliest = incoming.groupBy(key_hash).agg(F.min("load_dts").alias("since"))
        latest = history.groupBy(key_hash, month_key("load_dts")).agg(
            F.max("load_dts").alias("load_dts")
        )
        months = self.changes.partitions_of(
            latest.join(earliest, "key").where("load_dts >= since")
        )
        changes = records.detect_state_changes(
            prior_changes.unionByName(history, allowMissingColumns=True),
            lambda df: arrange(df.where(month_key("load_dts").isin(months))),
        )
        self.changes.add_columns(history.schema)
        self.changes.publish(
            merge.stage_rewrite(self.changes, months, keys, lambda _: changes, load)
        )

    def load_fact(
        self, staged: DataFrame, load: Load | None = None, *, strict: bool = False
    ) -> None:
        """Upsert the batch's latest event per key, overwriting the existing event even if that one is newer.

        With ``strict``, a batch with duplicate keys is rejected before anything is written.
        """
        events = records.build_status_events(staged)
        if strict:
            merge.require_unique_keys(events, records.EVENT_KEY)
        if not self.fact.has_files():
            latest = records.arranged_latest_events(
                events, self.fact.partitioning.arrange
            )
            self.fact.append(latest, load, arranged=True)
            return
        with materialized(records.get_latest_events(events)) as updates:
            merge.upsert(self.fact, updates, records.EVENT_KEY, load)

    def load_events_part(self, staged: DataFrame, load: Load) -> None:
        """Merge part of a batch into the fact table and mart, keeping the latest event per key across all parts.

        The mart's measures are additive across subscriptions, so it is updated by the delta between the new and old
        contributions of this part's subscriptions. The fact table is published last so a retry still sees the old ones.
        """
        if self.fact.has_applied(load):
            return
        events = records.build_status_events(staged)
        months = self.fact.partitions_of(events)

        def compute_contribution(fact: Snapshot) -> DataFrame:
            full_year_events = fact.read_years(set(map(year_of, months)))
            return records.compute_annual_revenue(
                split_by_bloom_filter(full_year_events, events, ["subscription_id"])[0]
            )

        merge_events = partial(
            records.arranged_latest_events, events, self.fact.partitioning.arrange
        )
        pending_snapshot = merge.stage_rewrite(
            self.fact, months, events.select(*records.EVENT_KEY), merge_events, load
        )
        negated = {name: -col(name) for name in records.MART_MEASURES}
        deltas = compute_contribution(pending_snapshot).unionByName(
            compute_contribution(self.fact.current()).withColumns(negated)
        )
        merge.add_to_totals(
            self.mart,
            deltas,
            records.MART_GRAIN,
            load,
            keep=col("active_annual_subscriptions") > 0,
        )
        self.fact.publish(pending_snapshot)

    def load_mart(self, load: Load | None = None) -> None:
        """Rebuild the mart from the entire fact table."""
        self.mart.replace(
            records.compute_annual_revenue(self.fact.read()).orderBy(
                *records.MART_GRAIN
            ),
            load=load,
        )

    def events(self) -> DataFrame:
        """Return the fact table without its internal provenance columns."""
        return self.fact.read().drop(*records.EVENT_PROVENANCE)

    def states_as_of(self, as_of_date: date) -> DataFrame:
        """Return each subscription's latest satellite row as of the end of ``as_of_date``, by business key.

        Later month partitions are pruned. Timestamp ties are broken as in ``detect_state_changes``.
        """
        history = self.satellite.current().read_period(last=as_of_date)
        latest = greatest_per_key(
            history, ["subscription_hk"], ["load_dts", *records.SATELLITE_TIE_BREAKERS]
        )
        keys = self.hub.read().select(
            "subscription_hk", col("subscription_bk").alias("subscription_id")
        )
        return keys.join(latest, "subscription_hk").drop("subscription_hk", "hash_diff")

    def raw_months(self) -> DataFrame:
        """Return the raw table's row count, subscription count and load timestamp range per load month."""
        return (
            self.raw.read()
            .groupBy(month_key("load_dts").alias("load_month"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("subscription_id").alias("subscriptions"),
                F.min("load_dts").alias("first_load_dts"),
                F.max("load_dts").alias("last_load_dts"),
            )
        )
