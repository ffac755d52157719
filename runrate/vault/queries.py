"""Jobs that each load and return one Data Vault table from the feed deliveries in ``data_dir``.

``warehouse`` is the storage location for tables. If omitted, the job uses an empty temporary warehouse.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runrate.concurrency import run_concurrently
from runrate.functions.periods import REPORT_DATE
from runrate.operators.frames import union_all
from runrate.sources.inputs import read_deliveries, read_input
from runrate.sources.warehouse import Warehouse
from runrate.vault.records import stage_feed
from runrate.vault.store import Vault


def raw_feed_reload(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the raw table with each delivery in turn, and summarize its month partitions after each load.

    The raw table always holds exactly one unmodified delivery, so that a load can be replayed from it.
    One row per load and month of ``load_dts``.
    """
    vault = Vault(Warehouse(spark, warehouse))
    summaries = []
    for load_no, feed in enumerate(read_deliveries(spark, data_dir), start=1):
        vault.load_raw(feed)
        summaries.append(vault.raw_months().select(lit(load_no).alias("load_no"), "*"))
    return union_all(summaries)


def vault_stage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the feed: drop rows without a subscription ID and convert amounts to exact decimals.

    This is the source for the hub, satellite and fact table. One row per feed row with an ID, including duplicates.
    """
    vault = Vault(Warehouse(spark, warehouse))
    vault.load_stage(read_input(spark, data_dir, "billing_feed"))
    return vault.stage.read()


def hub_subscription(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Insert each distinct subscription from both deliveries into the hub, with its hash key.

    The hub is the vault's insert-only list of business keys. One row per subscription, with its
    first-seen timestamp and record source.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        vault.load_hub(stage_feed(feed))
    return vault.hub.read()


def link_subscription_user_plan(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Insert every subscription, customer and plan relationship from both deliveries into the link table.

    A subscription's customer and plan can change, and the link retains all past relationships. One row per
    combination of the three hash keys, with its first-seen timestamp.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        vault.load_link(stage_feed(feed))
    return vault.link.read()


def sat_subscription_status(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append both deliveries to the status satellite, skipping load timestamps that are already stored.

    The satellite is the audit trail, so it is append-only and also retains unchanged states. One row per
    accepted feed row, with a hash of its state.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        vault.load_satellite(stage_feed(feed))
    return vault.satellite.read()


def sat_status_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load a change-only satellite, merging the second delivery's late-arriving rows in timestamp order.

    It is much smaller than the full satellite when unchanged states are frequently resent. One row per
    subscription and load timestamp at which the state hash changed.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        staged = stage_feed(feed)
        is_initial_load = not vault.satellite.has_files()
        vault.load_satellite(staged)
        vault.load_changes(staged, is_first=is_initial_load)
    return vault.changes.read()


def vault_fct_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the status events of both deliveries by subscription, date and type.

    The vault's mart is built on this table. One row per key, from the last delivery that contains it. Events
    without a status have no merge key, so they are always inserted.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        vault.load_fact(stage_feed(feed))
    return vault.events()


def vault_state_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Load the hub and satellite, and return each subscription's state as of the report date.

    This point-in-time query includes late-arriving rows and recovers history that the star schema has
    overwritten. One row per subscription with a load timestamp up to the report date.
    """
    vault = Vault(Warehouse(spark, warehouse))
    for feed in read_deliveries(spark, data_dir):
        run_concurrently(
            spark,
            *(
                partial(loader, stage_feed(feed))
                for loader in (vault.load_hub, vault.load_satellite)
            )
        )
    return vault.states_as_of(report_date)
