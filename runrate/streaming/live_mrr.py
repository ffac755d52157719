"""Incrementally maintain the MRR and ARR of active subscriptions, retracting superseded states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct, when

from runrate.errors import RefusedError
from runrate.functions.billing import contracted_arr
from runrate.functions.money import total
from runrate.history.versions import get_timestamped_states
from runrate.operators import merge
from runrate.operators.frames import greatest_per_key
from runrate.operators.joins import split_by_bloom_filter
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Load, Warehouse
from runrate.streaming.job import StreamingJob

_KEY = "subscription_id"
_CELL = ("plan_code", "country_code")


class LiveMrr(StreamingJob):
    """Maintains totals for active subscriptions by plan and country.

    Each subscription's new latest state is appended to a state table. A batch scans that table, shuffles only the
    states of subscriptions in the batch, and updates the totals by adding new states and retracting superseded ones.
    """

    name = "live_mrr"
    source = "billing_feed"
    most_folders = 16

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.totals = warehouse.table("mart", "live_mrr")
        self.states = warehouse.table("state", "live_subscriptions")
        if self.totals.exists() and not self.states.exists():
            raise RefusedError(
                f"the states behind {self.totals.path} are missing; replay the feed in a new warehouse"
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_timestamped_states(stream)

    def apply(self, batch: DataFrame, load: Load) -> None:
        if self.states.create(batch.schema).has_applied(load):
            return
        existing, _ = split_by_bloom_filter(self.states.read(), batch, [_KEY])
        with materialized(_find_state_transitions(existing, batch)) as transitions:
            # Write the totals first, while the state table still identifies which states to retract.
            merge.add_to_totals(
                self.totals,
                _compute_deltas(transitions),
                _CELL,
                load,
                keep=col("active_subscriptions") > 0,
            )
            snapshot = self.states.append(transitions.select(_KEY, "added.*"), load)
        if len(snapshot.folders) > self.most_folders:
            self.states.replace(
                greatest_per_key(snapshot.read(), [_KEY], ["load_dts"]),
                snapshot.partitions(),
            )

    def result(self) -> DataFrame:
        return self.totals.read()


def _find_state_transitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return subscriptions whose latest state changed, with the new (``added``) and any prior (``withdrawn``) state."""
    state = struct("load_dts", *incoming.drop(_KEY, "load_dts").columns)
    candidates = existing.withColumn("is_known", lit(True)).unionByName(
        incoming.withColumn("is_known", lit(False))
    )
    latest = candidates.groupBy(_KEY).agg(
        F.max(state).alias("added"),
        F.max(when(col("is_known"), state)).alias("withdrawn"),
    )
    return latest.where(~col("added").eqNullSafe(col("withdrawn")))


def _compute_deltas(transitions: DataFrame) -> DataFrame:
    """Compute the net change in active subscriptions, MRR and ARR per plan and country."""
    entries = explode(create_map(lit(1), "added", lit(-1), "withdrawn")).alias(
        "sign", "state"
    )
    signed_states = (
        transitions.select(entries)
        .select("sign", "state.*")
        .where(col("status") == "active")
    )
    return signed_states.groupBy(*_CELL).agg(
        F.sum("sign").alias("active_subscriptions"),
        total(col("mrr_amount") * col("sign")).alias("mrr_usd"),
        total(contracted_arr() * col("sign")).alias("arr_usd"),
    )
