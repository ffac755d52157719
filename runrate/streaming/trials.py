"""Match trials to their activations in a stream whose rows may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from runrate.concurrency import run_concurrently
from runrate.operators import merge
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join, split_by_bloom_filter
from runrate.sources.partitioning import partition_by_month
from runrate.sources.scratch import materialized
from runrate.sources.warehouse import Load, Warehouse
from runrate.streaming.job import StreamingJob

ACTIVATION_WINDOW = timedelta(days=45)

_KEY = ["subscription_id"]


class TrialActivations(StreamingJob):
    """Tracks each trial's outcome: converted, expired or pending.

    Spark's state store holds each subscription's earliest trial timestamp. A batch appends to ``findings`` only
    when it starts, backdates or activates a trial; the result uses the earliest entry per subscription.
    An activation may arrive before its trial, so active rows are stored in month partitions, and a new trial
    scans those that overlap its activation window. Expiry uses event time: the latest load timestamp seen so far.
    """

    name = "trial_activations"
    source = "billing_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = warehouse.table(
            "vault", "active_sightings", partition_by_month("load_dts")
        )
        self.clock = warehouse.table("vault", "trial_clock")
        self.findings = warehouse.table(
            "mart", "trial_findings", partition_by_month("trial_at")
        )
        self.appended_tables = [self.sightings, self.findings]

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_not_null(stream, "subscription_id", "load_dts").select(
            "subscription_id", "status", "load_dts"
        )
        trial_at = F.min(when(col("status") == "trialing", col("load_dts"))).alias(
            "trial_at"
        )
        trials = (
            events.where(col("status").isin("trialing", "active"))
            .groupBy(*_KEY)
            .agg(trial_at)
        )
        return events.unionByName(
            filter_not_null(trials, "trial_at"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        with materialized(batch) as rows:
            events = filter_not_null(rows, "load_dts").drop("trial_at")
            trials = filter_not_null(rows, "trial_at")
            self.sightings.create(events.schema)
            trial_updates = self._findings(events, trials.select(*_KEY, "trial_at"))
            run_concurrently(
                self.spark,
                lambda: self.findings.append(trial_updates, load),
                lambda: self.sightings.append(
                    events.where(col("status") == "active"), load
                ),
                lambda: merge.upsert_greatest(
                    self.clock, events.select("load_dts"), [], ["load_dts"], load
                ),
            )

    def result(self) -> DataFrame:
        sort_key = struct("trial_at", col("activated_at").isNull(), "activated_at")
        earliest = (
            self.findings.read().groupBy(*_KEY).agg(F.min(sort_key).alias("finding"))
        )
        is_expired = self.clock.read().scalar() - col("trial_at") > ACTIVATION_WINDOW
        is_converted = col("activated_at").isNotNull()
        outcome = (
            when(is_converted, "converted")
            .when(is_expired, "expired")
            .otherwise("pending")
        )
        return earliest.select(
            *_KEY, "finding.trial_at", "finding.activated_at"
        ).withColumn("outcome", outcome)

    def _findings(self, events: DataFrame, trials: DataFrame) -> DataFrame:
        """Return trial starts and activations for a batch's ``events``, given each subscription's earliest trial."""
        event_time = col("load_dts")
        trial_at = col("trial_at")
        is_trial_start = (col("status") == "trialing") & (event_time == trial_at)
        is_activation = (
            (col("status") == "active")
            & (event_time > trial_at)
            & (event_time - trial_at <= ACTIVATION_WINDOW)
        )
        trial_events = events.where(col("status") == "trialing")
        window_timestamps = array(
            *(event_time + ACTIVATION_WINDOW * fraction for fraction in (0, 0.5, 1))
        )
        partitions = self.sightings.partitions_of(
            trial_events.select(explode(window_timestamps).alias("load_dts"))
        )
        stored_events, _ = split_by_bloom_filter(
            self.sightings.read(partitions), trial_events, _KEY
        )
        matched = skew_aware_join(
            events.unionByName(stored_events), trials, _KEY, "inner"
        ).where(is_trial_start | is_activation)
        return matched.groupBy(*_KEY, trial_at).agg(
            F.min(when(is_activation, event_time)).alias("activated_at")
        )
