"""Streaming jobs that maintain running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, to_date

from runrate.functions.billing import is_annual
from runrate.functions.money import total
from runrate.functions.periods import month_key
from runrate.model import BILLING_CYCLES
from runrate.operators import merge
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Load, Warehouse
from runrate.star import book
from runrate.star.dimensions import with_amounts
from runrate.star.fact import arr_delta, is_start_event, build_lifecycle_events
from runrate.star.staging import stage_billing
from runrate.streaming.job import StreamingJob


class RevenueSummary(StreamingJob):
    """Aggregates the start and cancellation events of billing rows by month, tier, country and segment."""

    name = "revenue_summary"
    source = "raw_billing_subscriptions"

    _CELL = ("month_key", "plan_tier", "country_code", "customer_segment")

    def __init__(self, warehouse: Warehouse, customers: DataFrame, plans: DataFrame):
        """Deduplicate the raw master tables by ID once; they are not refreshed while the job runs."""
        super().__init__(warehouse)
        self.totals = warehouse.table("mart", "live_revenue_summary")
        self._customers = materialize(book.build_customer_master(customers))
        self._plans = materialize(book.build_plan_master(plans))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_lifecycle_events(with_amounts(stage_billing(stream))).withColumn(
            "month_key", month_key("event_date")
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        events = book.with_plan_attributes(
            book.with_customer_attributes(batch, self._customers), self._plans, batch
        )
        deltas = events.groupBy(*self._CELL).agg(
            count_if(is_start_event()).alias("starts"),
            count_if(~is_start_event()).alias("cancellations"),
            total("mrr_delta").alias("net_mrr_usd"),
            total(arr_delta()).alias("net_arr_usd"),
        )
        merge.add_to_totals(self.totals, deltas, self._CELL, load)

    def result(self) -> DataFrame:
        return self.totals.read()


class FeedQuality(StreamingJob):
    """Counts feed rows and data quality violations, with one state store entry per load date and source."""

    name = "feed_quality"
    source = "billing_feed"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counts = warehouse.table("quality", "feed_counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        violations = {
            "missing_id": col("subscription_id").isNull(),
            "missing_start": col("start_date").isNull(),
            "bad_cycle": ~col("billing_cycle").isin(*BILLING_CYCLES),
            "missing_annual_price": is_annual() & col("annual_price_usd").isNull(),
        }
        return stream.groupBy(
            to_date("load_dts").alias("load_date"), "record_source"
        ).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(greatest(*violations.values())).alias("bad_rows"),
        )

    def apply(self, batch: DataFrame, load: Load) -> None:
        if self.counts.has_applied(load):
            # The state store commits only when the batch is consumed, so consume it even if it was already applied.
            batch.write.format("noop").mode("append").save()
        merge.upsert_greatest(
            self.counts, batch, ["load_date", "record_source"], ["row_count"], load
        )

    def result(self) -> DataFrame:
        return self.counts.read()
