"""Reports on subscription history, built from the change feed in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.periods import REPORT_DATE
from runrate.history import accounts, changes, snapshots
from runrate.history.versions import build_timeline, build_scd2_history
from runrate.sources.inputs import read_input
from runrate.star.book import read_book


def subscription_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subscription version with its version number and validity interval.

    This is the SCD Type 2 history underlying the other feed reports. One row per subscription and load
    timestamp; intervals have no gaps or overlaps.
    """
    return build_scd2_history(build_timeline(_read_feed(spark, data_dir)))


def month_end_snapshots(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return subscription counts, MRR and ARR as known at each month end, by status and billing cycle.

    A state takes effect at its load timestamp and is carried forward through months without updates.
    One row per month end, status and cycle that has subscriptions.
    """
    return snapshots.compute_month_end_totals(_read_feed(spark, data_dir), report_date)


def events_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's plan, status and MRR as of its start and its cancellation.

    The star schema values past events at current amounts; this report shows the discrepancy. One row
    per event, with nulls if the feed had no version yet.
    """
    return snapshots.get_states_as_of_events(
        read_book(spark, data_dir), _read_feed(spark, data_dir)
    )


def plan_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan upgrades, downgrades and switches with their MRR deltas.

    The model declares upgrade events, but they can only be derived from the feed's history. One row per
    plan change; the plan tiers determine its direction.
    """
    return changes.classify_plan_changes(
        build_timeline(_read_feed(spark, data_dir)),
        read_input(spark, data_dir, "raw_plans"),
    )


def billing_cycle_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize switches between monthly and annual billing, with their effect on MRR and ARR.

    Shows adoption of annual billing among active subscriptions. One row per month and new cycle.
    """
    return changes.summarize_cycle_switches(build_timeline(_read_feed(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the days spent in the previous status.

    Shows, for example, how many overdue subscriptions recover. One row per observed pair of
    statuses.
    """
    return changes.summarize_status_transitions(
        build_timeline(_read_feed(spark, data_dir))
    )


def trial_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial-to-paid conversion rate by trial month and plan.

    Lapsed trials appear only in the feed. One row per month and plan, counting each subscription's
    first trial with no limit on the conversion window.
    """
    return changes.summarize_trial_outcomes(build_timeline(_read_feed(spark, data_dir)))


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected, directly or transitively, by subscription transfers.

    Supports reporting revenue per company rather than per billing account. One row per account, with its
    group's id and size.
    """
    return accounts.group_related_accounts(_read_feed(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "billing_feed")
