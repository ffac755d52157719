"""Define the numbered checks that every star schema build must pass, and record their results."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from runrate import model
from runrate.concurrency import run_concurrently
from runrate.operators import assertions
from runrate.operators.assertions import (
    Check,
    ForeignKey,
    Unique,
    accepted_values,
    not_null,
    not_null_when,
    null_when,
)
from runrate.sources.literals import create_literal_df
from runrate.sources.warehouse import Warehouse
from runrate.star.staging import current_time

log = logging.getLogger(__name__)

_BILLING = model.STG_BILLING.name
_SUBSCRIPTIONS = model.DIM_SUBSCRIPTIONS.name
_CUSTOMERS = model.DIM_CUSTOMERS.name
_PLANS = model.DIM_PLANS.name
_EVENTS = model.FCT_EVENTS.name

# Checks that do not require customer or plan master data.
BILLING_CHECKS: dict[int, Check] = {
    1: Unique(_BILLING, ("subscription_id",)),
    2: not_null(_BILLING, "subscription_id", row_key="customer_id"),
    3: accepted_values(
        _BILLING, "billing_cycle", model.BILLING_CYCLES, row_key="subscription_id"
    ),
    4: not_null_when(
        _BILLING,
        "annual_price_usd",
        "billing_cycle = 'annual'",
        row_key="subscription_id",
    ),
    5: Unique(_SUBSCRIPTIONS, ("subscription_id",)),
    6: not_null(_SUBSCRIPTIONS, "subscription_id", row_key="customer_id"),
    7: null_when(
        _EVENTS, "arr_amount", "billing_cycle = 'monthly'", row_key="event_id"
    ),
}

STAR_CHECKS: dict[int, Check] = {
    **BILLING_CHECKS,
    8: Unique(_CUSTOMERS, ("customer_id",)),
    9: not_null(_CUSTOMERS, "customer_id", row_key="customer_name"),
    10: not_null(_CUSTOMERS, "country_code", row_key="customer_id"),
    11: Unique(_PLANS, ("plan_id",)),
    12: not_null(_PLANS, "plan_tier", row_key="plan_id"),
    13: ForeignKey(_EVENTS, "customer_id", _CUSTOMERS, row_key="event_id"),
    14: ForeignKey(_EVENTS, "plan_id", _PLANS, row_key="event_id"),
    15: not_null(_EVENTS, "country_code", row_key="event_id"),
    16: Unique(model.MART_REVENUE.name, model.MART_REVENUE.primary_key),
}

# The not-null and must-be-null checks.
REQUIRED_VALUE_CHECKS = {
    number: STAR_CHECKS[number] for number in (2, 4, 6, 7, 9, 10, 12, 15)
}


@dataclass(frozen=True)
class QualityReport:
    """The results of a data quality run, one row per check."""

    checks: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [check for check in self.checks if not check.passed]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_checks(
    warehouse: Warehouse, checks: Mapping[int, Check], tables: Mapping[str, DataFrame]
) -> QualityReport:
    """Run every check, write the failing rows to ``quality/offending_rows``, and record the results."""
    violations = warehouse.table("quality", "offending_rows").replace(
        assertions.find_violations(checks, tables)
    )
    return write_quality_report(warehouse, checks, violations.read())


def write_quality_report(
    warehouse: Warehouse, checks: Mapping[int, Check], violations_df: DataFrame
) -> QualityReport:
    """Overwrite ``quality/report`` with each check's result, and append a run summary to ``quality/verdicts``."""
    spark = warehouse.spark
    report_df = assertions.report(checks, violations_df)
    report = QualityReport(sorted(report_df.collect()))
    failed_count = len(report.failed)
    summary_df = create_literal_df(
        spark,
        [(current_time(), len(checks) - failed_count, failed_count, report.passed)],
        "checked_at timestamp_ntz, passed_checks int, failed_checks int, passed boolean",
    )
    run_concurrently(
        spark,
        lambda: warehouse.table("quality", "report").replace(
            create_literal_df(spark, report.checks, report_df.schema).coalesce(1)
        ),
        lambda: warehouse.table("quality", "verdicts").append(summary_df),
    )
    log.info("%d checks passed, %d failed", len(checks) - failed_count, failed_count)
    return report
