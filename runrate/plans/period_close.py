"""Period close: publish the finance reports together from a single subscription book.

Building the book is the most expensive step of each report, so it is materialized once and reused.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from runrate.concurrency import run_concurrently
from runrate.operators.frames import union_all
from runrate.revenue import recognition, retention, standing
from runrate.sources.warehouse import Release, Warehouse

LAYER = "reports"
BOOK = "subscription_book"
REPORTS = {
    "arr_at_year_end": standing.year_end_arr,
    "normalized_arr": standing.run_rate,
    "renewal_calendar": standing.renewals,
    "deferred_revenue_schedule": recognition.deferred_revenue,
    "mrr_movements": retention.movements,
    "net_revenue_retention": retention.revenue_retention,
    "monthly_churn_rate": retention.churn_rates,
    "cohort_retention": retention.cohorts,
}


def close_period(warehouse: Warehouse, book: DataFrame, report_date: date) -> DataFrame:
    """Overwrite the book and the ``REPORTS``, committing once all are written. Return each table's row count."""
    with Release(warehouse) as release:
        stored_book = release.replace(warehouse.table(LAYER, BOOK), book).read()

        def write_report(name: str) -> None:
            release.replace(
                warehouse.table(LAYER, name), REPORTS[name](stored_book, report_date)
            )

        run_concurrently(
            warehouse.spark, *(partial(write_report, name) for name in REPORTS)
        )
    return union_all(
        warehouse.table(LAYER, name)
        .read()
        .agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in (BOOK, *REPORTS)
    )
