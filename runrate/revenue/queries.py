"""Revenue reports over the extracts in ``data_dir``. Each report reads only the master tables it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.periods import REPORT_DATE
from runrate.revenue import (
    coverage,
    customers,
    dashboard,
    pricing,
    recognition,
    retention,
    standing,
)
from runrate.sources.inputs import read_extracts, read_input
from runrate.star.book import build_plan_master, read_book
from runrate.star.tables import Star


def arr_at_year_end(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the ARR of annual subscriptions active at each year end, by plan and country.

    Counts active subscriptions, whereas ``mart_arr`` counts starts. One row per 31 December, plan and country.
    """
    return standing.year_end_arr(
        read_book(spark, data_dir, customers=True), report_date
    )


def normalized_arr(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each plan's run-rate ARR across all billing cycles with its contracted ARR.

    Run-rate ARR is twelve times active MRR. One row per plan, including the difference caused by
    rounding MRR to cents.
    """
    return standing.run_rate(read_book(spark, data_dir), report_date)


def daily_mrr_balance(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return active subscriptions, customers, MRR and ARR for each calendar day.

    One row per day from the earliest start date through the report date, without gaps. A customer with
    multiple subscriptions is counted once.
    """
    return standing.compute_daily_balance(read_book(spark, data_dir), report_date)


def renewal_calendar(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the ARR due for renewal in each upcoming month and its prepaid but unearned portion.

    Used for renewal planning. One row per renewal month and segment, covering active annual
    subscriptions.
    """
    return standing.renewals(read_book(spark, data_dir, customers=True), report_date)


def deferred_revenue_schedule(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return monthly billings, recognized revenue and deferred revenue for annual subscriptions.

    A prepayment is a liability until it is recognized. One row per closed month. Every term uses the
    subscription's current annual price because the extract has no price history.
    """
    return recognition.deferred_revenue(read_book(spark, data_dir), report_date)


def billing_gaps_and_overlaps(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find and value the periods when an annual subscription was covered by no invoice or by multiple invoices.

    Gaps are unbilled revenue; overlaps are refunds due. One row per subscription and range of
    consecutive days with the same finding.
    """
    invoices_df, refunds_df = (
        read_input(spark, data_dir, name)
        for name in ("billing_invoices", "billing_refunds")
    )
    return coverage.find_gaps_and_overlaps(
        read_book(spark, data_dir),
        coverage.compute_paid_terms(invoices_df, refunds_df),
        report_date,
    )


def mrr_movements(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Break down monthly MRR changes into new, reactivation, expansion, contraction and churn.

    Movements are computed per customer, so replacing one subscription with another is not churn. One
    row per month; the five movements reconcile opening MRR to closing MRR.
    """
    return retention.movements(read_book(spark, data_dir), report_date)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return twelve-month net and gross MRR retention by month and segment.

    Net retention lets expansion offset losses; gross retention does not. One row per month and
    segment that had paying customers a year earlier.
    """
    return retention.revenue_retention(
        read_book(spark, data_dir, customers=True), report_date
    )


def monthly_churn_rate(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return monthly subscription and MRR churn rates by tier and billing cycle.

    Rates are relative to the start of the month. One row per month, tier and cycle with opening subscriptions.
    """
    return retention.churn_rates(read_book(spark, data_dir, plans=True), report_date)


def cohort_retention(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the retention triangle for subscription cohorts grouped by start month.

    Shows whether annual billing retains customers longer. One row per start month, billing type and
    age in months.
    """
    return retention.cohorts(read_book(spark, data_dir), report_date)


def top_customers_by_arr(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, top_n: int = 10
) -> DataFrame:
    """Return the top customers by contracted ARR in each country and segment.

    One row for each of the ``top_n`` customers, with their share of the group's ARR. Ties are broken by
    ascending customer ID.
    """
    return customers.get_top_customers_by_arr(
        read_book(spark, data_dir, customers=True), report_date, top_n
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank customers by MRR with cumulative shares to measure revenue concentration.

    One row per paying customer. Band A covers the first 80 percent of MRR, B the next 15 and C the
    rest.
    """
    return customers.compute_mrr_concentration(read_book(spark, data_dir), report_date)


def customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous active periods, to identify customer churn and reactivation.

    Overlapping and adjacent subscriptions are merged. One row per customer and period, with the gap
    since the previous period.
    """
    return customers.compute_active_periods(read_book(spark, data_dir))


def discount_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contract prices with list prices by plan and billing cycle.

    One row per plan and cycle with a positive list price: subscription counts below and above list
    price, the total discount and the exact median price.
    """
    return pricing.summarize_discounts(
        read_book(spark, data_dir),
        build_plan_master(read_input(spark, data_dir, "raw_plans")),
    )


def arr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR and ARR from subscription starts, with year-to-date totals and year-over-year growth.

    Provides the revenue dashboard's time series. One row per month and tier in the revenue summary.
    """
    return dashboard.compute_revenue_trend(
        Star(*read_extracts(spark, data_dir)).mart_revenue_summary
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of MRR and ARR from subscription starts by year, tier, category, country and segment.

    The counts and averages are non-additive, so every subtotal is precomputed. One row per cube cell;
    ``total_mask`` distinguishes a rolled-up dimension from a null value.
    """
    return dashboard.build_revenue_cube(
        Star(*read_extracts(spark, data_dir)).fct_subscription_events
    )
