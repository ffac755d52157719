"""Estimates, projections and models on the input tables in ``data_dir``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.estimates import (
    annual_price,
    churn,
    clusters,
    plan_mix,
    projections,
    sketches,
)
from runrate.functions.periods import REPORT_DATE, last_closed_year
from runrate.sources.inputs import read_input
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse
from runrate.star.book import read_book
from runrate.star.dimensions import build_subscription_dimension
from runrate.star.staging import stage_billing

log = logging.getLogger(__name__)


def approx_customer_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store paying-account sketches per month and country, and estimate every rollup level from them.

    Distinct counts are not additive, but sketches can be merged. Returns one row per month and country,
    per year and country, and per year, plus a grand total. The typical error is below one percent.
    """
    sketches_df = sketches.paying_account_sketches(
        read_input(spark, data_dir, "billing_feed")
    )
    snapshot = (
        Warehouse(spark, warehouse)
        .table("mart", "paying_account_sketches")
        .replace(sketches_df)
    )
    return sketches.estimate_account_counts(snapshot.read())


def approx_mrr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of subscription MRR per start year and billing cycle.

    A few large contracts skew the mean. Returns one row per year and cycle. Each estimate is an
    observed amount with a rank error of at most 0.05 percent.
    """
    staged_df = stage_billing(read_input(spark, data_dir, "raw_billing_subscriptions"))
    return sketches.estimate_mrr_quantiles(build_subscription_dimension(staged_df))


def survival_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate subscription survival by tenure in days, treating live subscriptions as censored.

    Uses the Kaplan-Meier estimator. Returns one row per segment, billing type and tenure at which a
    subscription ended.
    """
    return projections.survival(read_book(spark, data_dir, customers=True), report_date)


def mrr_forecast(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast twelve months of month-end MRR per tier and country from the trend of the last two years.

    Uses a least-squares line, floored at zero, as a planning baseline. Returns one row per tier, country
    and forecast month.
    """
    return projections.linear_forecast(
        read_book(spark, data_dir, customers=True, plans=True), report_date
    )


def plan_mix_projection(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Project the plan mix of current subscriptions over the next two years.

    Applies the observed monthly transition rates and assumes no new subscriptions. Returns one row per
    projected month and plan, with ``cancelled`` as an additional state.
    """
    return plan_mix.project_plan_mix(
        plan_mix.count_transitions(
            read_input(spark, data_dir, "billing_feed"), report_date
        )
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Score the last closed year with a churn model trained on the prior year, and store evaluation metrics.

    Helps prioritise retention outreach. Returns one row per subscription live at the start of the
    scored year. ROC AUC is written to ``quality/churn_model_metrics``.
    """
    store = Warehouse(spark, warehouse)
    year = last_closed_year(report_date)
    subscriptions_df = materialize(
        read_book(spark, data_dir, customers=True, plans=True)
    )
    model = churn.fit(churn.build_labelled_examples(subscriptions_df, year - 1))
    scored_df = (
        store.table("mart", "churn_scores")
        .replace(
            churn.score(model, churn.build_labelled_examples(subscriptions_df, year))
        )
        .read()
    )
    metrics_df = (
        store.table("quality", "churn_model_metrics")
        .replace(churn.evaluate(scored_df))
        .read()
    )
    log.info("churn model on %d: %s", year, metrics_df.first().asDict())
    return scored_df


def annual_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every annual subscription's price from its plan and monthly price, out of sample.

    Annual plans are discounted, so the fallback of 12 times the monthly price overstates ARR. Returns
    one row per annual subscription with a positive monthly price.
    """
    billing_df = read_input(spark, data_dir, "raw_billing_subscriptions")
    return annual_price.predict(annual_price.annual_subscriptions(billing_df))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters by subscription count, spend, annual billing share and cancellation rate.

    Provides a behavioural segmentation to complement the sales segments. Returns one row per customer,
    including the four features.
    """
    return clusters.assign_clusters(
        clusters.customer_features(read_book(spark, data_dir))
    )
