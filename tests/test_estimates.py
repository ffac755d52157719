"""Test sketches against exact results and models against held-out data."""

import numpy as np
import pytest

from runrate.definitions import load_definition
from runrate.estimates import annual_price, churn, clusters, plan_mix, queries, sketches
from runrate.sources.inputs import read_input
from runrate.sources.literals import create_literal_df
from runrate.star.book import subscription_book
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.records import (
    billing,
    customer,
    customers,
    plan,
    plans,
    subscription,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_customer_counts_are_within_tolerance_at_every_level(spark, data):
    estimated = collect_rows(queries.approx_customer_counts(spark, data))
    exact = collect_rows(run_sql(load_definition("exact_customer_counts"), data))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    amounts_sql = load_definition("sorted_mrr_amounts")
    groups = {
        (year, cycle): amounts
        for year, cycle, amounts in collect_rows(run_sql(amounts_sql, data))
    }
    estimates = queries.approx_mrr_quantiles(spark, data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        sorted_amounts = groups[row.start_year, row.billing_cycle]
        assert (row.row_count, row.min_mrr, row.max_mrr) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(sorted_amounts, start=1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(sorted_amounts)) for rank in ranks)
                <= 0.005 * len(sorted_amounts) + 1
            )


def test_churn_model_meets_auc_threshold_on_holdout_year_and_records_metric(
    spark, warehouse, medium_data
):
    scored_df = queries.churn_risk_model(spark, medium_data, warehouse.location)
    assert_same_rows(
        scored_df.drop("churn_probability"),
        run_sql(load_definition("churn_outcomes"), medium_data),
    )

    pdf = scored_df.toPandas()
    scores = pdf.churn_probability.to_numpy()
    roc_auc = (np.sign(scores[pdf.churned, None] - scores[~pdf.churned]).mean() + 1) / 2
    assert roc_auc >= 0.6
    assert scores.mean() == pytest.approx(pdf.churned.mean(), abs=0.05)
    assert warehouse.table(
        "quality", "churn_model_metrics"
    ).read().first().roc_auc == pytest.approx(roc_auc)


def test_churn_scoring_avoids_target_leakage_and_handles_unseen_values(spark):
    def get_scores(cancelled_date):
        raw_df = billing(
            spark,
            subscription("left", start_date="2022-01-01", cancelled_date="2023-05-01"),
            subscription("old", start_date="2020-01-01", cancelled_date=cancelled_date),
            subscription(
                "odd",
                start_date="2023-12-31",
                billing_cycle="weekly",
                monthly_price_usd="-1",
                plan_id="",
            ),
        )
        book_df = subscription_book(
            raw_df, customers(spark, customer()), plans(spark, plan())
        )
        return collect_rows(
            churn.score(
                churn.fit(churn.build_labelled_examples(book_df, 2023)),
                churn.build_labelled_examples(book_df, 2024),
            ).drop("churned")
        )

    baseline_scores = get_scores("")
    assert [key for key, probability in baseline_scores if 0 < probability < 1] == [
        "odd",
        "old",
    ]
    assert get_scores("2024-06-01") == baseline_scores


def test_annual_price_model_halves_error_of_annualized_monthly_price(
    spark, medium_data
):
    pdf = queries.annual_price_model(spark, medium_data).toPandas()
    assert (
        np.isfinite(pdf.predicted_annual_usd) & (pdf.predicted_annual_usd > 0)
    ).all()
    known_prices = pdf.known_annual_usd.astype(float).where(lambda price: price > 0)
    model_error, fallback_error = (
        ((estimate.astype(float) - known_prices).abs() / known_prices).median()
        for estimate in (pdf.predicted_annual_usd, pdf.fallback_annual_usd)
    )
    assert known_prices.count() >= 1000
    assert model_error <= fallback_error / 2


def test_annual_price_prediction_avoids_target_leakage(spark):
    def get_predictions(own_price):
        raw_df = billing(
            spark,
            subscription("own", billing_cycle="annual", annual_price_usd=own_price),
            subscription("other", billing_cycle="annual", annual_price_usd="100"),
            subscription("unplanned", billing_cycle="annual", plan_id=None),
        )
        predictions_df = annual_price.predict(annual_price.annual_subscriptions(raw_df))
        return dict(
            collect_rows(
                predictions_df.select("subscription_id", "predicted_annual_usd")
            )
        )

    low_price_predictions = get_predictions("1")
    high_price_predictions = get_predictions("9000")
    assert low_price_predictions["own"] == high_price_predictions["own"]
    assert 0 < low_price_predictions["unplanned"] < high_price_predictions["unplanned"]


def test_five_clusters_explain_most_customer_feature_variance(spark, medium_data):
    result_df = queries.customer_clusters(spark, medium_data)
    assert_same_rows(
        result_df.drop("cluster_no"),
        run_sql(load_definition("customer_features"), medium_data),
    )

    pdf = result_df.toPandas()
    features = pdf[list(clusters.FEATURES)].to_numpy()
    labels = pdf.cluster_no.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_customers_with_identical_features_share_one_cluster(spark):
    book_df = subscription_book(
        billing(spark, *(subscription(key, customer_id=key) for key in "abc"))
    )
    clustered_df = clusters.assign_clusters(clusters.customer_features(book_df))
    assert collect_rows(clustered_df.groupBy("cluster_no").count()) == [(0, 3)]


def test_clustering_logs_possible_non_convergence(spark, small_data, caplog):
    book_df = subscription_book(
        read_input(spark, small_data, "raw_billing_subscriptions")
    )
    clusters.assign_clusters(clusters.customer_features(book_df), most_rounds=1)
    assert "may not have settled" in caplog.text


def test_plan_mix_projects_ten_percent_monthly_churn_over_24_months(spark):
    transitions = [
        ("pro", "pro", 9, 100),
        ("pro", "cancelled", 1, 0),
        ("cancelled", "cancelled", 0, 5),
    ]
    schema = "state string, next_state string, moves long, subscriptions long"
    projected_df = plan_mix.project_plan_mix(
        create_literal_df(spark, transitions, schema)
    )
    expected = {(month, "pro"): 100 * 0.9**month for month in range(25)}
    expected |= {(month, "cancelled"): 105 - 100 * 0.9**month for month in range(25)}
    assert {
        (month, state): count for month, state, count in collect_rows(projected_df)
    } == pytest.approx(expected)
