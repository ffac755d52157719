"""K-means clustering of customers by purchasing, billing and cancellation behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from runrate.functions.billing import is_annual
from runrate.functions.money import safe_ratio, total
from runrate.operators.frames import filter_not_null
from runrate.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("log_subscriptions", "log_mrr", "annual_share", "cancelled_share")


def customer_features(subscriptions_df: DataFrame) -> DataFrame:
    """Compute each customer's features from all their subscriptions, live or not."""
    subscription_count = count("*")
    mrr = col("mrr_amount")
    return (
        filter_not_null(subscriptions_df, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.log(subscription_count).alias("log_subscriptions"),
            log1p(total(when(mrr > 0, mrr))).alias("log_mrr"),
            safe_ratio(count_if(is_annual()), subscription_count).alias("annual_share"),
            safe_ratio(count("cancelled_date"), subscription_count).alias(
                "cancelled_share"
            ),
        )
    )


def assign_clusters(
    customers_df: DataFrame, k: int = 5, seed: int = 7, most_rounds: int = 100
) -> DataFrame:
    """Add ``cluster_no`` using k-means. Features are standardised first to weight them equally.

    Logs a convergence warning if the fit reaches the limit of ``most_rounds`` iterations.
    """
    customers_df = materialize(customers_df)
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster_no", lit(0))
    features_df = customers_df.withColumn(
        "point", array_to_vector(_standardise_features(customers_df))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k,
        seed=seed,
        tol=1e-2,
        solver="row",
        featuresCol="point",
        predictionCol="cluster_no",
    )
    model = kmeans.setMaxIter(most_rounds).fit(features_df)
    if model.summary.numIter >= most_rounds:
        log.warning(
            "the customer clusters may not have settled in %d rounds", most_rounds
        )
    return model.transform(features_df).drop("point")


def _standardise_features(customers_df: DataFrame) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    feature_stats = customers_df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.max(name) > F.min(name))
            for name in FEATURES
        )
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                FEATURES, feature_stats, strict=True
            )
        )
    )
