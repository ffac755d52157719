"""One-year subscription churn model, trained on one year and evaluated on the next."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, floor, lit, log2

from runrate.functions.billing import is_live
from runrate.functions.money import safe_ratio
from runrate.operators.counted import COPIES, count_by
from runrate.sources.literals import create_literal_df
from runrate.sources.scratch import materialize

ATTRIBUTES = (
    "billing_cycle",
    "had_trial",
    "country_code",
    "customer_segment",
    "plan_tier",
    "plan_category",
)
FEATURES = (*ATTRIBUTES, "tenure_band", "mrr_band")

# Feature hashing fixes the model size regardless of cardinality and gives unseen values a weight near 0.
NUM_HASHED_FEATURES = 2**12
# L2 penalty on the standardised features, which lets the fit converge in about twenty iterations.
RIDGE_PENALTY = 0.02
# Round scores so that they do not depend on task completion order.
SCORE_DECIMALS = 5


def build_labelled_examples(subscriptions_df: DataFrame, year: int) -> DataFrame:
    """Return subscriptions live at the start of ``year`` with point-in-time features and that year's churn label."""
    as_of_date = date(year - 1, 12, 31)
    return subscriptions_df.where(is_live(as_of_date)).select(
        "subscription_id",
        *ATTRIBUTES,
        floor(log2(datediff(lit(as_of_date), "start_date") / 30 + 1)).alias(
            "tenure_band"
        ),
        floor(log2("mrr_amount")).alias("mrr_band"),
        F.year("cancelled_date").eqNullSafe(year).alias("churned"),
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical examples into weighted rows to reduce the optimizer's input.

    One featureless example per class is added as a prior on the base rate, so a model can be
    fitted even when the training data contains only one class.
    """
    prior_df = create_literal_df(
        train_df.sparkSession,
        [(False, 1), (True, 1)],
        f"churned boolean, {COPIES} bigint",
    )
    weighted_df = count_by(train_df, *FEATURES, "churned").unionByName(
        prior_df, allowMissingColumns=True
    )
    weighted_df = materialize(
        weighted_df.withColumn("label", col("churned").cast("double"))
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(weightCol=COPIES, regParam=RIDGE_PENALTY, tol=1e-4)
    return PipelineModel([hasher, regression.fit(hasher.transform(weighted_df))])


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return ``churn_probability`` and the actual label for each row from ``build_labelled_examples``."""
    probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    return model.transform(examples_df).select(
        "subscription_id", "churned", probability.alias("churn_probability")
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics. The window holds only one row per rounded score."""
    churned = col("churned")
    retained = col("stayed")
    score_counts_df = scored_df.groupBy("churn_probability").agg(
        count_if(churned).alias("churned"), count_if(~churned).alias("stayed")
    )
    negatives_below = (
        F.sum(retained).over(Window.orderBy("churn_probability")) - retained / 2
    )
    total_count = F.sum(churned + retained)
    return score_counts_df.withColumn("outranked", negatives_below).agg(
        total_count.alias("subscriptions"),
        safe_ratio(
            F.sum(churned * col("outranked")),
            F.sum(churned).cast("double") * F.sum(retained),
        ).alias("roc_auc"),
        safe_ratio(F.sum(churned), total_count).alias("churned_share"),
        safe_ratio(
            F.sum((churned + retained) * col("churn_probability")), total_count
        ).alias("mean_probability"),
    )
