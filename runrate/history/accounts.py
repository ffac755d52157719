"""Grouping of accounts linked by subscription transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from runrate.operators.components import connected_components
from runrate.operators.joins import skew_aware_join
from runrate.operators.sizes import with_size_statistics
from runrate.sources.scratch import materialize


def group_related_accounts(feed: DataFrame) -> DataFrame:
    """Return each account with its group id (the smallest account id in the group) and group size.

    A subscription is attributed to its anchor, the owner with the smallest id. Other owners are linked
    only to the anchor rather than pairwise, and the many never-transferred subscriptions produce no edges.
    """
    ownerships = feed.where(
        (col("subscription_id") != "") & (col("user_id") != "")
    ).select("subscription_id", "user_id")
    anchor = F.min("user_id").alias("anchor")
    has_moved = (F.min("user_id") != F.max("user_id")).alias("has_moved")
    subscriptions = materialize(
        ownerships.groupBy("subscription_id").agg(anchor, has_moved)
    )
    transfers = skew_aware_join(
        ownerships,
        with_size_statistics(subscriptions.where("has_moved")),
        ["subscription_id"],
        "inner",
    )
    components = connected_components(
        transfers.select(col("user_id").alias("a"), col("anchor").alias("b"))
    )

    accounts = materialize(
        subscriptions.groupBy(col("anchor").alias("user_id"))
        .agg(count("*").alias("subscriptions"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "full")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = accounts.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("subscriptions").alias("group_subscriptions"),
    )
    return skew_aware_join(accounts, groups, ["component"], "inner").drop(
        "component", "subscriptions"
    )
