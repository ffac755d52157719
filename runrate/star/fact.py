"""The event fact table: a start event for every subscription, plus a cancellation event if it has ended.

Subscriptions are joined to the dimensions once, before being exploded into one or two events each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, explode, lit, when

from runrate.model import FCT_EVENTS
from runrate.operators.counted import COPIES, counted_left_join, expand_copies
from runrate.operators.frames import filter_not_null
from runrate.operators.joins import skew_aware_join
from runrate.operators.sizes import with_size_statistics
from runrate.star.dimensions import CUSTOMER_ATTRIBUTES, PLAN_ATTRIBUTES, with_amounts


def is_start_event() -> Column:
    """Return whether an event starts a subscription, with or without a trial."""
    return col("event_type").isin("new_subscription", "trial_conversion")


def arr_delta() -> Column:
    """Return the change in contracted ARR for an event, which is negative for a cancellation."""
    return when(is_start_event(), col("arr_amount")).otherwise(-col("arr_amount"))


def build_event_fact(
    staged: DataFrame, subscriptions: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build the event fact table from staged billing rows and the three dimensions.

    Events with no match in a dimension are kept, with null attributes. An event appears once for
    each combination of matching dimension rows, so duplicate keys cause join fan-out.
    """
    return expand_copies(build_counted_events(staged, subscriptions, customers, plans))


def build_counted_events(
    staged: DataFrame, subscriptions: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build the fact table in counted form. An id staged n times has n^2 start events, represented here by n rows."""
    df = _join_subscription_dimension(with_amounts(staged), subscriptions)
    df = _join_dimensions(df, customers, plans, probe=staged)
    return build_lifecycle_events(
        df.withColumn("country_code", coalesce("country_code", "own_country"))
    )


def build_events_from_unique_subscriptions(
    priced: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build fact rows from priced subscriptions with unique ids, skipping the subscription dimension join."""
    return expand_copies(
        build_lifecycle_events(_join_dimensions(priced, customers, plans, probe=priced))
    )


def build_lifecycle_events(priced: DataFrame) -> DataFrame:
    """Explode each priced row into a start event and, if cancelled, a cancellation event.

    Uses the ``had_trial`` and ``was_cancelled`` columns if present, and otherwise infers them from
    the dates. Dimension attributes and ``copies`` pass through where present.
    """

    def get_flag(flag_col: str, date_col: str) -> Column:
        return (
            col(flag_col) if flag_col in priced.columns else col(date_col).isNotNull()
        )

    is_cancellation = col("_ends")
    cancel_flags = when(
        get_flag("was_cancelled", "cancelled_date"), lit([False, True])
    ).otherwise(lit([False]))
    start_type = when(
        get_flag("had_trial", "trial_end_date"), "trial_conversion"
    ).otherwise("new_subscription")
    events = priced.withColumn("_ends", explode(cancel_flags)).withColumns(
        {
            "event_id": concat(
                "subscription_id", when(is_cancellation, "_cancel").otherwise("_new")
            ),
            "event_date": when(is_cancellation, col("cancelled_date")).otherwise(
                col("start_date")
            ),
            "event_type": when(is_cancellation, "cancellation").otherwise(start_type),
            "arr_amount": col("annual_price_usd"),
            "mrr_delta": when(is_cancellation, -col("mrr_amount")).otherwise(
                col("mrr_amount")
            ),
        }
    )
    available_columns = events.columns
    return events.select(
        *(name for name in (*FCT_EVENTS.columns, COPIES) if name in available_columns)
    )


def _join_subscription_dimension(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add each id's row count (``copies``) and maximum country code from the subscription dimension.

    A unique id with a null country does not affect the result, so only the other ids are joined.
    """
    id_counts = subscriptions.groupBy("subscription_id").agg(count("*").alias(COPIES))
    duplicate_ids = id_counts.where(col(COPIES) > 1)
    countries_by_id = filter_not_null(subscriptions, "country_code").groupBy(
        "subscription_id"
    )
    countries = countries_by_id.agg(F.max("country_code").alias("own_country"))
    joined = skew_aware_join(
        df, with_size_statistics(duplicate_ids), ["subscription_id"]
    )
    return skew_aware_join(
        joined, with_size_statistics(countries), ["subscription_id"], probe=df
    ).fillna({COPIES: 1})


def _join_dimensions(
    df: DataFrame, customers: DataFrame, plans: DataFrame, probe: DataFrame
) -> DataFrame:
    df = counted_left_join(
        df,
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
        ["customer_id"],
        probe=probe,
    )
    return counted_left_join(
        df, plans.select("plan_id", *PLAN_ATTRIBUTES), ["plan_id"], probe=probe
    )
