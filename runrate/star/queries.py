"""Jobs that each build, write and return one star schema table from the input tables in ``data_dir``.

``warehouse`` is the storage location for tables. If omitted, the job uses an empty temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate import model
from runrate.operators.counted import expand_copies
from runrate.sources.inputs import read_extracts, read_input
from runrate.sources.warehouse import Warehouse
from runrate.star import book, dimensions, fact, maintenance, marts, staging
from runrate.star.tables import Star


def stg_billing_subscriptions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse the billing extract into typed columns, defaulting missing annual prices to 12 times the monthly price.

    This is the source for all downstream tables. One row per raw row, including duplicates; blank or
    unparseable values become null. The stored table also includes the load timestamp.
    """
    staged = staging.stage_billing(
        read_input(spark, data_dir, "raw_billing_subscriptions")
    )
    return _store_staged(Warehouse(spark, warehouse), model.STG_BILLING, staged)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the customer master and publish the customer dimension.

    Provides the country and segment for events. One row per raw row: duplicate IDs are retained so that
    the data quality checks can detect them.
    """
    store = Warehouse(spark, warehouse)
    staged = staging.stage_customers(read_input(spark, data_dir, "raw_customers"))
    staged = _store_staged(store, model.STG_CUSTOMERS, staged)
    return (
        store.declared(model.DIM_CUSTOMERS)
        .replace(dimensions.build_customer_dimension(staged))
        .read()
    )


def dim_plans(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the plan master, publish the plan dimension and return the staged plans with all typed columns.

    Provides the tier and category for events. One row per raw row; the stored dimension omits seat limits
    and timestamps.
    """
    store = Warehouse(spark, warehouse)
    staged = _store_staged(
        store,
        model.STG_PLANS,
        staging.stage_plans(read_input(spark, data_dir, "raw_plans")),
    )
    store.declared(model.DIM_PLANS).replace(dimensions.build_plan_dimension(staged))
    return staged


def dim_subscriptions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the subscription dimension, with monthly and annual prices normalized to MRR.

    One row per staged row. Only annual subscriptions keep an annual price. The country is null, since
    the billing extract has none; see ``dim_subscriptions_country``.
    """
    staged = staging.stage_billing(
        read_input(spark, data_dir, "raw_billing_subscriptions")
    )
    table = Warehouse(spark, warehouse).declared(model.DIM_SUBSCRIPTIONS)
    return table.replace(dimensions.build_subscription_dimension(staged)).read()


def dim_subscriptions_country(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the subscription dimension, enriched with the country from the customer master.

    Lets consumers slice subscriptions by country without a join. One row per staged row: customers are
    deduplicated to the record that sorts highest per ID, so the join cannot fan out.
    """
    staged = staging.stage_billing(
        read_input(spark, data_dir, "raw_billing_subscriptions")
    )
    customer_master = book.build_customer_master(
        read_input(spark, data_dir, "raw_customers")
    )
    enriched = dimensions.with_countries(
        dimensions.build_subscription_dimension(staged), customer_master
    )
    return (
        Warehouse(spark, warehouse)
        .declared(model.DIM_SUBSCRIPTIONS)
        .replace(enriched)
        .read()
    )


def fct_subscription_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the start and cancellation events with their amounts and attributes, partitioned by month.

    The marts aggregate this table. One row per event and combination of matching dimension rows, so
    duplicate join keys cause fan-out; unmatched events are retained with null attributes.
    """
    events = expand_copies(
        Star(*read_extracts(spark, data_dir)).fct_subscription_events
    )
    return Warehouse(spark, warehouse).declared(model.FCT_EVENTS).replace(events).read()


def fct_events_keep_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the events as in legacy exports, which treated a blank date as present.

    Used for row-level reconciliation with those exports. Nearly every subscription gets a trial conversion
    and an undated cancellation, but both marts match those built from the standard fact table.
    """
    billing, customers, plans = read_extracts(spark, data_dir)
    star = Star(billing, customers, plans)
    staged = staging.stage_billing_keeping_blanks(billing)
    return fact.build_event_fact(
        staged,
        dimensions.build_subscription_dimension(staged),
        star.dim_customers,
        star.dim_plans,
    )


def mart_arr(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the ARR of annual subscriptions by start year, plan and country.

    Shows the new annual business booked each year. One row per year, plan and country. Only start events
    are counted, so later cancellations do not reduce the totals.
    """
    star = Star(*read_extracts(spark, data_dir))
    return (
        Warehouse(spark, warehouse)
        .declared(model.MART_ARR)
        .replace(star.mart_arr)
        .read()
    )


def mart_revenue_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish new MRR and ARR by month, tier, category, country and segment.

    Feeds the revenue dashboard and covers every billing cycle. One row per combination that has
    start events.
    """
    star = Star(*read_extracts(spark, data_dir))
    return (
        Warehouse(spark, warehouse)
        .declared(model.MART_REVENUE)
        .replace(star.mart_revenue_summary)
        .read()
    )


def mart_mrr(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the monthly MRR movement and closing balance by plan and country, along with ARR.

    Unlike the other two marts, this one nets cancellations against starts. One row per month, plan and
    country with events; undated events get a separate row and are excluded from balances.
    """
    events = Star(*read_extracts(spark, data_dir)).fct_subscription_events
    return (
        Warehouse(spark, warehouse)
        .table("mart", "mart_mrr")
        .replace(marts.build_mrr_mart(events))
        .read()
    )


def subscription_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each subscription, enriched with customer and plan attributes.

    The revenue reports build on this to avoid double counting: subscriptions are deduplicated by latest
    ``updated_at``, and each master table has one row per ID.
    """
    return book.subscription_book(*read_extracts(spark, data_dir))


def dim_subscriptions_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert two billing extracts into the SCD type 1 dimension and return the result of the second upsert.

    Newer states overwrite older ones; stale records are ignored. One row per subscription,
    marked as inserted, updated or kept.
    """
    store = Warehouse(spark, warehouse)
    maintenance.merge_subscriptions(
        store, read_input(spark, data_dir, "raw_billing_subscriptions")
    )
    return maintenance.merge_subscriptions(
        store, read_input(spark, data_dir, "raw_billing_updates")
    ).drop("had_trial")


def dim_customers_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the customer dimension, upsert the next delivery and return each row with its change type.

    Updates with a missing or duplicate ID are quarantined because they are ambiguous. One row
    per stored row, marked as inserted, updated or kept.
    """
    store = Warehouse(spark, warehouse)
    staged = staging.stage_customers(read_input(spark, data_dir, "raw_customers"))
    table = store.declared(model.DIM_CUSTOMERS)
    table.replace(dimensions.build_customer_dimension(staged))
    changes = maintenance.merge_customers(
        store, read_input(spark, data_dir, "raw_customer_updates")
    )
    return maintenance.with_change_types(table.read(), changes, "customer_id")


def fct_country_backfill(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the fact table and backfill its missing countries from late-arriving customer records.

    Customers often appear in the master after their first bill. Only month partitions with a backfilled country
    are rewritten. Returns one row per event that had no country, indicating whether it is now resolved.
    """
    store = Warehouse(spark, warehouse)
    events = expand_copies(
        Star(*read_extracts(spark, data_dir)).fct_subscription_events
    )
    store.declared(model.FCT_EVENTS).replace(events)
    return maintenance.backfill_countries(
        store, read_input(spark, data_dir, "raw_customer_updates")
    )


def _store_staged(
    warehouse: Warehouse, table_model: model.TableModel, staged: DataFrame
) -> DataFrame:
    timestamped = staging.with_loaded_at(staged, staging.current_time())
    return warehouse.declared(table_model).replace(timestamped).read().drop("loaded_at")
