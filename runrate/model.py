"""Star schema definitions: columns, keys, accepted values and measure additivity.

Jobs read each table's layer and partitioning from here, and the audits in ``runrate.quality``
validate the data against the remaining properties.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from runrate.functions.money import MONEY, TOTAL

# Accepted values for the categorical columns.
STATUSES = ("active", "cancelled")
BILLING_CYCLES = ("monthly", "annual")
SEGMENTS = ("SMB", "Mid-Market", "Enterprise")
TIERS = ("Starter", "Pro", "Enterprise")
CATEGORIES = ("Self-Service", "Sales-Assisted")
EVENT_TYPES = ("new_subscription", "cancellation", "trial_conversion", "plan_upgrade")


@dataclass(frozen=True)
class TableModel:
    """The data contract for a table."""

    name: str
    layer: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    partition_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    additive: tuple[str, ...] = ()
    non_additive: tuple[str, ...] = ()


STG_BILLING = TableModel(
    name="stg_billing_subscriptions",
    layer="staging",
    columns={
        "subscription_id": "string",
        "customer_id": "string",
        "plan_id": "string",
        "status": "string",
        "billing_cycle": "string",
        "monthly_price_usd": MONEY,
        "annual_price_usd": MONEY,
        "start_date": "date",
        "cancelled_date": "date",
        "trial_start_date": "date",
        "trial_end_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("subscription_id",),
    domains={"status": STATUSES, "billing_cycle": BILLING_CYCLES},
)

STG_CUSTOMERS = TableModel(
    name="stg_customers",
    layer="staging",
    columns={
        "customer_id": "string",
        "customer_name": "string",
        "country_code": "string",
        "customer_segment": "string",
        "industry": "string",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("customer_id",),
)

STG_PLANS = TableModel(
    name="stg_plans",
    layer="staging",
    columns={
        "plan_id": "string",
        "plan_name": "string",
        "plan_tier": "string",
        "plan_category": "string",
        "base_monthly_price_usd": MONEY,
        "base_annual_price_usd": MONEY,
        "max_seats": "int",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("plan_id",),
)

DIM_SUBSCRIPTIONS = TableModel(
    name="dim_subscriptions",
    layer="dimensions",
    columns={
        "subscription_id": "string",
        "customer_id": "string",
        "plan_id": "string",
        "status": "string",
        "billing_cycle": "string",
        "annual_price_usd": MONEY,
        "mrr_amount": MONEY,
        "start_date": "date",
        "cancelled_date": "date",
        "country_code": "string",
    },
    primary_key=("subscription_id",),
    additive=("mrr_amount",),
)

DIM_CUSTOMERS = TableModel(
    name="dim_customers",
    layer="dimensions",
    columns={
        name: data_type
        for name, data_type in STG_CUSTOMERS.columns.items()
        if name != "loaded_at"
    },
    primary_key=("customer_id",),
    domains={"customer_segment": SEGMENTS},
)

DIM_PLANS = TableModel(
    name="dim_plans",
    layer="dimensions",
    columns={
        name: data_type
        for name, data_type in STG_PLANS.columns.items()
        if name not in ("max_seats", "created_at", "loaded_at")
    },
    primary_key=("plan_id",),
    domains={"plan_tier": TIERS, "plan_category": CATEGORIES},
)

FCT_EVENTS = TableModel(
    name="fct_subscription_events",
    layer="core",
    columns={
        "event_id": "string",
        "subscription_id": "string",
        "customer_id": "string",
        "plan_id": "string",
        "event_date": "date",
        "event_type": "string",
        "billing_cycle": "string",
        "mrr_amount": MONEY,
        "arr_amount": MONEY,
        "mrr_delta": MONEY,
        "country_code": "string",
        "customer_segment": "string",
        "plan_tier": "string",
        "plan_category": "string",
    },
    primary_key=("event_id",),
    partition_key="event_date",
    foreign_keys={
        "customer_id": DIM_CUSTOMERS.name,
        "plan_id": DIM_PLANS.name,
        "subscription_id": DIM_SUBSCRIPTIONS.name,
    },
    domains={"event_type": EVENT_TYPES},
    additive=("mrr_amount", "arr_amount", "mrr_delta"),
)

MART_ARR = TableModel(
    name="mart_arr",
    layer="mart",
    columns={
        "year_key": "string",
        "plan_id": "string",
        "country_code": "string",
        "active_subscription_count": "bigint",
        "total_arr_usd": TOTAL,
        "avg_arr_per_subscription_usd": MONEY,
        "snapshot_date": "date",
    },
    primary_key=("year_key", "plan_id", "country_code"),
    additive=("active_subscription_count", "total_arr_usd"),
    non_additive=("avg_arr_per_subscription_usd",),
)

MART_REVENUE = TableModel(
    name="mart_revenue_summary",
    layer="mart",
    columns={
        "year_key": "string",
        "month_key": "string",
        "plan_tier": "string",
        "plan_category": "string",
        "country_code": "string",
        "customer_segment": "string",
        "active_subscriptions": "bigint",
        "total_mrr_usd": TOTAL,
        "total_arr_usd": TOTAL,
    },
    primary_key=(
        "year_key",
        "month_key",
        "plan_tier",
        "country_code",
        "customer_segment",
    ),
    additive=("active_subscriptions", "total_mrr_usd", "total_arr_usd"),
)

# In build order: each table comes after its upstream dependencies.
STAR_TABLES = (
    STG_BILLING,
    STG_CUSTOMERS,
    STG_PLANS,
    DIM_SUBSCRIPTIONS,
    DIM_CUSTOMERS,
    DIM_PLANS,
    FCT_EVENTS,
    MART_ARR,
    MART_REVENUE,
)
