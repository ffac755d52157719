"""Input tables and their explicit schemas. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The columns of the three CSV extracts, in file order.
BILLING_COLUMNS = (
    "id",
    "customer_id",
    "plan_id",
    "status",
    "billing_cycle",
    "monthly_price_usd",
    "annual_price_usd",
    "start_date",
    "cancelled_date",
    "trial_start_date",
    "trial_end_date",
    "created_at",
    "updated_at",
)
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "country_code",
    "customer_segment",
    "industry",
    "created_at",
)
PLAN_COLUMNS = (
    "plan_id",
    "plan_name",
    "plan_tier",
    "plan_category",
    "base_monthly_price_usd",
    "base_annual_price_usd",
    "max_seats",
    "created_at",
)

# Typed change feed: one row each time a subscription's state is received.
FEED_SCHEMA = (
    "subscription_id string, user_id string, plan_code string, status string, billing_cycle string, "
    "annual_price_usd double, mrr_amount double, start_date date, cancelled_date date, "
    "country_code string, record_source string, load_dts timestamp_ntz"
)

# Invoices for prepaid terms and their refunds. ``term_end`` and ``unused_from`` are exclusive term end dates.
INVOICE_SCHEMA = (
    "invoice_id bigint, subscription_id string, customer_id string, plan_id string, "
    "issued_date date, term_start date, term_end date, amount_cents bigint"
)
REFUND_SCHEMA = "refund_id bigint, invoice_id bigint, refund_date date, unused_from date, amount_cents bigint"

LANDED_FILES_SCHEMA = "file_id bigint, file_name string, csv_text string"


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


INPUT_SCHEMAS = {
    "raw_billing_subscriptions": text_schema(BILLING_COLUMNS),
    "raw_billing_updates": text_schema(BILLING_COLUMNS),
    "raw_customers": text_schema(CUSTOMER_COLUMNS),
    "raw_customer_updates": text_schema(CUSTOMER_COLUMNS),
    "raw_plans": text_schema(PLAN_COLUMNS),
    "raw_plan_updates": text_schema(PLAN_COLUMNS),
    "billing_export_files": LANDED_FILES_SCHEMA,
    "billing_feed": FEED_SCHEMA,
    "billing_feed_delta": FEED_SCHEMA,
    "billing_invoices": INVOICE_SCHEMA,
    "billing_refunds": REFUND_SCHEMA,
}

# The inputs of the star schema: billing, customers, plans.
EXTRACTS = ("raw_billing_subscriptions", "raw_customers", "raw_plans")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw billing, customer and plan extracts, in that order."""
    return [read_input(spark, data_dir, name) for name in EXTRACTS]


def read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the initial and incremental batches of the change feed."""
    return [
        read_input(spark, data_dir, name)
        for name in ("billing_feed", "billing_feed_delta")
    ]
