"""Staging layer: parse the all-string extracts into typed columns. No rows are dropped, even invalid ones."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from runrate.functions.billing import annualize
from runrate.functions.parsing import (
    parse_date,
    parse_price,
    parse_text,
    parse_time,
    parse_whole_number,
)


def stage_billing(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse the billing extract. A missing annual price defaults to 12 times the monthly price for any billing cycle.

    ``extra_columns`` are selected from the raw rows and passed through alongside the staged columns.
    """
    typed = raw.select(
        parse_text("id").alias("subscription_id"),
        *_parse_columns(
            parse_text, "customer_id", "plan_id", "status", "billing_cycle"
        ),
        *_parse_columns(parse_price, "monthly_price_usd", "annual_price_usd"),
        *_parse_columns(
            parse_date,
            "start_date",
            "cancelled_date",
            "trial_start_date",
            "trial_end_date",
        ),
        *extra_columns,
    )
    fallback = annualize(col("monthly_price_usd"))
    return typed.withColumn("annual_price_usd", coalesce("annual_price_usd", fallback))


def stage_billing_keeping_blanks(raw: DataFrame) -> DataFrame:
    """Stage the billing extract for compatibility with legacy exports that treated a blank date as present.

    Any non-null raw value flags a trial or a cancellation. The fact table then has many more
    conversions and cancellations, but the marts are unaffected.
    """
    return stage_billing(
        raw,
        raw["trial_end_date"].isNotNull().alias("had_trial"),
        raw["cancelled_date"].isNotNull().alias("was_cancelled"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """Parse the customer master into typed columns."""
    return raw.select(
        *_parse_columns(
            parse_text,
            "customer_id",
            "customer_name",
            "country_code",
            "customer_segment",
            "industry",
        ),
        *_parse_columns(parse_time, "created_at"),
    )


def stage_plans(raw: DataFrame) -> DataFrame:
    """Parse the plan master into typed columns. Missing list prices stay null."""
    return raw.select(
        *_parse_columns(
            parse_text, "plan_id", "plan_name", "plan_tier", "plan_category"
        ),
        *_parse_columns(parse_price, "base_monthly_price_usd", "base_annual_price_usd"),
        *_parse_columns(parse_whole_number, "max_seats"),
        *_parse_columns(parse_time, "created_at"),
    )


def current_time() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all other warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_loaded_at(staged: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``loaded_at`` as a literal, so that a retried task writes identical rows."""
    return staged.withColumn(
        "loaded_at", lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )


def _parse_columns(parser: Callable[[str], Column], *column_names: str) -> list[Column]:
    return [parser(name).alias(name) for name in column_names]
