"""Synthetic input record builders. Tests override only the relevant fields; the rest have valid defaults."""

import csv
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runrate.sources.inputs import INPUT_SCHEMAS, input_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def subscription(subscription_id: str | None = "s1", **values: str | None) -> dict:
    """Build a billing extract record."""
    return {
        "id": subscription_id,
        "customer_id": "c1",
        "plan_id": "pro",
        "status": "active",
        "billing_cycle": "monthly",
        "monthly_price_usd": "10.00",
        "annual_price_usd": "",
        "start_date": "2024-01-15",
        "cancelled_date": "",
        "trial_start_date": "",
        "trial_end_date": "",
        "created_at": "2024-01-15 09:00:00",
        "updated_at": "2024-01-15 09:00:00",
    } | values


def customer(customer_id: str | None = "c1", **values: str | None) -> dict:
    """Build a customer master record."""
    return {
        "customer_id": customer_id,
        "customer_name": "Example Ltd",
        "country_code": "US",
        "customer_segment": "SMB",
        "industry": "Software",
        "created_at": "2023-01-01 00:00:00",
    } | values


def plan(plan_id: str | None = "pro", **values: str | None) -> dict:
    """Build a plan master record."""
    return {
        "plan_id": plan_id,
        "plan_name": "Pro",
        "plan_tier": "Pro",
        "plan_category": "Sales-Assisted",
        "base_monthly_price_usd": "10.00",
        "base_annual_price_usd": "100.00",
        "max_seats": "20",
        "created_at": "2023-01-01 00:00:00",
    } | values


def state(
    subscription_id: str | None = "s1", at: str | None = "2024-01-15", **values: object
) -> dict:
    """Build a change feed record with ``load_dts`` parsed from the ISO timestamp ``at``."""
    return {
        "subscription_id": subscription_id,
        "user_id": "c1",
        "plan_code": "pro",
        "status": "active",
        "billing_cycle": "monthly",
        "annual_price_usd": None,
        "mrr_amount": 10.0,
        "start_date": date(2024, 1, 15),
        "cancelled_date": None,
        "country_code": "US",
        "record_source": "webhook",
        "load_dts": at and datetime.fromisoformat(at),
    } | values


def invoice(
    invoice_id: int, term_start: str, term_end: str, subscription_id: str = "s1"
) -> dict:
    """Build an invoice record covering the term from ``term_start`` up to ``term_end``."""
    term = {
        "term_start": date.fromisoformat(term_start),
        "term_end": date.fromisoformat(term_end),
    }
    return {
        "invoice_id": invoice_id,
        "subscription_id": subscription_id,
        "amount_cents": 10_000,
    } | term


def billing(spark: SparkSession, *records: dict) -> DataFrame:
    return _make_df(spark, "raw_billing_subscriptions", records)


def customers(spark: SparkSession, *records: dict) -> DataFrame:
    return _make_df(spark, "raw_customers", records)


def plans(spark: SparkSession, *records: dict) -> DataFrame:
    return _make_df(spark, "raw_plans", records)


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    return _make_df(spark, "billing_feed", records)


def landed(spark: SparkSession, *csv_texts: str) -> DataFrame:
    """Build a DataFrame of landed CSV files with the given contents and file IDs starting at 1."""
    return _make_df(spark, "billing_export_files", file_records(csv_texts))


def file_records(csv_texts: Sequence[str], first_id: int = 1) -> list[dict]:
    indexed_texts = enumerate(csv_texts, start=first_id)
    return [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "csv_text": text}
        for file_id, text in indexed_texts
    ]


def write_csv(path: Path, records: Sequence[dict]) -> str:
    """Write records as one CSV file with a header."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, list(records[0]))
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def write_file(directory: Path, table_name: str, records: Sequence[dict]) -> None:
    """Write records to a new Parquet file in the directory, using the input table's schema."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, records),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def write_inputs(
    directory: Path, tables: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Write every input table, split round-robin across ``files`` Parquet files. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        for file_index in range(files):
            write_file(
                Path(input_path(str(directory), name)),
                name,
                tables.get(name, [])[file_index::files],
            )
    return str(directory)


def _make_df(
    spark: SparkSession, table_name: str, records: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def _make_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(records),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )
