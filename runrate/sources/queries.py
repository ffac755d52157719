"""CSV ingestion and export queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.exports import get_exports
from runrate.sources.ingest import ingest_files
from runrate.sources.inputs import BILLING_COLUMNS, read_input
from runrate.sources.warehouse import Warehouse


def ingest_billing_csv(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse each landed billing file using its own header, and return all accepted and rejected lines.

    Storefronts may reorder or omit columns, and one malformed line must not fail the load.
    Valid records are written to the raw layer; malformed lines and empty files are quarantined.
    The result has one row per file and line.
    """
    files = read_input(spark, data_dir, "billing_export_files")
    records, rejects = ingest_files(Warehouse(spark, warehouse), files)
    lines = records.unionByName(rejects, allowMissingColumns=True)
    return lines.select("file_id", "line_no", "reject_reason", *BILLING_COLUMNS)


def export_customers_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    export_root: str | None = None,
) -> DataFrame:
    """Export the customer master as CSV and read it back. The only change is that empty strings become null.

    The round trip shows that commas, quotes, line breaks and leading or trailing spaces in names are
    preserved for downstream users. Returns one row per customer record, with all columns as strings.
    """
    exports = get_exports(Warehouse(spark, warehouse), export_root)
    customers = read_input(spark, data_dir, "raw_customers")
    exports.write("customers", customers)
    return exports.read("customers", customers.schema)
