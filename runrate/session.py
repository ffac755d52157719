"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. A shared class loader lets sessions reuse compiled generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Spark's defaults suit object stores. Listing directories and opening files is much faster on local disk.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    If ``master`` is omitted, ``spark-submit`` determines it. No credentials are set here: the
    file system connectors read them from the environment.
    """
    builder = SparkSession.builder.appName("runrate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        for key, value in LOCAL_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
