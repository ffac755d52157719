"""Utilities for managing the Python worker processes that Spark reuses across tasks."""

import ctypes
import os
import sys
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from runrate.session import is_local

_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship it with ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise idle workers stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(0)
