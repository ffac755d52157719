"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from runrate.errors import RefusedError
from runrate.session import is_local
from runrate.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that exists until the application exits."""
    return _get_scratch_root(spark).subfolder_until_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint,
    it also allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up after the ``with`` block so that a stream does not fill scratch storage."""
    with _get_scratch_root(rows.sparkSession).subfolder_for_block() as folder:
        yield _write_and_read(rows, folder)


def _get_scratch_root(spark: SparkSession) -> Folder:
    """Return the checkpoint directory. Only local sessions may fall back to the system temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RefusedError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Folder(spark, root)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
