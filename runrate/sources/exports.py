"""CSV exports at stable paths for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from runrate.errors import RefusedError
from runrate.sources.csv_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from runrate.sources.folders import Folder
from runrate.sources.warehouse import Warehouse

EXPORT_ROOT_SETTING = "spark.runrate.exportRoot"

# Export directories created by this process.
_created_folders: set[str] = set()


class Exports:
    """CSV exports with headers, stored in one directory per table at ``<root>/<name>``.

    Only exports created by this process are overwritten. A pre-existing directory is never modified,
    since it may contain unrelated data: the export fails until its owner removes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def path(self, name: str) -> str:
        """Return the export path for a table."""
        return f"{self._root.path}/{name}"

    def require_free(self, *names: str) -> None:
        """Raise ``RefusedError`` if any of these tables' paths exists and was not created by this process."""
        conflicting_paths = [
            self.path(name)
            for name in names
            if self.path(name) not in _created_folders and self._root.holds(name)
        ]
        if conflicting_paths:
            raise RefusedError(
                f"remove the earlier exports, or choose another root: {', '.join(conflicting_paths)}"
            )

    def write(self, name: str, df: DataFrame) -> str:
        """Export a DataFrame and return the output path. An empty DataFrame produces a header-only file."""
        self.require_free(name)
        path = self.path(name)
        df.write.options(**CSV_WRITE_OPTIONS).csv(
            path, mode="overwrite" if path in _created_folders else "error"
        )
        _created_folders.add(path)
        return path

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Recursively read all files under a table's path. A header/schema mismatch is an error."""
        return self.spark.read.options(**CSV_READ_OPTIONS).csv(
            self.path(name), schema, recursiveFileLookup=True
        )

    def header(self, name: str) -> str:
        """Return the header line from one of a table's exported files."""
        lines_df = self.spark.read.text(self.path(name), recursiveFileLookup=True)
        return lines_df.where(col("_metadata.file_block_start") == 0).first().value


def get_exports(warehouse: Warehouse, root: str | None = None) -> Exports:
    """Return the exports under ``root``, defaulting to the Spark setting, then a per-application warehouse path."""
    spark = warehouse.spark
    default_root = f"{warehouse.location}/export/{spark.sparkContext.applicationId}"
    return Exports(spark, root or spark.conf.get(EXPORT_ROOT_SETTING, default_root))
