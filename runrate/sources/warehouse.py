"""Versioned Parquet tables that can be overwritten safely during concurrent reads.

Overwriting a folder in place loses the table if the job fails, and cannot work when the new rows
are derived from the old ones. Instead, Spark writes every change to a new folder, and a small JSON
version record then lists the folders that make up the table::

    <warehouse>/<layer>/<table>/_versions/00000002.json
    <warehouse>/<layer>/<table>/v00000001-3fa85f64/event_date_month=2024-01/*.parquet
    <warehouse>/<layer>/<table>/v00000002-9c1d07be/event_date_month=2024-02/*.parquet

In a multi-table transaction, each table writes a proposed version record, and a single marker file
in ``<warehouse>/_releases`` then commits all the proposals atomically.

This module never deletes data; ``Table.unused_folders`` lists what a retention job may remove.
Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date
from pyspark.sql.types import StructType

from runrate.errors import RefusedError
from runrate.model import TableModel
from runrate.sources.folders import Folder
from runrate.sources.literals import create_empty_df
from runrate.sources.partitioning import Partitioning, partition_by_month, year_of
from runrate.sources.scratch import create_scratch_folder

_VERSIONS = "_versions"
_RELEASES = "_releases"
# Sentinel partition value for unpartitioned tables.
_UNPARTITIONED = ""
# The data vault is mostly hexadecimal hashes. Zstandard halves their size, while Snappy does not compress them.
_COMPRESSION = "zstd"

Partitions = Collection[str] | None


class Load(NamedTuple):
    """Identifies a batch or micro-batch. Tables track the last load per source to make writes idempotent.

    A full overwrite without a load clears the tracked loads of all sources.
    """

    source: str
    id: str


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 means that the table does not exist yet."""

    table: Table
    version: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    folders: list[str] = field(default_factory=list)
    loads: Mapping[str, str] = field(default_factory=dict)

    def partitions(self) -> set[str]:
        """Return the values of the partitions that contain data."""
        return {_parse_partition_value(name) for name in self.folders}

    def partition_value(self) -> Column:
        """Return an expression for each row's partition value."""
        return self.partitioning.value() if self.partitioning else lit(_UNPARTITIONED)

    def paths(self, partitions: Partitions = None) -> list[str]:
        """Return the paths of the data folders, which any Parquet reader can open."""
        selected = (
            name
            for name in self.folders
            if partitions is None or _parse_partition_value(name) in partitions
        )
        return [f"{self.table.path}/{name}" for name in selected]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions, or all by default. Later writes do not affect the returned DataFrame."""
        if self.version == 0:
            raise FileNotFoundError(f"no table has been published at {self.table.path}")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())
        paths = self.paths(partitions)
        if not paths:
            return create_empty_df(self.table.spark, schema)
        return self.table.spark.read.schema(schema).parquet(*paths)

    def columns_in_files(self) -> dict[str, str]:
        """Return the column names and types in the files' merged schema. Spark raises an error if they conflict."""
        return (
            dict(self.table.spark.read.parquet(*self.paths(), mergeSchema=True).dtypes)
            if self.folders
            else {}
        )

    def read_years(self, years: Collection[str]) -> DataFrame:
        """Read the given years from a table partitioned by month."""
        return self.read(
            {month for month in self.partitions() if year_of(month) in years}
        )

    def read_period(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read rows dated from ``first`` to ``last`` inclusive, pruning month partitions outside that range."""
        if self.version > 0 and self.partitioning is None:
            raise RefusedError(f"{self.table.path} is not stored by month")
        start_date = first.isoformat()
        end_date = last.isoformat()
        df = self.read(
            {
                month
                for month in self.partitions()
                if start_date[:7] <= month <= end_date[:7]
            }
        )
        return df.where(to_date(self.partitioning.column).between(start_date, end_date))


class Table:
    """A versioned Parquet table with atomic writes."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.partitioning = partitioning
        self._last_seen = Snapshot(self, partitioning=partitioning)

    def current(self) -> Snapshot:
        """Return the latest published snapshot. Version records are listed only until a snapshot is cached."""
        snapshot = self._last_seen
        if snapshot.version == 0:
            max_version = max(
                (
                    int(name[:8])
                    for name in self._folder.names(_VERSIONS)
                    if name[:8].isdigit()
                ),
                default=0,
            )
            snapshot = (
                self._published(max_version)
                or self._published(max_version - 1)
                or snapshot
            )
        while snapshot.version > 0 and (
            next_snapshot := self._published(snapshot.version + 1)
        ):
            snapshot = next_snapshot
        self._last_seen = snapshot
        return snapshot

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions of the current snapshot, or all by default."""
        return self.current().read(partitions)

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self.current().version > 0

    def has_files(self) -> bool:
        """Return whether the table has data files, which may be empty. Does not trigger a Spark job."""
        return bool(self.current().folders)

    def has_applied(self, load: Load | None) -> bool:
        """Return whether ``load`` is the most recently applied load from its source."""
        return load is not None and self.current().loads.get(load.source) == load.id

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``. Collects one value per month, regardless of row count."""
        snapshot = self.current()
        if not snapshot.partitioning:
            return {_UNPARTITIONED}
        return {
            partition
            for (partition,) in df.select(snapshot.partition_value())
            .distinct()
            .collect()
        }

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(
                Snapshot(self, 1, _get_column_types(schema), self.partitioning)
            )
        return self

    def add_columns(self, schema: StructType | str) -> None:
        """Add missing columns to the schema without rewriting files. They read as null for existing rows."""
        current = self.current()
        added = {
            name: dtype
            for name, dtype in _get_column_types(schema).items()
            if name not in current.columns
        }
        if added:
            self.publish(
                dataclasses.replace(
                    current,
                    version=current.version + 1,
                    columns=current.columns | added,
                )
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions = None,
        load: Load | None = None,
        *,
        arranged: bool = False,
    ) -> Snapshot:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Set ``arranged`` to skip the shuffle if ``df`` already follows the table's partitioning or was read from it.
        """
        if self.has_applied(load):
            return self.current()
        return self.publish(self.draft(df, partitions, load, arranged=arranged))

    def append(
        self, df: DataFrame, load: Load | None = None, *, arranged: bool = False
    ) -> Snapshot:
        """Append ``df`` to the table."""
        return self.replace(df, (), load, arranged=arranged)

    def draft(
        self,
        df: DataFrame,
        partitions: Partitions = None,
        load: Load | None = None,
        *,
        arranged: bool = False,
    ) -> Snapshot:
        """Write data files as ``replace`` does, and return an uncommitted snapshot for the caller to ``publish``."""
        current = self.current()
        if partitions is None or current.version == 0:
            base = Snapshot(self, 0, _get_column_types(df.schema), self.partitioning)
        elif _get_column_types(df.schema) == current.columns:
            retained_folders = [
                name
                for name in current.folders
                if _parse_partition_value(name) not in partitions
            ]
            base = dataclasses.replace(current, folders=retained_folders)
        else:
            raise RefusedError(
                f"{self.path} has the columns {current.columns}, but the rows have {dict(df.dtypes)}"
            )
        if base.partitioning and not arranged:
            df = base.partitioning.arrange(df)
        new_folders = self._write(
            df.select(*base.columns),
            f"v{current.version + 1:08d}-{uuid4().hex[:8]}",
            base,
        )
        loads = {**current.loads, load.source: load.id} if load else base.loads
        return dataclasses.replace(
            base,
            version=current.version + 1,
            folders=base.folders + new_folders,
            loads=loads,
        )

    def publish(self, snapshot: Snapshot, release_id: str | None = None) -> Snapshot:
        """Commit a draft now, or propose it for a release. Raises ``FileExistsError`` on a version conflict."""
        if self.current().version >= snapshot.version:
            raise FileExistsError(
                f"{self.path} has changed since version {snapshot.version} was drafted"
            )
        record = json.dumps(
            {name: value for name, value in vars(snapshot).items() if name != "table"}
        )
        if release_id:
            self._folder.create_text(
                f"{_proposals_path(snapshot.version)}/{release_id}", record
            )
        else:
            self._folder.create_text(_version_record_path(snapshot.version), record)
            self._last_seen = snapshot
        return snapshot

    def compact(self, max_folders: int = 1) -> set[str]:
        """Compact partitions that span more than ``max_folders`` folders, and return their partition values."""
        folder_counts = Counter(
            _parse_partition_value(name) for name in self.current().folders
        )
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }
        if fragmented:
            self.replace(self.read(fragmented), fragmented)
        return fragmented

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions and uncommitted writes."""
        used = set(self.current().folders)
        used_write_dirs = {name.partition("/")[0] for name in used}
        unused = []
        for write_dir in set(self._folder.names()) - used - {_VERSIONS}:
            unused += (
                set(self._partition_folders(write_dir)) - used
                if write_dir in used_write_dirs
                else [write_dir]
            )
        return [f"{self.path}/{name}" for name in sorted(unused)]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _published(self, version: int) -> Snapshot | None:
        if version < 1:
            return None
        record_path = _version_record_path(version)
        if not self._folder.holds(record_path):
            proposals = self._folder.names(_proposals_path(version))
            committed = [
                release_id
                for release_id in proposals
                if self._folder.holds(f"../../{_RELEASES}/{release_id}")
            ]
            if not committed:
                return None
            record_path = f"{_proposals_path(version)}/{committed[0]}"
        record = json.loads(self._folder.read_text(record_path))
        partitioning = record["partitioning"] and partition_by_month(
            record["partitioning"][0]
        )
        return Snapshot(
            self,
            version,
            record["columns"],
            partitioning,
            record["folders"],
            record["loads"],
        )

    def _write(self, df: DataFrame, write_dir: str, snapshot: Snapshot) -> list[str]:
        writer = df.write
        partitioning = snapshot.partitioning
        if partitioning:
            writer = df.withColumn(
                partitioning.name, partitioning.value()
            ).write.partitionBy(partitioning.name)
        writer.parquet(f"{self.path}/{write_dir}", compression=_COMPRESSION)
        return self._partition_folders(write_dir) if partitioning else [write_dir]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if "=" in name
        ]


class Release:
    """A multi-table transaction that commits atomically when the ``with`` block exits without an error."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._drafts: list[Snapshot] = []

    def __enter__(self) -> Release:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            release_id = uuid4().hex
            for draft in self._drafts:
                draft.table.publish(draft, release_id)
            Folder(self._warehouse.spark, self._warehouse.location).create_text(
                f"{_RELEASES}/{release_id}", ""
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions = None,
        load: Load | None = None,
        *,
        arranged: bool = False,
    ) -> Snapshot:
        """Stage a table overwrite. Until the release commits, it is visible only through the returned snapshot."""
        draft = table.draft(df, partitions, load, arranged=arranged)
        self._drafts.append(draft)
        return draft


class Warehouse:
    """The layers and tables under one root location, which defaults to a new empty scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else create_scratch_folder(spark)
        )

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, f"{self.location}/{layer}/{name}", partitioning)

    def declared(self, model: TableModel) -> Table:
        """Return the star schema table with the layer, name and partitioning declared by ``model``."""
        return self.table(
            model.layer,
            model.name,
            partition_by_month(model.partition_key) if model.partition_key else None,
        )

    def tables_in(self, layer: str) -> list[Table]:
        """List the published tables in a layer."""
        tables = [
            self.table(layer, name)
            for name in Folder(self.spark, self.location).names(layer)
        ]
        return [table for table in tables if table.exists()]


def _version_record_path(version: int) -> str:
    return f"{_VERSIONS}/{version:08d}.json"


def _proposals_path(version: int) -> str:
    return f"{_VERSIONS}/{version:08d}.proposed"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _get_column_types(schema: StructType | str) -> dict[str, str]:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {column.name: column.dataType.simpleString() for column in struct}
