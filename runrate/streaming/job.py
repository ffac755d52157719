"""Base class for streaming jobs, providing a checkpoint in the warehouse and a micro-batch handler."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runrate.errors import RefusedError
from runrate.sources.warehouse import Load, Table, Warehouse


class StreamingJob(ABC):
    """Incrementally updates warehouse tables from a stream with the schema of the input table ``source``."""

    name: ClassVar[str]
    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    # A partition is compacted once more than this many batches have each added a directory to it.
    most_folders: ClassVar[int] = 100

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.appended_tables: list[Table] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, load: Load) -> None:
        """Process one prepared micro-batch. Must be idempotent: a batch interrupted at any point is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; if omitted, process the backlog and stop."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/checkpoints/{self.name}",
            )
            .foreachBatch(self._take_batch)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def claim(self, table: Table) -> Table:
        """Return the table, or raise if it was written by another job, whose deduplication rules may differ."""
        snapshot = table.current()
        if snapshot.loads.keys() - {self.name} or (
            snapshot.folders and not snapshot.loads
        ):
            raise RefusedError(
                f"{table.path} is kept by another job; give {self.name} a warehouse of its own"
            )
        return table

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, Load(self.name, str(batch_id)))
        for table in self.appended_tables:
            table.compact(self.most_folders)
