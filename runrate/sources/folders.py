"""Lightweight directory metadata operations using Spark's Hadoop file system connectors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.holds(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = target_path.suffix(f".{uuid4().hex}.unfinished")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def subfolder_until_exit(self) -> str:
        """Create a randomly named temporary subdirectory that is deleted when the application exits."""
        name = self._new_subfolder()
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def subfolder_for_block(self) -> Iterator[str]:
        """Create a randomly named temporary subdirectory that is deleted when the ``with`` block exits."""
        name = self._new_subfolder()
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

    def _new_subfolder(self) -> str:
        name = f"runrate-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        return name

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each of a DataFrame's input files, including zero-byte files.

    Parallelizes Spark's existing file listing in the JVM to avoid copying it into Python or the query plan.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(file_paths)
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file_name")
