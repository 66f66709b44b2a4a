"""File system operations missing from the DataFrame API, implemented with Spark's Hadoop client."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's children, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    # Fetch the listing as one string to keep the number of Py4J calls constant.
    statuses = file_system.listStatus(path)
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\n")
    )
    return [child.rpartition("/")[2] for child in listing.split("\n") if child]


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def count_parquet_rows(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total row count recorded in the footers of the given Parquet files."""
    Path, URI, HadoopInputFile, ParquetFileReader = (
        getattr(spark._jvm, name)
        for name in (
            "org.apache.hadoop.fs.Path",
            "java.net.URI",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    conf = spark._jsc.hadoopConfiguration()
    row_count = 0
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(conf)
        .build()
    )
    for uri in file_uris:
        with closing(
            ParquetFileReader(HadoopInputFile.fromPath(Path(URI(uri)), conf), options)
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
