"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class FileEntry(NamedTuple):
    """A file or folder with its modification time in epoch milliseconds."""

    path: str
    is_folder: bool
    millis: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return [
        FileEntry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getModificationTime(),
        )
        for status in statuses
    ]


def children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries, excluding names that Spark treats as hidden (starting with `.` or `_`)."""
    return glob_entries(spark, f"{literal_path(folder)}/[^._]*")


def parent_folder(path: Column) -> Column:
    """Return the parent folder of a path."""
    return F.regexp_replace(path, "/[^/]*$", "")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def normalize_file_uri(uri: Column) -> Column:
    """Normalize a URI to match `binaryFile` paths: decode percent escapes and shorten `file:///a` to `file:/a`."""
    shortened = F.regexp_replace(uri, "^([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(shortened, F.lit("+"), F.lit("%2B")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `df`, without transferring the list from the JVM to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        normalize_file_uri(F.col("value")).alias("path")
    )


def get_modification_times_ms(spark: SparkSession, file_paths: list[str]) -> list[int]:
    """Return each file's modification time in epoch milliseconds."""
    resolved_paths = (
        _resolve_hadoop_path(spark, file_path) for file_path in file_paths
    )
    return [
        file_system.getFileStatus(path).getModificationTime()
        for file_system, path in resolved_paths
    ]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
