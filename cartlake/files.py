"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DataSize(NamedTuple):
    files: int
    bytes: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders matching a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_parquet_size(spark: SparkSession, path: str) -> DataSize:
    """Return the count and total size of the Parquet files at or under the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    sizes = [
        (
            get_parquet_size(spark, status.getPath().toString())
            if status.isDirectory()
            else DataSize(1, status.getLen())
        )
        for status in file_system.listStatus(hadoop_path)
        if not status.getPath().getName().startswith(("_", "."))
    ]
    return DataSize(
        sum(size.files for size in sizes), sum(size.bytes for size in sizes)
    )


def create_marker(
    spark: SparkSession, folder: str, marker: str, text: str = ""
) -> None:
    """Create a marker file containing ``text`` in the folder."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    with closing(file_system.create(marker_path, False)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, folder: str, marker: str) -> str:
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    with closing(file_system.open(marker_path)) as stream:
        return stream.readAllBytes().decode()


def list_marked_subfolders(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder`` that contain the marker file."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    ]
