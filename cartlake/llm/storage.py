"""Helpers for writing intermediate tables and accessing shared storage from Spark tasks."""

import math
from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cartlake import files
from cartlake.scratch import create_temp_dir
from cartlake.session import overridden

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_table(df: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` to a new folder under ``spark.checkpoint.dir``, and return its path."""
    folder = create_temp_dir(df.sparkSession, "corpus")
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return qualify_path(df.sparkSession, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, so it is computed once and survives executor loss."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df))


def choose_partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return a partition count large enough to keep partitions within ``partition_size`` and use all cores."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / partition_size),
    )


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so tasks don't treat a path on the cluster's default file system as local."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), (
            "/" + path.removeprefix("file:").lstrip("/") if scheme else path
        )
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + path.removeprefix(scheme)
    )


def read_folder(path: str, missing_ok: bool = False) -> list[dict]:
    """Read all rows from a small Parquet folder without Spark."""
    filesystem, folder = resolve_arrow_path(path)
    rows = []
    for file_info in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=missing_ok)
    ):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as source:
                rows += pq.ParquetFile(source).read(use_threads=False).to_pylist()
    pa.default_memory_pool().release_unused()
    return rows
