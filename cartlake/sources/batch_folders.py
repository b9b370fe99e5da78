"""Append-only Parquet tables with one subfolder per named batch.

Rewriting a batch overwrites its folder, so retries are idempotent. Spark's file sink offers the same guarantee,
but hides files from other writers and silently drops the first batches of a new checkpoint. This layout lets both
a batch job and a restarted stream append to the table, and allows the table to be relocated.

Compaction rewrites small batches into a new folder, along with a manifest of the batches it replaces.
Readers switch over atomically when that folder's commit marker is written.
"""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from cartlake import files

TARGET_FILE_BYTES = 256 << 20

_COMPACTED_PREFIX = "batch=compacted-"
_REPLACES, _COMMITTED = "_REPLACES", "_COMMITTED"


def append_batch(
    df: DataFrame, path: str, batch_name: str, partition_by: Sequence[str] = ()
) -> None:
    if files.exists(df.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to Spark's file sink, whose readers would not see rows added here."
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{path}/batch={batch_name}")


def read_batches(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read all rows of the table, or of any other Parquet file or folder with this schema."""
    if not files.glob_names(spark, f"{path}/{_COMPACTED_PREFIX}*"):
        return _read_parts(spark, path, [path], schema, partition_by)
    return _read_parts(
        spark,
        path,
        [f"{path}/{name}" for name in _list_active_batches(spark, path)],
        schema,
        partition_by,
    )


def read_batches_or_empty(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the table with `read_batches`, or return an empty DataFrame if it does not exist yet."""
    return (
        read_batches(spark, path, schema, partition_by)
        if files.exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def compact_batches(
    spark: SparkSession,
    path: str,
    schema: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] = (),
) -> None:
    """Compact completed batches whose files average at most half of ``target_bytes`` into files near the target size.

    Safe to interrupt and retry, and to run while a stream is appending. Only one compaction may run at a time.
    Nothing is deleted, since reads may be in progress; `list_superseded_batches` returns the paths to clean up.
    """
    completed = {
        *files.list_marked_subfolders(spark, path, "_SUCCESS"),
        *files.glob_names(spark, f"{path}/*.parquet"),
    }
    sizes = {
        name: files.get_parquet_size(spark, f"{path}/{name}")
        for name in _list_active_batches(spark, path)
        if name in completed
    }
    small_batches = {
        name: size
        for name, size in sizes.items()
        if 2 * size.bytes <= size.files * target_bytes
    }
    file_count = max(
        1, math.ceil(sum(size.bytes for size in small_batches.values()) / target_bytes)
    )
    already_compacted = len(small_batches) == 1 and next(
        iter(small_batches)
    ).startswith(_COMPACTED_PREFIX)
    if (
        already_compacted
        or sum(size.files for size in small_batches.values()) <= file_count
    ):
        return
    df = _read_parts(
        spark, path, [f"{path}/{name}" for name in small_batches], schema, partition_by
    )
    if partition_by:
        df = df.repartitionByRange(file_count, *partition_by, xxhash64(*df.columns))
    else:
        # Coalesce adjacent files to avoid a shuffle.
        df = df.coalesce(file_count)
    compacted_path = f"{path}/{_COMPACTED_PREFIX}{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(compacted_path)
    files.create_marker(
        spark,
        compacted_path,
        _REPLACES,
        "\n".join([*small_batches, *_list_replaced_batches(spark, path)]),
    )
    if not small_batches.keys() <= set(_list_active_batches(spark, path)):
        raise RuntimeError(
            f"Another job has compacted {path} meanwhile; this compaction was not applied."
        )
    files.create_marker(spark, compacted_path, _COMMITTED)


def list_superseded_batches(spark: SparkSession, path: str) -> list[str]:
    """List the files and folders replaced by compaction. They are no longer read and can be deleted."""
    return [f"{path}/{name}" for name in sorted(_list_replaced_batches(spark, path))]


def batch_starts_with(prefix: str) -> Column:
    """Return a predicate matching rows from `read_batches` whose batch name starts with ``prefix``."""
    return col("_metadata.file_path").contains(f"/batch={prefix}")


def read_or_materialize(
    spark: SparkSession,
    path: str,
    schema: str,
    compute: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table, first computing and writing it if no previous run has completed the write."""
    if not files.exists(spark, f"{path}/_WRITTEN"):
        compute().write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        files.create_marker(spark, path, "_WRITTEN")
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def _read_parts(
    spark: SparkSession,
    base_path: str,
    paths: list[str],
    schema: str,
    partition_by: Sequence[str],
) -> DataFrame:
    reader = spark.read.schema(schema)
    if partition_by:
        return reader.option("basePath", base_path).parquet(*paths).drop("batch")
    return reader.option("recursiveFileLookup", "true").parquet(*paths)


def _read_compactions(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each committed compaction to the names of the batches it replaces."""
    committed = files.list_marked_subfolders(spark, path, _COMMITTED)
    return {
        name: files.read_marker(spark, f"{path}/{name}", _REPLACES).split("\n")
        for name in committed
    }


def _list_replaced_batches(spark: SparkSession, path: str) -> set[str]:
    return (
        set()
        .union(*_read_compactions(spark, path).values())
        .intersection(files.glob_names(spark, f"{path}/*"))
    )


def _list_active_batches(spark: SparkSession, path: str) -> list[str]:
    compactions = _read_compactions(spark, path)
    appended = [
        name
        for name in files.glob_names(spark, f"{path}/*")
        if not name.startswith(("_", ".", _COMPACTED_PREFIX))
    ]
    return sorted({*appended, *compactions}.difference(*compactions.values()))
