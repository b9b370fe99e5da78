"""Point stores for the speed and batch layers, and plain logs of point writes.

In a log, the row with the highest ``write_seq`` is a point's current value. Logs are used to import existing stores.
"""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake import schemas
from cartlake.functions.times import TimeRange, timestamp_literal, utc_date
from cartlake.operators.ranking import get_latest_per_key
from cartlake.operators.timeseries import deduplicate_writes
from cartlake.sources.batch_folders import append_batch, read_batches
from cartlake.sources.keyed_table import KeyedTable


def read_speed_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the write log at ``path``. If the path holds a `SpeedStore`, return one write per point."""
    store = SpeedStore(spark, path)
    if store.table.exists():
        return (
            store.points()
            .select(lit(0).cast("bigint").alias("write_seq"), "*")
            .drop("writes")
        )
    return spark.read.schema(f"write_seq bigint, {schemas.SPEED_POINT_SCHEMA}").parquet(
        path
    )


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the writes from the log or `BatchStore` at ``path``."""
    store = BatchStore(spark, path)
    if store.table.exists():
        return store.table.versions().select(
            col("commit").alias("write_seq"), *schemas.BATCH_POINT_KEY, "value"
        )
    return spark.read.schema(f"write_seq bigint, {schemas.BATCH_POINT_SCHEMA}").parquet(
        path
    )


class SpeedStore:
    """Stores one point per series and timestamp, with its write count in ``writes``.

    Each point carries the position of its source record, and the highest position takes precedence. The result is
    therefore independent of arrival order and batch boundaries, and writes never need to read existing data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            f"{schemas.SPEED_POINT_SCHEMA}, record_time timestamp, partition_id bigint, record_offset bigint, writes bigint",
            schemas.SPEED_POINT_KEY,
            newest_by=schemas.RECORD_ORDER,
            counters=["writes"],
            partition_by={"day": utc_date("point_time")},
        )

    def load(self, write_log: DataFrame) -> None:
        """Bootstrap the store from a write log. Imported points have no position, so any record overwrites them."""
        points = get_latest_per_key(
            write_log.withColumn("writes", lit(1).cast("bigint")),
            self.table.keys,
            ["write_seq"],
            ["writes"],
        )
        self.table.upsert(
            points.withColumns(dict.fromkeys(schemas.RECORD_ORDER, lit(None)))
        )

    def write(self, writes: DataFrame, batch: str = "") -> None:
        """Upsert the output of `to_sales_points`."""
        with_counts = writes.withColumn("writes", lit(1).cast("bigint"))
        self.table.upsert(
            get_latest_per_key(
                with_counts, self.table.keys, schemas.RECORD_ORDER, ["writes"]
            ),
            batch,
        )

    def points(self, period: TimeRange | None = None) -> DataFrame:
        period_filter = (
            None
            if period is None
            else period.touches_date("day") & period.contains("point_time")
        )
        return self.table.read(period_filter).drop(*schemas.RECORD_ORDER)


class BatchStore:
    """Stores the most recently published value for each measurement, tag, field and timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Store the bulk measurement in separate files so other queries can skip them using file statistics.
        partition_by = {"is_bulk": col("measurement") == schemas.BULK_MEASUREMENT}
        self.table = KeyedTable(
            spark,
            path,
            schemas.BATCH_POINT_SCHEMA,
            schemas.BATCH_POINT_KEY,
            partition_by=partition_by,
        )

    def load(self, write_log: DataFrame) -> None:
        """Bootstrap the store from a write log."""
        self.write(deduplicate_writes(write_log, schemas.BATCH_POINT_KEY))

    def write(self, points: DataFrame) -> None:
        self.table.upsert(points)

    def points(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class PublicationLog:
    """Append-only log of all published points. Unlike a store, it retains overwritten values."""

    spark: SparkSession
    path: str

    def append(self, points: DataFrame, published_at: datetime) -> None:
        """Append points, using wall-clock time as ``write_seq`` to order reruns of the same publication."""
        write_seq = time.time_ns()
        audit_columns = {
            "write_seq": lit(write_seq),
            "published_at": timestamp_literal(published_at),
        }
        append_batch(points.withColumns(audit_columns), self.path, str(write_seq))

    def read(self) -> DataFrame:
        return read_batches(
            self.spark,
            self.path,
            f"write_seq bigint, published_at timestamp, {schemas.BATCH_POINT_SCHEMA}",
        )
