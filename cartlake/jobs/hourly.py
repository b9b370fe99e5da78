"""Persistent hourly tables: incrementally updated metrics and user sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
)

from cartlake import scratch
from cartlake.functions.amounts import MONEY_SUM_TYPE, order_count
from cartlake.functions.event_types import is_purchase
from cartlake.functions.times import hour_label, hour_start
from cartlake.metrics.estimates import USER_SKETCH_SCHEMA, hourly_user_sketches
from cartlake.operators.envelope import decode_events
from cartlake.operators.events import valid_events
from cartlake.sources.keyed_table import KeyedTable

_MEASURES = {
    "eventos_por_hora": "bigint",
    "num_orders": "bigint",
    "revenue_hora": MONEY_SUM_TYPE,
    "new_events": "bigint",
}
_OFFSET_RANGE = ["partition_id", "offset_range"]


class IncrementalHours:
    """Hourly event counts, order counts and revenue, updated incrementally without rescanning the lake.

    The table also stores a bitmap of processed offsets, with 64 offsets per row. The metrics and bitmap are
    updated in the same commit, so each record is counted exactly once despite duplicate or overlapping deliveries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        measures_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _MEASURES.items()
        )
        self.table = KeyedTable(
            spark,
            path,
            f"hour string, {measures_ddl}, partition_id bigint, offset_range bigint, folded bigint",
            ["hour", *_OFFSET_RANGE],
            # Each bit is set at most once, so summing the masks is equivalent to a bitwise OR.
            counters=[*_MEASURES, "folded"],
        )

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the table with metrics computed from ``events`` and reset the processed offsets."""
        initial_columns = {"new_events": lit(0)} | dict.fromkeys(
            [*_OFFSET_RANGE, "folded"], lit(None)
        )
        self.table.replace(_aggregate_hourly(events).withColumns(initial_columns))

    def fold(self, records: DataFrame) -> None:
        """Merge unprocessed records into their event-time hours, regardless of lateness. Only these are decoded."""
        records = records.withColumn("offset_range", shiftright("record_offset", 6))
        offset_bit = expr("shiftleft(1L, CAST(record_offset & 63 AS int))")
        with scratch.scope(records.sparkSession):
            min_offset_range = records.agg(F.min("offset_range")).first()[0]
            processed_offsets = self.table.read(
                col("offset_range") >= lit(min_offset_range)
            ).select(*_OFFSET_RANGE, "folded")
            is_new = coalesce("folded", lit(0)).bitwiseAND(offset_bit) == 0
            new_records = records.join(processed_offsets, _OFFSET_RANGE, "left").filter(
                is_new
            )
            new_records = (
                new_records
                if "event_time" in new_records.columns
                else decode_events(new_records)
            )
            new_records = scratch.materialize(
                new_records.select(
                    *_OFFSET_RANGE,
                    offset_bit.alias("bit"),
                    "event_time",
                    "event_type",
                    "total",
                )
            )
            hourly_deltas = _aggregate_hourly(
                valid_events(new_records), count("*").alias("new_events")
            )
            offset_masks = new_records.groupBy(*_OFFSET_RANGE).agg(
                bit_or("bit").alias("folded")
            )
            self.table.upsert(
                hourly_deltas.unionByName(offset_masks, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        """Return the hourly metrics. ``new_events`` counts the events merged since the last rebuild."""
        hourly_df = self.table.read(col("hour").isNotNull()).select("hour", *_MEASURES)
        return hourly_df.withColumn("revenue_hora", col("revenue_hora").cast("double"))


def store_user_sketches(events: DataFrame, root: str) -> None:
    """Overwrite the hourly visitor and buyer sketches under ``root``."""
    hourly_user_sketches(events).write.mode("overwrite").parquet(
        f"{root}/user_sketches"
    )


def read_user_sketches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(USER_SKETCH_SCHEMA).parquet(f"{root}/user_sketches")


def _aggregate_hourly(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    hourly_df = events.groupBy(hour_start("event_time").alias("hour")).agg(
        count("*").alias("eventos_por_hora"),
        order_count().alias("num_orders"),
        F.sum(when(is_purchase(), col("total"))).alias("revenue_hora"),
        *extra_aggs,
    )
    return hourly_df.withColumn("hour", hour_label("hour"))
