"""Time series operators. A series is identified by ``keys``, and its timestamp column is ``point_time``."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, struct, when

from cartlake.functions.times import (
    HOUR,
    TimeRange,
    bucket_start,
    timestamp_literal,
    shift_timestamp,
)
from cartlake.operators.ranking import get_latest_per_key


def filter_time_range(
    df: DataFrame, period: TimeRange, time_col: str = "point_time"
) -> DataFrame:
    return df.filter(period.contains(time_col))


def select_field(points: DataFrame, measurement: str, field: str) -> DataFrame:
    return points.filter((col("measurement") == measurement) & (col("field") == field))


def deduplicate_writes(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a write log, keeping the write with the highest ``write_seq`` per key."""
    return get_latest_per_key(writes, keys, ["write_seq"]).drop("write_seq")


def window_totals(
    points: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    period: TimeRange,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Downsample each series to a ``<field>_sum`` and a ``points`` count per non-empty window.

    ``window_start`` and ``window_stop`` are clipped to the period, so the first and last windows may be partial.
    """
    windowed_df = filter_time_range(points, period).withColumn(
        "window", bucket_start("point_time", interval)
    )
    totals = group_totals(windowed_df, [*keys, "window"], fields)
    return totals.select(
        *keys,
        greatest("window", timestamp_literal(period.start)).alias("window_start"),
        least(
            shift_timestamp("window", interval), timestamp_literal(period.stop)
        ).alias("window_stop"),
        *totals.drop(*keys, "window").columns,
    )


def group_totals(
    points: DataFrame, keys: Sequence[str], fields: Sequence[str] = ()
) -> DataFrame:
    """Group points by ``keys`` and return each group's ``<field>_sum`` and ``points`` count."""
    sum_exprs = [F.sum(field).alias(f"{field}_sum") for field in fields]
    return points.groupBy(*keys).agg(*sum_exprs, count("*").alias("points"))


def series_mean(
    points: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute ``mean_<field>`` for each series."""
    return points.groupBy(*keys).agg(
        *(avg(field).alias(f"mean_{field}") for field in fields)
    )


def series_last(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest point of each series from a raw write log, breaking ties by the highest ``write_seq``."""
    return get_latest_per_key(writes, keys, ["point_time", "write_seq"]).drop(
        "write_seq"
    )


def last_not_null(value_col: str, time_col: str) -> Column:
    """Return an aggregate expression for the column's latest non-null value, breaking ties by the greatest value."""
    return F.max(when(col(value_col).isNotNull(), struct(time_col, value_col)))[
        value_col
    ]


def get_latest_snapshot(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the points at the log's latest timestamp. Unlike `series_last`, this omits series that ended earlier."""
    latest_time = writes.agg(F.max("point_time")).scalar()
    return deduplicate_writes(writes.filter(col("point_time") == latest_time), keys)


def label_layer(df: DataFrame, layer: str) -> DataFrame:
    return df.select(lit(layer).alias("layer"), "*")


def union_layers(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Union both layers with a ``layer`` label. Overlapping data appears twice, so the result must not be summed."""
    return label_layer(batch_df, "batch").unionByName(
        label_layer(speed_df.select(*batch_df.columns), "speed")
    )


def merge_layers(
    batch_df: DataFrame,
    speed_df: DataFrame,
    cutover: datetime,
    time_col: str = "event_time",
) -> DataFrame:
    """Merge the layers without overlap: batch rows before the cutover and speed rows at or after it."""
    is_before_cutover = col(time_col) < timestamp_literal(cutover)
    return union_layers(
        batch_df.filter(is_before_cutover), speed_df.filter(~is_before_cutover)
    )
