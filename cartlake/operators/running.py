"""Skew-resistant running aggregates that never process a hot key, or a whole table, in a single task.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into slices. Each slice is windowed
independently and then combined with the aggregate of the preceding slices, which is one small row per slice and key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cartlake.functions.times import to_micros, micros_between
from cartlake.operators.events import filter_not_null
from cartlake.operators.skew import HotKeys, num_salt_buckets, choose_partition_count
from cartlake.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def rows_before() -> RunningAggregate:
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over the preceding rows. For ascending values, this is the previous non-null value."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column per entry of ``aggregates``, computed over the key's strictly preceding rows in ``order_by``.

    Without keys, the whole table is one group. ``df`` is read more than once, so it should be cheap to read.
    """
    if not keys:
        keyed_df = df.withColumn("_all", lit(0))
        return _with_sliced_running_aggregates(
            keyed_df, ["_all"], order_by, aggregates, num_salt_buckets(df.count())
        ).drop("_all")
    hot_keys = HotKeys.find(df, keys)
    hot_df, non_hot_df = hot_keys.split(df, keys)
    window = _preceding_rows_window(keys, order_by)
    result = non_hot_df.withColumns(
        {
            name: agg.combine(lit(None), agg.aggregate(agg.value).over(window))
            for name, agg in aggregates.items()
        }
    )
    return (
        result.unionByName(
            _with_sliced_running_aggregates(
                hot_df, keys, order_by, aggregates, hot_keys.total_lanes
            )
        )
        if hot_keys
        else result
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add to each left row the nearest ``right_time_col`` with the same key within ``tolerance`` of ``left_time_col``.

    The search goes forward, or backward if the tolerance is negative. Both bounds are inclusive, and null keys never
    match. The two sides are unioned into one ordered sequence per key, so the work is linear, whereas a range join
    would compare every pair.
    """
    is_backward = tolerance < timedelta(0)
    right = filter_not_null(right, *keys).select(
        *keys, col(right_time_col).alias(left_time_col), lit(True).alias("_is_mark")
    )
    combined_df = materialize(
        left.withColumn("_is_mark", lit(False)).unionByName(
            right, allowMissingColumns=True
        )
    )
    right_time = when(col("_is_mark"), col(left_time_col))
    order_by = [
        asc(left_time_col) if is_backward else desc(left_time_col),
        desc("_is_mark"),
    ]
    nearest_time = max_before(right_time) if is_backward else min_before(right_time)
    within_tolerance = F.abs(
        micros_between(left_time_col, right_time_col)
    ) <= to_micros(abs(tolerance))
    return (
        with_running_aggregates(
            combined_df, keys, order_by, {right_time_col: nearest_time}
        )
        .filter(~col("_is_mark"))
        .select(
            *left.columns,
            when(within_tolerance, col(right_time_col)).alias(right_time_col)
        )
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    num_buckets: int,
) -> DataFrame:
    # Fix the partition count: AQE coalesces by size in bytes and would merge slices of highly compressible rows.
    num_slices = choose_partition_count(df, num_buckets)
    # The input partition ID breaks ties, so large runs of equal rows are also split across slices. Range bounds are
    # sampled and differ between runs, so materialize the slices before the two passes that depend on them.
    sliced_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order_by, "_source")
        .select(*df.columns, spark_partition_id().alias("_slice"))
    )
    slice_key = struct(*keys, "_slice")
    preceding_slices = _preceding_rows_window(keys, ["_slice"])
    # Small enough to broadcast: at most one row per shuffle partition plus one per hot key.
    prefix_aggregates = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_slices)
                for name, agg in aggregates.items()
            }
        )
        .select(slice_key.alias("_place"), struct(*aggregates).alias("_carried"))
    )
    slice_window = _preceding_rows_window([*keys, "_slice"], order_by)
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        .join(broadcast(prefix_aggregates), slice_key == col("_place"))
        .withColumns(
            {
                name: agg.combine(col("_carried")[name], col(name))
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
