"""Approximate metrics from mergeable sketches, where an exact result would shuffle every user or order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cartlake.functions.amounts import from_cents, to_cents
from cartlake.functions.event_types import is_purchase
from cartlake.functions.times import day_label, day_start, hour_label, hour_start
from cartlake.operators.events import filter_stage, filter_not_null
from cartlake.schemas import MONEY_TYPE

USER_SKETCH_SCHEMA = "hour timestamp, visitors binary, buyers binary"
ALL_TIME = "all"

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# Keeps the rank error near 0.03% of the order count.
KLL_SIZE = 10_000
PERCENTILES = (50, 90, 99)

# Each scan task emits partial sketches. They are pre-merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 64


def hourly_user_sketches(events: DataFrame) -> DataFrame:
    """Build hourly HyperLogLog sketches of visitors and buyers, which can be stored and merged into longer periods."""
    partial_sketches = (
        filter_not_null(events, "user_id")
        .withColumn("merge_group", _merge_group())
        .groupBy(hour_start("event_time").alias("hour"), "merge_group")
        .agg(
            hll_sketch_agg("user_id", HLL_PRECISION).alias("visitors"),
            hll_sketch_agg(when(is_purchase(), col("user_id")), HLL_PRECISION).alias(
                "buyers"
            ),
        )
    )
    return partial_sketches.groupBy("hour").agg(
        *(hll_union_agg(name).alias(name) for name in ("visitors", "buyers"))
    )


def unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors and buyers per hour, per day and overall, using only `hourly_user_sketches`."""
    grains = {
        "hour": hour_label("hour"),
        "day": day_label("hour"),
        ALL_TIME: lit(ALL_TIME),
    }
    periods = [
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in grains.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("visitors", "buyers")
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period")
        .agg(*estimates)
    )


def order_value_quantiles(events: DataFrame) -> DataFrame:
    """Estimate order value percentiles per day and overall. Sketches use cents, so each result is an observed total."""
    partial_sketches = (
        filter_not_null(filter_stage(events, "buys"), "total")
        .withColumn("merge_group", _merge_group())
        .groupBy(day_start("event_time").alias("day"), "merge_group")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint(to_cents(col("total")), KLL_SIZE).alias("sketch"),
        )
    )
    sketches = (
        partial_sketches.withColumn(
            "period", explode(array(day_label("day"), lit(ALL_TIME)))
        )
        .groupBy("period")
        .agg(
            F.sum("orders").alias("num_orders"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{p}": from_cents(kll_sketch_get_quantile_bigint("sketch", lit(p / 100)))
        for p in PERCENTILES
    }
    return sketches.withColumns(
        {name: value.cast(MONEY_TYPE) for name, value in quantiles.items()}
    ).drop("sketch")


def heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the users and products with at least ``min_share`` of the events where that id is not null.

    The frequent-items sketch never underestimates, so no heavy hitter is missed. It is sized to overestimate by at
    most a quarter of the threshold, so nothing below three quarters of the threshold is reported.
    """
    max_items_tracked = lit(math.ceil(14 / min_share))
    ids = events.select(
        col("user_id").alias("user"), col("product_id").alias("product")
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    sketches = (
        filter_not_null(ids.unpivot([], ids.columns, "kind", "id"), "id")
        .withColumn("merge_group", _merge_group())
        .groupBy("kind", "merge_group")
        .agg(count("*").alias("events"), partial_sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("events").alias("events"), merged_sketch.alias("sketch"))
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        sketches.select(
            "kind", "events", inline(top_items).alias("member_id", "estimated_events")
        )
        .filter(col("estimated_events") / col("events") >= min_share)
        .drop("events")
    )


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS
