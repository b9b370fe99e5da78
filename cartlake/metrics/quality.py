"""Data quality checks for invalid messages, producer retries, missing records and overwritten points."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from cartlake import schemas
from cartlake.functions.event_types import (
    EventType,
    is_event_type,
    is_purchase,
    is_stage,
)
from cartlake.functions.times import day_label, day_start, hour_label, hour_start
from cartlake.operators.ranking import get_latest_per_key
from cartlake.operators.running import max_before, with_running_aggregates
from cartlake.operators.skew import salted_join
from cartlake.scratch import materialize

ACCEPTED = "ok"


def is_missing_id() -> Column:
    return col("id").isNull() | (col("id") == "")


def validation_status() -> Column:
    """Return the name of the first validation rule that a decoded event fails, or `ACCEPTED`."""

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    all_lines_valid = forall(
        "items", lambda line: line.product_id.isNotNull() & (line.quantity >= 1)
    )
    failure_conditions = {
        "malformed": reduce(
            and_, (col(name).isNull() for name in schemas.EVENT_COLUMNS)
        ),
        "no_id": is_missing_id(),
        "bad_time": col("event_time").isNull(),
        "unknown_type": is_false_or_null(is_event_type(*EventType)),
        "no_user": col("user_id").isNull(),
        "no_product": ~is_purchase() & col("product_id").isNull(),
        "bad_quantity": is_stage("adds") & is_false_or_null(col("quantity") >= 1),
        "bad_items": is_purchase()
        & is_false_or_null((array_size("items") > 0) & all_lines_valid),
        "bad_total": is_purchase() & is_false_or_null(col("total") > 0),
    }
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items()),
        lit(ACCEPTED),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ID, adding ``line_count`` and the number of occurrences as ``copies``.

    Duplicates can differ, so the first in content sort order (nulls last) is kept, regardless of input row order.
    Events without an ID cannot be distinguished from their retries and are all kept. Each gets a unique grouping
    key, which avoids skew and needs only one scan of the events.
    """
    content_cols = [
        "event_time",
        "event_type",
        "user_id",
        "product_id",
        "quantity",
        "total",
        "line_count",
    ]
    surrogate_key = when(is_missing_id(), monotonically_increasing_id())
    nulls_last_keys = [
        key
        for name in content_cols
        for key in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    return (
        events.withColumns({"line_count": array_size("items"), "alone": surrogate_key})
        .groupBy("id", "alone")
        .agg(F.min(struct(*nulls_last_keys)).alias("kept"), count("*").alias("copies"))
        .select(
            "id", *(col("kept")[name].alias(name) for name in content_cols), "copies"
        )
    )


def profile_lake(events: DataFrame) -> DataFrame:
    """Count missing values and duplicate IDs per day and event type. Events without a timestamp get a null day."""
    missing_conditions = {
        "no_user": col("user_id").isNull(),
        "no_product": col("product_id").isNull(),
        "no_quantity": col("quantity").isNull(),
        "no_total": col("total").isNull(),
        "no_lines": coalesce(array_size("items"), lit(0)) == 0,
    }
    event_id = nullif("id", lit(""))
    return (
        events.groupBy(day_start("event_time").alias("day"), "event_type")
        .agg(
            count("*").alias("row_count"),
            count_if(is_missing_id()).alias("no_id"),
            (count(event_id) - count_distinct(event_id)).alias("repeated_ids"),
            *(
                count_if(condition).alias(name)
                for name, condition in missing_conditions.items()
            ),
        )
        .withColumn("day", day_label("day"))
    )


def audit_delivery(events: DataFrame) -> DataFrame:
    """Count missing offsets and out-of-order events per topic partition and hour of record time.

    An event is out of order if it is older than the closest preceding event that has a timestamp.
    """
    records = materialize(
        events.select(
            *schemas.RECORD_KEY, hour_start("record_time").alias("hour"), "event_time"
        )
    )
    offset_and_time = when(
        col("event_time").isNotNull(), struct("record_offset", "event_time")
    )
    running_aggs = {
        "previous_offset": max_before(col("record_offset")),
        "previous_timed": max_before(offset_and_time),
    }
    offset_gap = coalesce(col("record_offset") - col("previous_offset") - 1, lit(0))
    return (
        with_running_aggregates(
            records, ["partition_id"], ["record_offset"], running_aggs
        )
        .groupBy("partition_id", "hour")
        .agg(
            count("*").alias("records"),
            F.sum(offset_gap).alias("missing_offsets"),
            count_if(col("event_time").isNull()).alias("untimed"),
            count_if(col("event_time") < col("previous_timed.event_time")).alias(
                "out_of_order"
            ),
        )
        .withColumn("hour", hour_label("hour"))
    )


def compute_overwrite_loss(writes: DataFrame) -> DataFrame:
    """Count overwritten speed store writes and sum the resulting lost revenue per day and event type.

    An overwritten write is treated as a retry if its fields match the latest write, and as a distinct event otherwise.
    """
    latest_writes = (
        get_latest_per_key(
            writes.withColumn("writes", lit(1).cast("bigint")),
            schemas.SPEED_POINT_KEY,
            ["write_seq"],
            ["writes"],
        )
        .filter(col("writes") > 1)
        .select(
            *schemas.SPEED_POINT_KEY,
            struct("write_seq", *schemas.SPEED_FIELDS).alias("survivor"),
        )
    )
    is_conflicting = (col("quantity") != col("survivor.quantity")) | (
        col("total") != col("survivor.total")
    )
    return (
        salted_join(writes, latest_writes, schemas.SPEED_POINT_KEY, "left")
        .groupBy(day_start("point_time").alias("day"), "event_type")
        .agg(
            count("*").alias("writes"),
            count_if(col("write_seq") < col("survivor.write_seq")).alias("overwritten"),
            count_if(is_conflicting).alias("conflicting"),
            F.sum(when(is_conflicting, col("total")).otherwise(0.0)).alias(
                "lost_total"
            ),
        )
        .withColumn("day", day_label("day"))
    )
