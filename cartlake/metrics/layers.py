"""Combine the batch and speed layers: the lake serves events before a cutover, and the topic serves the rest.

Events from both layers are unioned before aggregation or ranking, because averages and top-k lists cannot be
merged afterwards. A late event that is only in the topic and is older than the cutover appears after the next
ingest.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct

from cartlake import schemas
from cartlake.functions.amounts import order_count, revenue_sum
from cartlake.functions.times import as_utc, hour_label, hour_start
from cartlake.operators.points import to_tag_value
from cartlake.operators.timeseries import merge_layers, union_layers


def merged_events(
    lake_events: DataFrame, live_events: DataFrame, cutover: datetime
) -> DataFrame:
    """Merge the events of both layers at ``cutover``, labelling each with its ``layer``."""
    cutover_utc = as_utc(cutover)
    if cutover_utc.minute or cutover_utc.second or cutover_utc.microsecond:
        raise ValueError(
            f"The cutover {cutover} would split an hour between the layers."
        )
    return merge_layers(
        lake_events.select(*schemas.EVENT_COLUMNS, "event_time"), live_events, cutover
    )


def hourly_metrics(merged: DataFrame) -> DataFrame:
    return (
        merged.groupBy(hour_start("event_time").alias("hour"), "layer")
        .agg(
            count("*").alias("event_count"),
            order_count().alias("num_orders"),
            revenue_sum().cast("double").alias("revenue"),
        )
        .withColumn("hour", hour_label("hour"))
    )


def events_by_type(merged: DataFrame) -> DataFrame:
    return merged.groupBy(to_tag_value("event_type").alias("event_type")).agg(
        count_if(_is_batch_layer()).alias("batch_events"),
        count_if(~_is_batch_layer()).alias("speed_events"),
        count("*").alias("total"),
    )


def reconcile_layers(lake_events: DataFrame, live_events: DataFrame) -> DataFrame:
    """Count lake-only, topic-only, shared and mismatched ids, grouped by the hour of each id's earliest event.

    Hours without ``topic_only`` ids are complete in the lake, so the cutover can move past them.
    """
    compare_columns = ["event_time", "event_type", "user_id", "total"]
    payload = struct(*compare_columns)
    id_summary = (
        union_layers(lake_events.select("id", *compare_columns), live_events)
        .filter(col("id") != "")
        .groupBy("id")
        .agg(
            F.min(payload).alias("least"),
            F.max(payload).alias("greatest"),
            bool_or(_is_batch_layer()).alias("in_lake"),
            bool_or(~_is_batch_layer()).alias("in_topic"),
        )
    )
    in_both = col("in_lake") & col("in_topic")
    return (
        id_summary.groupBy(hour_start("least.event_time").alias("hour"))
        .agg(
            count_if(~col("in_topic")).alias("lake_only"),
            count_if(~col("in_lake")).alias("topic_only"),
            count_if(in_both).alias("in_both"),
            count_if(in_both & (col("least") != col("greatest"))).alias("differing"),
        )
        .withColumn("hour", hour_label("hour"))
    )


def _is_batch_layer() -> Column:
    return col("layer") == "batch"
