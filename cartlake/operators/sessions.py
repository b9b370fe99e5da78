"""Sessionization: split each user's events into sessions wherever inactivity exceeds the session gap.

Sessions are built from spans, which are partial sessions with the same schema that can be merged in any grouping.
The batch report merges the spans of all events; the stream merges each micro-batch's spans with the stored sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cartlake.functions.amounts import MONEY_SUM_TYPE, order_count, revenue_sum
from cartlake.functions.times import MINUTE, bucket_start, to_micros, micros_between
from cartlake.operators.events import filter_not_null

SESSION_GAP = 30 * MINUTE
SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, "
    f"event_count bigint, num_orders bigint, revenue {MONEY_SUM_TYPE}"
)


def build_event_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate events into one span per user and tumbling window of length ``gap``.

    A user's events in one window always belong to the same session. This reduces even the busiest account to one
    row per window, or 48 per day by default.
    """
    return (
        filter_not_null(events, "user_id")
        .groupBy("user_id", bucket_start("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            order_count().alias("num_orders"),
            revenue_sum().alias("revenue"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        micros_between(max_previous_end, "session_start") <= to_micros(gap), lit(False)
    )
    return (
        spans.withColumn("opening", when(~is_same_session, col("session_start")))
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("num_orders").alias("num_orders"),
            F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )
