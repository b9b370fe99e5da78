"""Streaming counts and sums. The groups changed by each micro-batch are upserted into a table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when, window

from cartlake.functions.amounts import MONEY_SUM_TYPE, order_count, revenue_sum
from cartlake.functions.event_types import FUNNEL_STAGES, is_stage
from cartlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_label,
    hour_start,
    to_micros,
    micros_between,
)
from cartlake.metrics.top_lists import member_scores, top_lists
from cartlake.metrics.views import DEFAULT_TOP_K
from cartlake.operators.events import filter_not_null
from cartlake.scratch import materialize
from cartlake.sources.keyed_table import KeyedTable
from cartlake.streaming.consumer import SMALL_STATE_CONF, Consumer, StreamJob
from cartlake.streaming.live_view import LiveView


class HourlyMetrics(LiveView):
    """Events, revenue and orders per event-time hour. Late events are included unless they exceed ``max_delay``."""

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta | None = None
    ) -> None:
        schema = f"hour string, event_count bigint, revenue {MONEY_SUM_TYPE}, num_orders bigint"
        self.table = KeyedTable(spark, path, schema, ["hour"])
        self.max_delay = max_delay

    def job(self, consumer: Consumer) -> StreamJob:
        hourly_totals = (
            _drop_late_events(consumer.valid_events(), self.max_delay)
            .groupBy(window("event_time", _format_interval(HOUR)))
            .agg(
                count("*").alias("event_count"),
                revenue_sum().alias("revenue"),
                order_count().alias("num_orders"),
            )
            .withColumn("hour", hour_label("window.start"))
        )
        return _create_upsert_job(consumer, hourly_totals, self.table)


class Lateness(LiveView):
    """Hourly event counts and revenue by lateness class: on time, late, or ahead because of clock skew."""

    # CLASSES holds (label, maximum delay). Delays below -CLOCK_SLACK are "ahead"; those above every maximum are "days".
    CLOCK_SLACK = MINUTE
    CLASSES = (("on_time", MINUTE), ("minutes", HOUR), ("hours", DAY))

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"hour string, lateness string, event_count bigint, revenue {MONEY_SUM_TYPE}, max_delay_us bigint"
        self.table = KeyedTable(spark, path, schema, ["hour", "lateness"])

    def job(self, consumer: Consumer) -> StreamJob:
        delay = micros_between("event_time", "record_time")
        lateness = when(delay < -to_micros(self.CLOCK_SLACK), "ahead")
        for label, max_delay in self.CLASSES:
            lateness = lateness.when(delay <= to_micros(max_delay), label)
        lateness_totals = (
            consumer.valid_events()
            .groupBy(
                hour_start("event_time").alias("hour"),
                lateness.otherwise("days").alias("lateness"),
            )
            .agg(
                count("*").alias("event_count"),
                revenue_sum().alias("revenue"),
                F.max(delay).alias("max_delay_us"),
            )
            .withColumn("hour", hour_label("hour"))
        )
        return _create_upsert_job(consumer, lateness_totals, self.table)


class PartitionProgress(LiveView):
    """Consumer progress per topic partition: record count, offset range, order count and revenue."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        offset_fields = "records bigint, first_offset bigint, last_offset bigint"
        schema = f"partition_id bigint, {offset_fields}, num_orders bigint, revenue {MONEY_SUM_TYPE}"
        self.table = KeyedTable(spark, path, schema, ["partition_id"])

    def job(self, consumer: Consumer) -> StreamJob:
        partition_stats = (
            consumer.events()
            .groupBy("partition_id")
            .agg(
                count("*").alias("records"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                order_count().alias("num_orders"),
                revenue_sum().alias("revenue"),
            )
        )
        return _create_upsert_job(consumer, partition_stats, self.table)


class SlidingProductViews(LiveView):
    """View and cart-add counts per product over sliding windows.

    Without a watermark, Spark would retain state for every product and window indefinitely. Instead, each
    micro-batch is aggregated independently and the table accumulates the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: timedelta = HOUR,
        slide_duration: timedelta = 15 * MINUTE,
    ) -> None:
        schema = "window_start timestamp, product_id bigint, views bigint, adds bigint"
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["window_start", "product_id"],
            counters=["views", "adds"],
        )
        self.window = window(
            "event_time",
            _format_interval(window_duration),
            _format_interval(slide_duration),
        )

    def job(self, consumer: Consumer) -> StreamJob:
        events = filter_not_null(
            consumer.valid_events(FUNNEL_STAGES["views"] + FUNNEL_STAGES["adds"]),
            "product_id",
        )
        return StreamJob(
            consumer,
            events.select("event_time", "event_type", "product_id"),
            self._count,
        )

    def _count(self, events: DataFrame, batch_id: str) -> None:
        count_exprs = [
            count_if(is_stage(stage)).alias(stage) for stage in self.table.counters
        ]
        window_counts = events.groupBy(self.window, "product_id").agg(*count_exprs)
        self.table.upsert(
            window_counts.withColumn("window_start", col("window.start")), batch_id
        )


class TopLists(LiveView):
    """All-time top-k rankings: most active users, most viewed products and products with the most units sold."""

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_TOP_K) -> None:
        lists_schema = "list_name string, position int, member_id bigint, score bigint"
        scores_schema = "list_name string, member_id bigint, score bigint"
        self.table = KeyedTable(
            spark, f"{path}/lists", lists_schema, ["list_name", "position"]
        )
        self.scores = KeyedTable(
            spark, f"{path}/scores", scores_schema, ["list_name", "member_id"]
        )
        self.k = k

    def job(self, consumer: Consumer) -> StreamJob:
        return StreamJob(
            consumer,
            member_scores(consumer.valid_events()),
            self._rank,
            "update",
            consumer.large_state(),
        )

    def _rank(self, updated_scores: DataFrame, batch_id: str) -> None:
        """Upsert the updated scores and refresh the top-k lists.

        As long as no top-k score decreases, only members updated in this batch can enter a list. All members are
        re-ranked only when one does decrease, which a negative quantity can cause.
        """
        updated_scores = materialize(updated_scores)
        self.scores.upsert(updated_scores, batch_id)
        candidates = updated_scores
        if self.table.exists():
            current_top = self.table.read().select(
                "list_name", "member_id", col("score").alias("listed_score")
            )
            merged = updated_scores.unionByName(
                current_top, allowMissingColumns=True
            ).groupBy(*self.scores.keys)
            merged = materialize(
                merged.agg(
                    *(F.max(name).alias(name) for name in ("score", "listed_score"))
                )
            )
            if merged.filter(col("score") < col("listed_score")).isEmpty():
                candidates = merged.withColumn(
                    "score", coalesce("score", "listed_score")
                )
            else:
                candidates = self.scores.read()
        self.table.replace(top_lists(candidates, self.k), batch_id)


def _create_upsert_job(
    consumer: Consumer, totals: DataFrame, table: KeyedTable
) -> StreamJob:
    """Create an upsert job for a low-cardinality aggregate whose running totals are kept in Spark's state store.

    Replayed batches are rewritten rather than skipped: the totals are the same, and Spark must execute them anyway.
    """
    return StreamJob(
        consumer,
        totals,
        lambda updates, batch_id: table.upsert(updates),
        "update",
        SMALL_STATE_CONF,
    )


def _drop_late_events(events: DataFrame, max_delay: timedelta | None) -> DataFrame:
    """Drop events whose record time is more than ``max_delay`` after their event time, if a limit is set.

    Unlike a watermark, this is independent of batch boundaries, and future-dated events never cause data loss.
    """
    if max_delay is None:
        return events
    return events.filter(
        micros_between("event_time", "record_time") <= to_micros(max_delay)
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"
