"""Queries for the full dashboard and its individual panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.event_types import EventType
from cartlake.functions.times import TimeRange
from cartlake.jobs.both_layers import LambdaPipeline
from cartlake.jobs.dashboard import refresh_dashboard, refresh_live_panels
from cartlake.metrics.dashboard import BatchQueries, LiveQueries
from cartlake.operators.timeseries import union_layers
from cartlake.plans.batch_layer import LAKE_PUBLICATION_TIME
from cartlake.plans.data_folder import LAKE_END, LAST_WEEK, DataFolder
from cartlake.scratch import create_temp_dir
from cartlake.sources.live_store import LiveStore
from cartlake.streaming.consumer import Consumer


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Stream the topic into a new live store and return all 11 panels in one DataFrame."""
    data = DataFolder(spark, data_dir)
    return refresh_dashboard(
        data.batch_log_path, *_create_consumer_and_store(data), period
    )


def live_dashboard_from_store(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_WEEK,
    since: datetime = LAKE_END,
) -> DataFrame:
    """Backfill a live store from the lake, stream in records from ``since``, and return the six live query results."""
    data = DataFolder(spark, data_dir)
    consumer, store = _create_consumer_and_store(data)
    store.append(data.events(), "history")
    return refresh_live_panels(consumer, store, period, since)


def both_layers_end_to_end(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_WEEK,
    published_at: datetime = LAKE_PUBLICATION_TIME,
) -> DataFrame:
    """Replay the lake to a new topic, run the batch and speed layers, and return all panels from their stores."""
    pipeline = LambdaPipeline(spark, create_temp_dir(spark, "both-layers"))
    return pipeline.run(DataFolder(spark, data_dir).lake(), published_at, period)


def panel_revenue_per_hour(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return batch and live hourly revenue, labelled by layer."""
    batch = _batch(spark, data_dir, period)
    live = _create_live_queries(spark, data_dir, period, EventType.PURCHASE)
    return union_layers(batch.revenue_hourly(), live.revenue_hourly())


def panel_revenue_per_day(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the daily revenue published by the batch layer."""
    return _batch(spark, data_dir, period).revenue_daily()


def panel_events_per_hour(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return batch and live hourly event counts, labelled by layer."""
    batch = _batch(spark, data_dir, period)
    live = _create_live_queries(spark, data_dir, period)
    return union_layers(batch.events_hourly(), live.events_hourly())


def panel_events_by_type(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published and the live event counts per type, labelled by layer."""
    batch = _batch(spark, data_dir, period)
    live = _create_live_queries(spark, data_dir, period)
    return union_layers(batch.events_by_type(), live.events_by_type())


def panel_top_products_by_revenue(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the top 10 products by live revenue."""
    return _create_live_queries(
        spark, data_dir, period, EventType.PURCHASE
    ).top_products_by_revenue()


def panel_top_products_by_qty(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published list of top products by units sold."""
    return _batch(spark, data_dir, period).top_products_by_qty()


def panel_funnel_counts(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published count for each funnel stage."""
    return _batch(spark, data_dir, period).funnel_counts()


def panel_funnel_ratios(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published value of each funnel ratio."""
    return _batch(spark, data_dir, period).funnel_ratios()


def panel_aov(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published and the live average order value, labelled by layer."""
    batch = _batch(spark, data_dir, period)
    live = _create_live_queries(spark, data_dir, period, EventType.PURCHASE)
    return union_layers(batch.aov(), live.aov())


def panel_top_users_batch(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest published list of most active users, with their ranks."""
    return _batch(spark, data_dir, period).top_users()


def panel_top_users_live(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the 20 most active users based on live events."""
    return _create_live_queries(spark, data_dir, period).top_users()


def _create_consumer_and_store(data: DataFolder) -> tuple[Consumer, LiveStore]:
    root = create_temp_dir(data.spark, "speed-path")
    return Consumer(data.spark, data.topic, f"{root}/checkpoint"), LiveStore(
        data.spark, f"{root}/events"
    )


def _batch(spark: SparkSession, data_dir: str, period: TimeRange) -> BatchQueries:
    return BatchQueries(DataFolder(spark, data_dir).batch_log(), period)


def _create_live_queries(
    spark: SparkSession, data_dir: str, period: TimeRange, *kinds: EventType
) -> LiveQueries:
    return LiveQueries(DataFolder(spark, data_dir).live_events(*kinds), period)
