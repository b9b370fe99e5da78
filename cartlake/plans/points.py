"""Queries and jobs for the speed-layer and batch-layer point stores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import TimeRange
from cartlake.jobs.points import backfill_speed_store, export_lines
from cartlake.metrics import publications
from cartlake.metrics.quality import compute_overwrite_loss
from cartlake.metrics.views import DEFAULT_TOP_K
from cartlake.operators import timeseries
from cartlake.plans.data_folder import LAST_WEEK, NOW, DataFolder
from cartlake.schemas import SPEED_FIELDS, SPEED_POINT_KEY, SPEED_SERIES_KEY
from cartlake.scratch import create_temp_dir
from cartlake.sources.point_stores import SpeedStore

# Chart ranges rarely align with the hour, so the first and last windows are partial.
CHART_PERIOD = TimeRange.ending(datetime(2024, 1, 30, 18, 20, tzinfo=UTC))


def upsert_speed_points(
    spark: SparkSession, data_dir: str, clock: datetime = NOW
) -> DataFrame:
    """Backfill a copy of the existing speed store from the topic and return its points with their write counts."""
    data_folder = DataFolder(spark, data_dir)
    path = create_temp_dir(spark, "speed-store")
    store = SpeedStore(spark, path)
    store.load(data_folder.speed_log())
    backfill_speed_store(spark, data_folder.topic, path, clock)
    return store.points()


def export_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all writes from both layers in line protocol and return the exported lines."""
    data_folder = DataFolder(spark, data_dir)
    return export_lines(
        data_folder.speed_log(),
        data_folder.batch_log(),
        create_temp_dir(spark, "lines"),
    )


def points_hourly_windows(
    spark: SparkSession, data_dir: str, period: TimeRange = CHART_PERIOD
) -> DataFrame:
    """Return hourly sums and counts for each speed-layer series."""
    points = _read_speed_points(spark, data_dir, period)
    return timeseries.window_totals(
        points, SPEED_SERIES_KEY, ["total", "quantity"], period
    )


def points_hourly_totals(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return hourly sums and counts across all speed-layer series, for charting beyond the topic's retention."""
    return timeseries.window_totals(
        _read_speed_points(spark, data_dir, period), [], ["total", "quantity"], period
    )


def points_count_by_type(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Count speed-layer points by event type."""
    return timeseries.group_totals(
        _read_speed_points(spark, data_dir, period), ["event_type"]
    )


def points_sum_by_product(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Sum speed-layer points by product tag. Purchases have no product ID, so revenue falls under ``none``."""
    points = _read_speed_points(spark, data_dir, period)
    return timeseries.group_totals(points, ["product_id"], ["total", "quantity"]).drop(
        "points"
    )


def points_series_mean(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the mean ``total`` and ``quantity`` for each speed-layer series."""
    return timeseries.series_mean(
        _read_speed_points(spark, data_dir, period),
        SPEED_SERIES_KEY,
        ["total", "quantity"],
    )


def points_series_last(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest point for each speed-layer series."""
    writes = timeseries.filter_time_range(
        DataFolder(spark, data_dir).speed_log(), period
    )
    return timeseries.series_last(writes, SPEED_SERIES_KEY).select(
        *SPEED_POINT_KEY, *SPEED_FIELDS
    )


def points_top_viewed_each_hour(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most viewed products per hour from the published points."""
    return publications.top_viewed_per_published_hour(
        DataFolder(spark, data_dir).batch_log(), k
    )


def published_series_last(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return the latest value of each published series, flagged as stale if its view has newer points."""
    return publications.series_last_values(
        timeseries.filter_time_range(DataFolder(spark, data_dir).batch_log(), period)
    )


def publication_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the additions and updates that later publications made to each published bucket."""
    return publications.compute_revisions(DataFolder(spark, data_dir).publication_log())


def point_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue lost to overwrites because speed store points have no event ID."""
    return compute_overwrite_loss(DataFolder(spark, data_dir).speed_log())


def _read_speed_points(
    spark: SparkSession, data_dir: str, period: TimeRange
) -> DataFrame:
    writes = timeseries.filter_time_range(
        DataFolder(spark, data_dir).speed_log(), period
    )
    return timeseries.deduplicate_writes(writes, SPEED_POINT_KEY)
