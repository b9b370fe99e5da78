"""Queries that run the batch layer jobs and return their output."""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal
from cartlake.jobs.batch_layer import BatchLayer
from cartlake.jobs.hourly import IncrementalHours
from cartlake.jobs.serving import publish_views
from cartlake.jobs.views import read_views, refresh_views
from cartlake.metrics.tallies import RollupAggregates
from cartlake.metrics.views import VIEWS
from cartlake.operators.points import explode_fields
from cartlake.plans.data_folder import LAKE_END, NOW, DataFolder
from cartlake.scratch import create_temp_dir
from cartlake.session import run_concurrently
from cartlake.sources.point_stores import BatchStore

LAKE_PUBLICATION_TIME = datetime(2024, 1, 28, 3, tzinfo=UTC)
# Time ranges are end-exclusive, so one ending at NOW would miss a snapshot timestamped exactly NOW.
TOPIC_PUBLICATION_TIME = NOW - timedelta(seconds=1)


def refresh_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 13 materialized views from the lake and return one row per view row and measure."""
    root = create_temp_dir(spark, "views")
    refresh_views(spark, DataFolder(spark, data_dir).lake_path, root)
    return read_views(spark, root)


def view_points(
    spark: SparkSession, data_dir: str, published_at: datetime = LAKE_PUBLICATION_TIME
) -> DataFrame:
    """Return the points that publishing the lake's 13 views would write, without accessing stored views or a store."""
    aggregates = RollupAggregates(DataFolder(spark, data_dir).events())
    return explode_fields(
        reduce(
            DataFrame.unionByName,
            (view.points(view.build(aggregates), published_at) for view in VIEWS),
        )
    )


def serving_sync(
    spark: SparkSession, data_dir: str, published_at: datetime = LAKE_PUBLICATION_TIME
) -> DataFrame:
    """Publish the lake's views to a batch store loaded with earlier publications and return all of its points."""
    data = DataFolder(spark, data_dir)
    root = create_temp_dir(spark, "serving")
    store = BatchStore(spark, f"{root}/points")
    load_store = partial(store.load, data.batch_log())
    build_views = partial(refresh_views, spark, data.lake_path, f"{root}/views")
    run_concurrently(spark, call, [load_store, build_views])
    publish_views(spark, f"{root}/views", f"{root}/points", published_at)
    return store.points()


def batch_layer_end_to_end(
    spark: SparkSession, data_dir: str, published_at: datetime = TOPIC_PUBLICATION_TIME
) -> DataFrame:
    """Build a lake, its views and a batch store from the topic alone, and return the store's points."""
    layer = BatchLayer.under(create_temp_dir(spark, "batch-layer"))
    layer.run(spark, DataFolder(spark, data_dir).topic, published_at)
    return BatchStore(spark, layer.points).points()


def incremental_view_refresh(
    spark: SparkSession, data_dir: str, since: datetime = LAKE_END
) -> DataFrame:
    """Build hourly metrics from the lake, merge in the records sent at or after ``since``, and return the result."""
    data = DataFolder(spark, data_dir)
    hourly_metrics = IncrementalHours(spark, create_temp_dir(spark, "hours"))
    hourly_metrics.rebuild(data.events())
    hourly_metrics.fold(
        data.live_events().filter(col("record_time") >= timestamp_literal(since))
    )
    return hourly_metrics.read()
