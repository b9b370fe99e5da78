"""Full refresh of the metric views. Recomputing them from all events also picks up late-arriving data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartlake import scratch
from cartlake.metrics.tallies import RollupAggregates
from cartlake.metrics.views import VIEWS, View
from cartlake.session import run_concurrently
from cartlake.sources.lake import read_events


def refresh_views(spark: SparkSession, lake_path: str, views_root: str) -> None:
    """Overwrite each view's Parquet directory under ``views_root``, using a single scan of the raw lake."""
    write_views(read_events(spark, lake_path), views_root)


def write_views(events_df: DataFrame, views_root: str) -> None:
    """Build and overwrite all views from any events with an event time, such as those in the curated lake."""
    spark = events_df.sparkSession
    with scratch.scope(spark):
        aggregates = RollupAggregates(events_df)

        def write_view(view: View) -> None:
            view.build(aggregates).write.mode("overwrite").parquet(
                view_path(views_root, view)
            )

        run_concurrently(spark, write_view, VIEWS)


def view_path(views_root: str, view: View) -> str:
    return f"{views_root}/{view.name}"


def read_views(spark: SparkSession, views_root: str) -> DataFrame:
    """Union all materialized views into one DataFrame with columns ``view_name, bucket, member, measure, value``."""
    view_dfs = run_concurrently(
        spark,
        lambda view: view.measures(spark.read.parquet(view_path(views_root, view))),
        VIEWS,
    )
    return reduce(DataFrame.unionByName, view_dfs)
