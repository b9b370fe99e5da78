"""Compute dashboard panels from the batch and live stores."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import TimeRange
from cartlake.metrics.dashboard import (
    BatchQueries,
    LiveQueries,
    batch_panels,
    live_panels,
)
from cartlake.scratch import materialize
from cartlake.session import run_concurrently
from cartlake.sources.live_store import LiveStore
from cartlake.sources.point_stores import read_batch_log
from cartlake.streaming.consumer import Consumer, run
from cartlake.streaming.delivery import store_live_events


def catch_up(
    consumer: Consumer, live: LiveStore, sent_since: datetime | None = None
) -> None:
    """Incrementally update the live store, decoding only unprocessed records."""
    run(store_live_events(consumer, live, sent_since))


def read_dashboard(
    batch_points_path: str, live: LiveStore, period: TimeRange
) -> DataFrame:
    """Return all panels as ``panel, layer, bucket_time, member, value`` from a batch store or log and the live store."""
    return _union_with_batch_panels(
        live.spark, batch_points_path, period, partial(_query_live_panels, live, period)
    )


def refresh_dashboard(
    batch_points_path: str, consumer: Consumer, live: LiveStore, period: TimeRange
) -> DataFrame:
    """Update the live store and return the same panels as `read_dashboard`."""

    def refresh_and_query_live() -> DataFrame:
        catch_up(consumer, live)
        return _query_live_panels(live, period)

    return _union_with_batch_panels(
        live.spark, batch_points_path, period, refresh_and_query_live
    )


def refresh_live_panels(
    consumer: Consumer,
    live: LiveStore,
    period: TimeRange,
    sent_since: datetime | None = None,
) -> DataFrame:
    """Update the live store and run the six live queries against that store only."""
    catch_up(consumer, live, sent_since)
    return _query_live_panels(live, period).drop("layer")


def _query_live_panels(live: LiveStore, period: TimeRange) -> DataFrame:
    return live_panels(LiveQueries(live.events(period), period))


def _union_with_batch_panels(
    spark: SparkSession,
    path: str,
    period: TimeRange,
    query_live: Callable[[], DataFrame],
) -> DataFrame:
    """Union the batch and live panels. The batch results are small and are materialized while ``query_live`` runs."""

    def query_batch() -> DataFrame:
        return materialize(
            batch_panels(BatchQueries(read_batch_log(spark, path), period))
        )

    batch_df, live_df = run_concurrently(spark, call, [query_batch, query_live])
    return batch_df.unionByName(live_df)
