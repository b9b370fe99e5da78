"""End-to-end Lambda pipeline: publish events to a topic, run the batch and speed layers, and query the dashboard."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import TimeRange
from cartlake.jobs.batch_layer import BatchLayer
from cartlake.jobs.dashboard import catch_up, read_dashboard
from cartlake.operators.envelope import encode_events
from cartlake.session import run_concurrently
from cartlake.sources.live_store import LiveStore
from cartlake.sources.topics import FolderTopic
from cartlake.streaming.consumer import Consumer


@dataclass(frozen=True)
class LambdaPipeline:
    """Runs both layers, with the topic, stores and checkpoints located under ``root``."""

    spark: SparkSession
    root: str

    def run(
        self, events: DataFrame, published_at: datetime, period: TimeRange
    ) -> DataFrame:
        """Publish ``events`` once, update both layers, and return all panels for the period.

        If one layer fails, the other still completes. Safe to rerun after an interruption at any stage.
        """
        topic = FolderTopic(f"{self.root}/topic")
        topic.start_with(encode_events(events))
        batch_layer = BatchLayer.under(f"{self.root}/batch")
        live_store = LiveStore(self.spark, f"{self.root}/speed/events")
        run_batch_layer = partial(batch_layer.run, self.spark, topic, published_at)
        run_speed_layer = partial(
            catch_up,
            Consumer(self.spark, topic, f"{self.root}/speed/checkpoint"),
            live_store,
        )
        report, _ = run_concurrently(
            self.spark, call, [run_batch_layer, run_speed_layer]
        )
        if report.errors:
            raise RuntimeError(
                f"{report.errors} views were not published: {report.outcomes}"
            )
        return read_dashboard(batch_layer.points, live_store, period)
