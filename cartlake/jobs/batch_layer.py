"""End-to-end batch layer: ingest the topic into the lake, build the views and publish them as points."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from cartlake import schemas
from cartlake.jobs.serving import SyncReport, publish_views
from cartlake.jobs.views import write_views
from cartlake.operators.events import valid_events
from cartlake.sources.batch_folders import read_batches_or_empty
from cartlake.sources.line_endpoint import LineEndpoint
from cartlake.sources.topics import Topic
from cartlake.streaming.consumer import Consumer, run
from cartlake.streaming.delivery import ingest


@dataclass(frozen=True)
class BatchLayer:
    """The batch layer pipeline, configured by its four storage paths."""

    lake: str
    checkpoint: str
    views: str
    points: str

    @classmethod
    def under(cls, root: str) -> "BatchLayer":
        return cls(
            f"{root}/lake", f"{root}/checkpoint", f"{root}/views", f"{root}/points"
        )

    def run(
        self,
        spark: SparkSession,
        topic: Topic,
        published_at: datetime,
        endpoint: LineEndpoint | None = None,
    ) -> SyncReport:
        """Ingest new records, rebuild the views and publish them. Safe to rerun after an interruption at any stage."""
        run(ingest(Consumer(spark, topic, self.checkpoint), self.lake))
        write_views(
            valid_events(read_batches_or_empty(spark, self.lake, schemas.EVENT_SCHEMA)),
            self.views,
        )
        return publish_views(spark, self.views, self.points, published_at, endpoint)
