"""Readers for a folder containing a snapshot of the shop's data, and the default timestamps used by queries."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.event_types import EventType
from cartlake.functions.times import TimeRange
from cartlake.operators.envelope import decode_events
from cartlake.operators.events import valid_events
from cartlake.sources.lake import read_events, read_lake
from cartlake.sources.point_stores import PublicationLog, read_batch_log, read_speed_log
from cartlake.sources.topics import FolderTopic

NOW = datetime(2024, 1, 31, tzinfo=UTC)
LAST_WEEK = TimeRange.ending(NOW)
# The lake contains events ingested up to LAKE_END and is complete for event times before CUTOVER.
LAKE_END = datetime(2024, 1, 28, 2, 40, tzinfo=UTC)
CUTOVER = datetime(2024, 1, 28, tzinfo=UTC)
# Models are trained on events before this time, which holds out the lake's last complete week for evaluation.
TRAINING_END = datetime(2024, 1, 21, tzinfo=UTC)


@dataclass(frozen=True)
class DataFolder:
    """Five Parquet tables, each a file or a folder: the raw lake, the topic records and three point write logs."""

    spark: SparkSession
    path: str

    @property
    def lake_path(self) -> str:
        return f"{self.path}/lake_events.parquet"

    @property
    def batch_log_path(self) -> str:
        return f"{self.path}/batch_points.parquet"

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.path}/topic_records.parquet")

    def lake(self) -> DataFrame:
        return read_lake(self.spark, self.lake_path)

    def events(self) -> DataFrame:
        """Read the lake events that have an event time."""
        return read_events(self.spark, self.lake_path)

    def records(self) -> DataFrame:
        return self.topic.read(self.spark)

    def live_events(self, *event_types: EventType) -> DataFrame:
        """Read the topic events that have an event time, optionally filtered to ``event_types``."""
        return valid_events(decode_events(self.records(), event_types))

    def speed_log(self) -> DataFrame:
        return read_speed_log(self.spark, f"{self.path}/speed_points.parquet")

    def batch_log(self) -> DataFrame:
        return read_batch_log(self.spark, self.batch_log_path)

    def publication_log(self) -> DataFrame:
        return PublicationLog(
            self.spark, f"{self.path}/publication_writes.parquet"
        ).read()
