"""Speed-layer store of decoded events that serves the dashboard's live queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.functions.times import TimeRange, utc_date
from cartlake.sources.batch_folders import (
    TARGET_FILE_BYTES,
    append_batch,
    compact_batches,
    read_batches_or_empty,
)

LIVE_COLUMNS = ("event_time", "event_type", "user_id", "product_id", "items", "total")
_SCHEMA = (
    "event_time timestamp, event_type string, user_id bigint, product_id bigint, "
    f"items {schemas.ITEMS_TYPE}, total {schemas.MONEY_TYPE}, day date"
)


@dataclass(frozen=True)
class LiveStore:
    """Events partitioned by event date, regardless of lateness, and kept beyond the topic's retention period."""

    spark: SparkSession
    path: str

    def append(self, events: DataFrame, batch_id: str) -> None:
        """Append events, which must have an event time. Replaying a batch overwrites its previous output."""
        live_events = events.select(*LIVE_COLUMNS, utc_date("event_time").alias("day"))
        # Rebalance to avoid small files from late events and to split skewed days across tasks.
        append_batch(live_events.hint("rebalance", "day"), self.path, batch_id, ["day"])

    def events(self, period: TimeRange) -> DataFrame:
        """Return the events in ``period``, reading only the matching day partitions."""
        stored_events = read_batches_or_empty(self.spark, self.path, _SCHEMA, ["day"])
        return stored_events.filter(
            period.touches_date("day") & period.contains("event_time")
        ).drop("day")

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        compact_batches(self.spark, self.path, _SCHEMA, target_bytes, ["day"])
