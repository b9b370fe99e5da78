"""Utilities for consuming the topic as a stream and running streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake import scratch
from cartlake.functions.event_types import EventType
from cartlake.operators.envelope import decode_events
from cartlake.operators.events import valid_events
from cartlake.session import overridden
from cartlake.sources.topics import Topic

# Two partitions are enough for state with one row per hour, and each one writes checkpoint files on every batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Consumer:
    """A topic consumer that tracks its progress in ``checkpoint``.

    ``every`` is the trigger interval, such as ``"30 seconds"``. If set, the job runs until stopped. Otherwise it
    processes the available records and exits, and the next run resumes from the checkpoint. ``state_partitions``
    applies to jobs whose state grows with the data; it defaults to the session's shuffle partitions and cannot
    change after the first run.
    """

    spark: SparkSession
    topic: Topic
    checkpoint: str
    every: str | None = None
    from_latest: bool = False
    state_partitions: int | None = None

    def records(self) -> DataFrame:
        return self.topic.stream(self.spark, self.checkpoint, self.from_latest)

    def events(self) -> DataFrame:
        """Return one decoded event per record, including malformed records."""
        return decode_events(self.records())

    def valid_events(self, event_types: Sequence[EventType] = ()) -> DataFrame:
        """Return events that have an event time, optionally filtered to ``event_types``."""
        return valid_events(decode_events(self.records(), event_types))

    def large_state(self) -> dict[str, str]:
        """Return the Spark config for unbounded state: RocksDB instead of the heap, with changelog checkpointing."""
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        return _ROCKSDB_CONF | shuffle_conf

    def branch(self, name: str) -> "Consumer":
        """Return a consumer of the same topic with its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    ``write`` receives the batch DataFrame and a batch ID. The ID is stable when Spark replays a batch after a
    failure and unique across checkpoints, so sinks use it for exactly-once writes.
    """

    consumer: Consumer
    stream: DataFrame
    write: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        interval = self.consumer.every
        writer = (
            self.stream.writeStream.foreachBatch(self._write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.consumer.checkpoint)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query takes a snapshot of the session config when it starts.
        with _QUERY_START_LOCK, overridden(self.consumer.spark, self.settings):
            return writer.start()

    def _write_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        spark = self.consumer.spark
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope(spark):
            self.write(batch_df, f"{query_id}-{epoch_id:09d}")


def run(*jobs: StreamJob) -> None:
    """Run the jobs until all terminate. Stop all of them if one fails or the wait is interrupted."""
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
