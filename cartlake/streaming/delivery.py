"""Streaming jobs that deliver events to the lake, the console, the speed-layer stores or a deduplicated table."""

from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartlake import schemas
from cartlake.functions.times import timestamp_literal
from cartlake.metrics.quality import is_missing_id
from cartlake.operators.envelope import decode_events
from cartlake.operators.points import to_sales_points, with_speed_line_protocol
from cartlake.operators.ranking import get_latest_per_key
from cartlake.scratch import materialize
from cartlake.sources.batch_folders import append_batch
from cartlake.sources.line_endpoint import LineEndpoint
from cartlake.sources.live_store import LIVE_COLUMNS, LiveStore
from cartlake.sources.point_stores import SpeedStore
from cartlake.streaming.consumer import Consumer, StreamJob

EVENT_WITH_OFFSET_SCHEMA = f"partition_id bigint, record_offset bigint, {schemas.EVENT_SCHEMA}, event_time timestamp"
TRANSCRIPT_SCHEMA = f"{EVENT_WITH_OFFSET_SCHEMA}, batch_records bigint"
_EVENT_WITH_OFFSET_COLUMNS = (*schemas.RECORD_KEY, *schemas.EVENT_COLUMNS, "event_time")


def ingest(consumer: Consumer, lake_path: str) -> StreamJob:
    """Append one row per record to the raw lake. Nothing is filtered, so the data can be reprocessed with new rules."""
    return StreamJob(
        consumer,
        consumer.events().select(*schemas.EVENT_COLUMNS),
        _make_append_writer(lake_path),
    )


def store_live_events(
    consumer: Consumer, store: LiveStore, min_record_time: datetime | None = None
) -> StreamJob:
    """Append events that have an event time. ``min_record_time`` skips records already backfilled into the store."""
    events = consumer.valid_events()
    if min_record_time is not None:
        events = events.filter(col("record_time") >= timestamp_literal(min_record_time))
    return StreamJob(consumer, events.select(*LIVE_COLUMNS), store.append)


def console_tail(
    consumer: Consumer, num_rows: int = 20, transcript_path: str | None = None
) -> StreamJob:
    """Print the first ``num_rows`` events of each batch untruncated, and append them to ``transcript_path`` if set.

    Spark's console sink collects the entire batch, whereas this collects and decodes only the displayed rows.
    """

    def show_batch(records: DataFrame, batch_id: str) -> None:
        record_count = records.count()
        head_records = records.orderBy(*schemas.RECORD_ORDER).limit(num_rows).toArrow()
        preview = decode_events(
            records.sparkSession.createDataFrame(head_records)
        ).select(*_EVENT_WITH_OFFSET_COLUMNS)
        print(f"Batch {batch_id}: {record_count} records", flush=True)
        preview.show(num_rows, truncate=False)
        if transcript_path:
            append_batch(
                preview.withColumn("batch_records", lit(record_count).cast("bigint")),
                transcript_path,
                batch_id,
            )

    return StreamJob(consumer, consumer.records(), show_batch)


def speed_layer(
    consumer: Consumer,
    store: SpeedStore,
    clock: datetime | None = None,
    endpoint: LineEndpoint | None = None,
) -> tuple[StreamJob, StreamJob]:
    """Create a job that writes each record as a point to the store and optional endpoint, plus a console tail job.

    A failed write stops the job before the batch is checkpointed, so no points are lost.
    """

    def write_points(points: DataFrame, batch_id: str) -> None:
        if points.isEmpty():
            return
        if endpoint:
            points = materialize(points)
            endpoint.write(
                with_speed_line_protocol(
                    get_latest_per_key(
                        points, schemas.SPEED_POINT_KEY, schemas.RECORD_ORDER
                    )
                )
            )
        store.write(points, batch_id)

    points_consumer = consumer.branch("points")
    return StreamJob(
        points_consumer, to_sales_points(points_consumer.events(), clock), write_points
    ), console_tail(consumer.branch("debug"))


def fan_out(
    consumer: Consumer, points_path: str, debug_path: str, clock: datetime | None = None
) -> tuple[StreamJob, StreamJob]:
    """Append every record to a point log and a debug copy. Each sink runs independently with its own checkpoint."""
    points_consumer = consumer.branch("points")
    points_job = StreamJob(
        points_consumer,
        to_sales_points(points_consumer.events(), clock),
        _make_append_writer(points_path),
    )
    return points_job, ingest(consumer.branch("debug"), debug_path)


def deduplicate(consumer: Consumer, path: str) -> StreamJob:
    """Append events deduplicated by ID, regardless of how late duplicates arrive. Events without an ID are dropped.

    Streaming deduplication has no map-side aggregation, so a producer that keeps sending one ID would overload a
    single task. Each Arrow batch is therefore deduplicated first, which requires no shuffle or state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["id"]), batch["id"]))

    events = (
        consumer.events().filter(~is_missing_id()).select(*_EVENT_WITH_OFFSET_COLUMNS)
    )
    unique_events = events.mapInArrow(
        deduplicate_batches, events.schema
    ).dropDuplicates(["id"])
    return StreamJob(
        consumer,
        unique_events,
        _make_append_writer(path),
        settings=consumer.large_state(),
    )


def _make_append_writer(path: str) -> Callable[[DataFrame, str], None]:
    return lambda batch_df, batch_id: append_batch(batch_df, path, batch_id)
