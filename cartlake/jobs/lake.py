"""Raw lake maintenance: import, compaction, curation, recovery from the topic, and replay."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartlake import schemas, scratch
from cartlake.functions.times import TimeRange, utc_date
from cartlake.metrics.quality import is_missing_id
from cartlake.operators.envelope import decode_events, encode_events
from cartlake.operators.events import with_event_time
from cartlake.sources.batch_folders import (
    TARGET_FILE_BYTES,
    append_batch,
    batch_starts_with,
    compact_batches,
)
from cartlake.sources.keyed_table import KeyedTable
from cartlake.sources.lake import read_lake
from cartlake.sources.split_tables import read_split, write_split
from cartlake.sources.topics import Topic

_RECOVERED_PREFIX = "recovered-"
_BLOOM_FILTER_WORDS = 1 << 21


def import_lake(spark: SparkSession, source_path: str, lake_path: str) -> None:
    """Import a Parquet table of events into the lake, casting 32-bit ids and float totals to the lake schema.

    The batch name is derived from the source path, so reimporting a source overwrites its previous import.
    """
    cast_columns = [
        col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(schemas.EVENT_SCHEMA)
    ]
    batch_name = f"imported-{uuid.uuid5(uuid.NAMESPACE_URL, source_path)}"
    append_batch(
        spark.read.parquet(source_path).select(*cast_columns), lake_path, batch_name
    )


def compact_lake(
    spark: SparkSession, lake_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files written by streaming, without changing any rows or affecting ingestion."""
    compact_batches(spark, lake_path, schemas.EVENT_SCHEMA, target_bytes)


def curate_lake(spark: SparkSession, lake_path: str, root: str) -> None:
    """Overwrite the curated lake under ``root``, partitioning by day and quarantining rows with no valid event time."""
    events = with_event_time(read_lake(spark, lake_path))
    destination = when(col("event_time").isNotNull(), "curated").otherwise("quarantine")
    events = events.withColumns(
        {"destination": destination, "day": utc_date("event_time")}
    )
    # Rebalance to avoid small files from late events and to split skewed days across tasks.
    write_split(events.hint("rebalance", "day"), f"{root}/events", "day")


def read_curated(
    spark: SparkSession, root: str, period: TimeRange | None = None
) -> DataFrame:
    """Read curated events for use in metrics. Event times are already parsed, and ``period`` prunes day partitions."""
    events = read_split(
        spark,
        f"{root}/events",
        "curated",
        f"{schemas.EVENT_SCHEMA}, event_time timestamp, day date",
    )
    return (
        events
        if period is None
        else events.filter(period.touches_date("day") & period.contains("event_time"))
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows quarantined during curation for a missing or invalid event time."""
    return read_split(
        spark, f"{root}/events", "quarantine", f"{schemas.EVENT_SCHEMA}, day date"
    ).drop("day")


def merge_topic_into_lake(
    spark: SparkSession, topic: Topic, lake_path: str, rejects_path: str
) -> None:
    """Append the first record for each event id missing from the lake, e.g. after a lost checkpoint.

    Records without an id cannot be matched and go to the rejects table. Existing rows are never rewritten.
    The merge is idempotent: a rerun appends only the events that are still missing.
    """
    with scratch.scope(spark):
        records = decode_events(topic.read(spark)).withColumn(
            "value", when(is_missing_id(), col("value"))
        )
        records = scratch.materialize(records.drop("event_time"))
        open_rejects_table(spark, rejects_path).upsert(records.filter(is_missing_id()))

        first_event = min_by(
            struct("timestamp", *schemas.PAYLOAD_COLUMNS), struct(*schemas.RECORD_ORDER)
        )
        existing_ids = _apply_bloom_filter(
            read_lake(spark, lake_path).select("id"), records
        ).distinct()
        missing_events = (
            records.filter(~is_missing_id())
            .groupBy("id")
            .agg(first_event.alias("event"))
            .join(existing_ids, "id", "left_anti")
        )
        append_batch(
            missing_events.select("id", "event.*"),
            lake_path,
            f"{_RECOVERED_PREFIX}{uuid.uuid4()}",
        )


def open_rejects_table(spark: SparkSession, rejects_path: str) -> KeyedTable:
    return KeyedTable(spark, rejects_path, schemas.RECORD_SCHEMA, schemas.RECORD_KEY)


def was_recovered() -> Column:
    """Return a predicate matching the `read_lake` rows that were added by `merge_topic_into_lake`."""
    return batch_starts_with(_RECOVERED_PREFIX)


def publish_lake(spark: SparkSession, lake_path: str, topic: Topic) -> None:
    """Publish one message per lake row to the topic, including invalid rows."""
    topic.publish(encode_events(read_lake(spark, lake_path)))


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Prefilter ``probe_df`` with a Bloom filter of the ids in ``build_df`` to reduce shuffle size.

    False positives are possible, but false negatives are not. The filter is capped at a fixed number of
    64-bit words, so it can be broadcast regardless of input size.
    """
    word_index = pmod(xxhash64("id"), lit(_BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, hash(id, {seed}) & 63)" for seed in range(3))
    )
    bloom_filter = build_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined_df = probe_df.select("id", word_index).join(broadcast(bloom_filter), "word")
    return joined_df.filter(bit_mask.bitwiseAND(col("bits")) == bit_mask).select("id")
