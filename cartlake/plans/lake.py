"""Queries that replay, merge, clean and validate the raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from cartlake import schemas
from cartlake.jobs import lake, validation
from cartlake.metrics import quality
from cartlake.operators import events
from cartlake.operators.envelope import decode_events
from cartlake.plans.data_folder import DataFolder
from cartlake.scratch import create_temp_dir
from cartlake.sources.lake import read_lake
from cartlake.sources.topics import FolderTopic

_FLAT_COLUMNS = [name for name in schemas.EVENT_COLUMNS if name != "items"]


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchased line item."""
    return events.order_lines(DataFolder(spark, data_dir).events())


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake to a new topic and return each published message with its decoded fields."""
    topic = FolderTopic(f"{create_temp_dir(spark, 'replay')}/topic")
    lake.publish_lake(spark, DataFolder(spark, data_dir).lake_path, topic)
    published_df = decode_events(topic.read(spark)).withColumn(
        "message", col("value").cast("string")
    )
    return published_df.select(
        "message", *_FLAT_COLUMNS, array_size("items").alias("line_count")
    )


def curate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lake into a day-partitioned table and a quarantine table, and return each row with its destination."""
    root = create_temp_dir(spark, "curated")
    lake.curate_lake(spark, DataFolder(spark, data_dir).lake_path, root)
    curated_df = events.with_time_buckets(lake.read_curated(spark, root)).withColumn(
        "destination", lit("curated")
    )
    quarantine_df = lake.read_quarantine(spark, root).withColumn(
        "destination", lit("quarantine")
    )
    combined_df = curated_df.unionByName(quarantine_df, allowMissingColumns=True)
    return combined_df.select(
        "destination",
        "id",
        "timestamp",
        "event_type",
        "user_id",
        "event_time",
        "day",
        "hour",
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake by event ID to remove producer retries."""
    return quality.deduplicate_events(
        events.with_event_time(DataFolder(spark, data_dir).lake())
    )


def merge_topic_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the lake with missing events from the topic and return every row with its origin."""
    data = DataFolder(spark, data_dir)
    root = create_temp_dir(spark, "recovery")
    lake.import_lake(spark, data.lake_path, f"{root}/lake")
    lake.merge_topic_into_lake(spark, data.topic, f"{root}/lake", f"{root}/rejects")
    origin = when(lake.was_recovered(), "topic").otherwise("lake").alias("origin")
    return read_lake(spark, f"{root}/lake").select(
        origin, *_FLAT_COLUMNS, array_size("items").alias("line_count")
    )


def validate_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into accepted and quarantined records, and return each record's validation result."""
    root = create_temp_dir(spark, "validation")
    validation.validate_topic(spark, DataFolder(spark, data_dir).topic, root)
    accepted_df = validation.read_accepted(spark, root).select(
        *schemas.RECORD_KEY, lit(quality.ACCEPTED)
    )
    return (
        validation.read_rejected(spark, root)
        .select(*schemas.RECORD_KEY, "verdict")
        .union(accepted_df)
    )


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and producer retries per day and event type."""
    return quality.profile_lake(
        events.with_event_time(DataFolder(spark, data_dir).lake())
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and out-of-order events per topic partition and hour."""
    return quality.audit_delivery(decode_events(DataFolder(spark, data_dir).records()))
