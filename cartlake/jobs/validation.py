"""Validate topic records against the event schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartlake import schemas
from cartlake.metrics.quality import ACCEPTED, validation_status
from cartlake.operators.envelope import decode_events
from cartlake.sources.split_tables import read_split, write_split
from cartlake.sources.topics import Topic


def validate_topic(spark: SparkSession, topic: Topic, root: str) -> None:
    """Split the topic into accepted events and quarantined raw records, overwriting both tables under ``root``."""
    is_accepted = col("verdict") == ACCEPTED
    validated_df = decode_events(topic.read(spark)).withColumn(
        "verdict", validation_status()
    )
    routing_columns = {
        "destination": when(is_accepted, "accepted").otherwise("quarantine"),
        "value": when(~is_accepted, col("value")),
    }
    write_split(validated_df.withColumns(routing_columns), f"{root}/records")


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    metadata_schema = "partition_id bigint, record_offset bigint, record_time timestamp"
    return read_split(
        spark,
        f"{root}/records",
        "accepted",
        f"{metadata_schema}, {schemas.EVENT_SCHEMA}, event_time timestamp",
    )


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined raw records. ``verdict`` names the first validation check that each one failed."""
    return read_split(
        spark,
        f"{root}/records",
        "quarantine",
        f"{schemas.RECORD_SCHEMA}, verdict string",
    )
