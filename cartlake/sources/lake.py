"""Readers for the raw lake, which stores one row per ingested message."""

from pyspark.sql import DataFrame, SparkSession

from cartlake import schemas
from cartlake.operators.events import valid_events
from cartlake.sources.batch_folders import read_batches


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows from the raw lake, including invalid ones."""
    return read_batches(spark, path, schemas.EVENT_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lake rows that have an event time, without deduplicating them."""
    return valid_events(read_lake(spark, path))
