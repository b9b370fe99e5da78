"""The event topic, backed by Kafka or a directory of Parquet files. Both return `schemas.RECORD_SCHEMA` rows."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartlake import files, schemas
from cartlake.sources.batch_folders import read_or_materialize

KAFKA_SCHEME = "kafka://"
# By default Spark ignores new files over a week older than the latest one, which would skip restored archives.
_UNLIMITED_FILE_AGE = "1000000d"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently retained in the topic."""

    def stream(
        self, spark: SparkSession, checkpoint: str, from_latest: bool = False
    ) -> DataFrame:
        """Return a stream of records for the query checkpointed at ``checkpoint``.

        With ``from_latest``, the query skips records that exist when it first starts and does not fail on data
        loss. Restarts always resume from the checkpoint.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``value`` column as unkeyed records."""


def open_topic(
    address: str,
    batch_limit: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path.

    ``batch_limit`` is the maximum number of records (Kafka) or files (directory) per micro-batch.
    """
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/name, got {address}.")
    return KafkaTopic(servers, name, batch_limit, kafka_options or {})


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires ``spark-sql-kafka-0-10``; ``options`` (e.g. ``minPartitions``) are passed through."""

    servers: str
    name: str
    records_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, from_latest: bool = False) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "failOnDataLoss": "false" if from_latest else "true",
            # Split skewed topic partitions, which would otherwise each be read by a single task.
            "maxRecordsPerPartition": "1000000",
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options | self.options

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, from_latest: bool = False
    ) -> DataFrame:
        return self.as_records(
            spark.readStream.format("kafka")
            .options(**self.read_options(from_latest))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        } | self.options
        messages.select("value").write.format("kafka").options(**options).save()

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("record_time"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """An archived or mirrored topic, stored as a single Parquet file or an append-only directory of Parquet files."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.RECORD_SCHEMA).parquet(self.path)

    def stream(
        self, spark: SparkSession, checkpoint: str, from_latest: bool = False
    ) -> DataFrame:
        reader = spark.readStream.schema(schemas.RECORD_SCHEMA).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if files.is_file(spark, path):
            # The file source only accepts directories and globs, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        records = reader.parquet(path)
        return self._without_backlog(records, checkpoint) if from_latest else records

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the highest existing offset, using the Spark partition ID as the topic partition."""
        spark = messages.sparkSession
        first_offset = 0
        if files.exists(spark, self.path):
            first_offset = (
                self.read(spark).agg(F.max("record_offset") + 1).first()[0] or 0
            )
        _as_records(messages, first_offset).write.mode("append").parquet(self.path)

    def start_with(self, messages: DataFrame) -> None:
        """Create the topic and seed it with ``messages``. After the first successful call, this is a no-op."""
        read_or_materialize(
            messages.sparkSession,
            self.path,
            schemas.RECORD_SCHEMA,
            lambda: _as_records(messages, 0),
        )

    def _without_backlog(self, records: DataFrame, checkpoint: str) -> DataFrame:
        """Exclude files listed in the checkpoint at first start. Modification times cannot identify this backlog."""
        spark = records.sparkSession
        file_col = col("_metadata.file_path").alias("file")

        def list_existing_files() -> DataFrame:
            return spark.read.format("binaryFile").load(self.path).select(file_col)

        backlog = read_or_materialize(
            spark, f"{checkpoint}/backlog-files", "file string", list_existing_files
        )
        return (
            records.select("*", file_col)
            .join(backlog, "file", "left_anti")
            .drop("file")
        )


def _as_records(messages: DataFrame, first_offset: int) -> DataFrame:
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return messages.select(
        spark_partition_id().cast("bigint").alias("partition_id"),
        (row_index + first_offset).alias("record_offset"),
        current_timestamp().alias("record_time"),
        "value",
    )
