from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from cartlake import schemas
from cartlake.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.comparison import collect_rows


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic("kafka://a:9092,b:9092/events", 500) == KafkaTopic(
        "a:9092,b:9092", "events", 500
    )
    assert open_topic("hdfs:///archive/events", 5) == FolderTopic(
        "hdfs:///archive/events", 5
    )
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic("kafka://a:9092")


def test_fail_on_data_loss_is_enabled_only_for_replay():
    topic = KafkaTopic("a:9092", "events", 500, {"minPartitions": "64"})
    common_options = {
        "subscribe": "events",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    replay_options = common_options | {
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    live_options = common_options | {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.read_options().items() >= replay_options.items()
    assert topic.read_options(from_latest=True).items() >= live_options.items()


def test_kafka_rows_are_converted_to_record_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'' AS key, X'7B7D' AS value, 'events' AS topic, 3 AS partition, 9L AS offset, "
        "TIMESTAMP '2024-01-01 00:00:00Z' AS timestamp, 0 AS timestampType"
    )
    records_df = KafkaTopic.as_records(kafka_df)
    assert (
        records_df.schema.simpleString()
        == StructType.fromDDL(schemas.RECORD_SCHEMA).simpleString()
    )
    assert collect_rows(records_df) == [(3, 9, datetime(2024, 1, 1), b"{}")]


def test_folder_topic_publish_assigns_unique_partition_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(spark.range(10, numPartitions=3).selectExpr("X'7B7D' AS value"))
    assert len(set(collect_rows(topic.read(spark).select(*schemas.RECORD_KEY)))) == 20
