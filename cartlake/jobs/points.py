"""Backfill and export jobs for the point stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.metrics.views import INTEGER_FIELDS
from cartlake.operators.envelope import decode_events
from cartlake.operators.points import (
    to_sales_points,
    with_batch_line_protocol,
    with_speed_line_protocol,
)
from cartlake.operators.timeseries import union_layers
from cartlake.session import run_concurrently
from cartlake.sources.point_stores import SpeedStore
from cartlake.sources.topics import Topic


def backfill_speed_store(
    spark: SparkSession, topic: Topic, store_path: str, fallback_time: datetime
) -> None:
    """Write every record in the topic to the speed store. Idempotent for the same ``fallback_time``."""
    SpeedStore(spark, store_path).write(
        to_sales_points(decode_events(topic.read(spark)), fallback_time)
    )


def export_lines(
    speed_writes: DataFrame, batch_writes: DataFrame, root: str
) -> DataFrame:
    """Overwrite the ``speed`` and ``batch`` folders under ``root`` with line-protocol text, one line per write.

    Returns the exported lines with their ``layer`` and ``write_seq``.
    """
    lines_by_layer = {
        "batch": with_batch_line_protocol(batch_writes, INTEGER_FIELDS),
        "speed": with_speed_line_protocol(speed_writes),
    }

    def write_layer(layer: str) -> None:
        lines_by_layer[layer].select("line").write.mode("overwrite").text(
            f"{root}/{layer}"
        )

    run_concurrently(speed_writes.sparkSession, write_layer, lines_by_layer)
    return union_layers(
        lines_by_layer["batch"].select("write_seq", "series", "time_ns", "line"),
        lines_by_layer["speed"],
    )
