"""Convert events to time-series points, and format points as line protocol."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, explode, lit, when

from cartlake import schemas
from cartlake.functions import line_protocol
from cartlake.functions.amounts import truncate_to_long
from cartlake.functions.times import timestamp_literal
from cartlake.operators.events import filter_not_null

SALES_MEASUREMENT = "sales"


def to_tag_value(column: str) -> Column:
    """Cast a column to a tag value. Tags cannot be null, so nulls become ``none`` (``unknown`` for ``event_type``)."""
    return coalesce(
        col(column).cast("string"), lit("unknown" if column == "event_type" else "none")
    )


def to_sales_points(
    events: DataFrame, default_time: datetime | None = None
) -> DataFrame:
    """Convert each decoded record of any type to a point, keeping the record's position to order the writes.

    Events without an event time use ``default_time``. That defaults to the timestamp of the query or micro-batch,
    which Spark preserves when it replays a batch.
    """
    fallback_time = (
        current_timestamp() if default_time is None else timestamp_literal(default_time)
    )
    return events.select(
        *(to_tag_value(tag).alias(tag) for tag in schemas.SPEED_SERIES_KEY),
        coalesce("event_time", fallback_time).alias("point_time"),
        *(
            coalesce(col(field).cast("double"), lit(0.0)).alias(field)
            for field in schemas.SPEED_FIELDS
        ),
        *schemas.RECORD_ORDER,
    )


def explode_fields(points: DataFrame) -> DataFrame:
    """Explode each point's ``fields`` map into the batch store's format: one row per non-null field."""
    exploded = points.select("*", explode("fields").alias("field", "value"))
    return filter_not_null(exploded, "value").select(*schemas.BATCH_POINT_KEY, "value")


def with_speed_line_protocol(points: DataFrame) -> DataFrame:
    """Add ``series``, ``time_ns`` and the formatted ``line`` to speed layer points."""
    series = line_protocol.format_series_key(
        lit(SALES_MEASUREMENT),
        [(lit(tag), col(tag)) for tag in schemas.SPEED_SERIES_KEY],
    )
    fields = [
        line_protocol.float_field(lit(field), col(field))
        for field in schemas.SPEED_FIELDS
    ]
    return _with_line_protocol(points, series, fields)


def with_batch_line_protocol(
    points: DataFrame, integer_fields: Collection[str]
) -> DataFrame:
    """Add ``series``, ``time_ns`` and the formatted ``line`` to batch layer points."""
    series = line_protocol.format_series_key(
        col("measurement"), [(col("tag_key"), col("tag_value"))]
    )
    name, value = col("field"), col("value")
    field = when(
        name.isin(*integer_fields),
        line_protocol.integer_field(name, truncate_to_long(value)),
    ).otherwise(line_protocol.float_field(name, value))
    return _with_line_protocol(points, series, [field])


def _with_line_protocol(
    points: DataFrame, series: Column, fields: list[Column]
) -> DataFrame:
    keyed_points = points.withColumns(
        {"series": series, "time_ns": line_protocol.format_timestamp_ns("point_time")}
    )
    return keyed_points.withColumn(
        "line", line_protocol.format_line(col("series"), fields, col("time_ns"))
    )
