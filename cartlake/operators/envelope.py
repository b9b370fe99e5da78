"""Deserialize the topic's JSON messages into events, and serialize events back to JSON."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

from cartlake import schemas
from cartlake.functions.event_types import EventType, is_event_type
from cartlake.operators.events import with_column_evaluated_once, with_event_time

_SUSPECT_TEXT_COLUMN = "_suspect_text"


def parse_events(records: DataFrame) -> DataFrame:
    """Parse ``value`` into an ``envelope`` column. Malformed records never fail the job.

    The envelope is null unless the value is a JSON object in UTF-8. A type mismatch nulls only the affected field.
    """
    text = try_validate_utf8(col("value").cast("string"))
    parsed = from_json(
        text,
        f"{schemas.ENVELOPE_SCHEMA}, {_SUSPECT_TEXT_COLUMN} string",
        {"columnNameOfCorruptRecord": _SUSPECT_TEXT_COLUMN},
    )
    # Spark returns partial results for both type mismatches and malformed JSON. Only these few records are reparsed.
    corrupt_record = col("envelope")[_SUSPECT_TEXT_COLUMN]
    is_json = corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()
    return with_column_evaluated_once(records, "envelope", parsed).withColumn(
        "envelope", when(is_json, col("envelope"))
    )


def flatten_events(parsed: DataFrame) -> DataFrame:
    """Flatten ``envelope`` into the eight event columns."""
    events = parsed.select(
        "*", "envelope.id", "envelope.timestamp", "envelope.data.*"
    ).drop("envelope")
    # Cast via JSON text, because a direct cast would also accept true and quoted numbers.
    return events.withColumn("total", to_json("total").try_cast(schemas.MONEY_TYPE))


def decode_events(
    records: DataFrame, event_types: Sequence[EventType] = ()
) -> DataFrame:
    """Decode each record into an event with a nullable ``event_time``, keeping the record's own columns.

    If ``event_types`` is given, only events of those types are returned. A substring prefilter avoids parsing most
    others: a message can match only if it contains the literal type name or an escape sequence.
    """
    if event_types:
        text = col("value").cast("string")
        may_match = reduce(
            or_, (text.contains(kind.event_type) for kind in event_types)
        ) | text.contains("\\")
        return decode_events(records.filter(may_match)).filter(
            is_event_type(*event_types)
        )
    return with_event_time(flatten_events(parse_events(records)))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as single-line JSON in the binary column ``value``. Null fields are omitted."""
    envelope = struct("id", "timestamp", struct(*schemas.PAYLOAD_COLUMNS).alias("data"))
    return events.select(
        to_json(envelope, {"ignoreNullFields": "true"}).cast("binary").alias("value")
    )
