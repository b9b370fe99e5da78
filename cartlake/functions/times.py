"""Event time parsing, bucketing and formatting.

All functions use UTC regardless of the session time zone. Bucketing uses integer arithmetic on epoch time, so
jobs group by `hour_start` or `day_start` and format labels only after aggregation.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    current_timezone,
    date_from_unix_date,
    length,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Accepted event time formats. Spark's cast alone is too permissive: it parses "12:30:00" with today's date.
ISO_8601 = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)? *\z"


def parse_time(col_name: str) -> Column:
    """Parse an ISO-8601 string column, assuming UTC if there is no offset. Invalid values become null."""
    text = col(col_name)
    trimmed = trim(text)
    with_zone = (
        when(length(trimmed) == len("yyyy-MM-dd"), concat(trimmed, lit("T00:00:00Z")))
        .when(
            trimmed.endswith("Z")
            | substring(trimmed, -len("+HH:mm"), 1).isin("+", "-"),
            trimmed,
        )
        .otherwise(concat(trimmed, lit("Z")))
    )
    # The optimizer constant-folds this condition, so UTC sessions skip the cost of appending the zone.
    normalized = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        with_zone
    )
    return when(
        _has_common_iso_format(text) | text.rlike(ISO_8601),
        normalized.try_cast("timestamp"),
    )


def _has_common_iso_format(text: Column) -> Column:
    """A shortcut past the pattern, which costs more than the cast, for times like ``2024-01-05T14:22:46.669795``.

    With these separators in place and six digits at the end, the cast accepts nothing that the pattern does not.
    """
    raw_bytes = text.cast("binary")
    # Pad both ends with digits so that the cast rejects signs and spaces.
    fraction = concat(
        lit("1"), substring(raw_bytes, 21, 6).cast("string"), lit("0")
    ).try_cast("int")
    matches_format = length(raw_bytes) == 26
    for position, separator in ((5, b"-"), (8, b"-"), (11, b"T"), (20, b".")):
        matches_format &= substring(raw_bytes, position, 1) == lit(separator)
    return matches_format & fraction.isNotNull() & ~text.startswith("0000")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC, as event times are."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    return lit(as_utc(dt))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(
    timestamp: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``multiplier * duration`` in elapsed time; interval arithmetic would apply the session's DST rules."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("bigint") * multiplier
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def bucket_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index relative to the Unix epoch. Consecutive buckets differ by one."""
    return call_function(
        "div", unix_micros(bucket_start(timestamp, width)), lit(to_micros(width))
    )


def hour_start(timestamp: Column | str) -> Column:
    return bucket_start(timestamp, HOUR)


def day_start(timestamp: Column | str) -> Column:
    return bucket_start(timestamp, DAY)


def week_start(timestamp: Column | str) -> Column:
    """Truncate to Monday 00:00. The shift is needed because epoch-aligned weeks start on Thursday."""
    return shift_timestamp(
        bucket_start(shift_timestamp(timestamp, 3 * DAY), WEEK), -3 * DAY
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def day_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:00:00``."""
    hour = lpad(pmod(bucket_number(timestamp, HOUR), lit(24)).cast("string"), 2, "0")
    return concat(day_label(timestamp), lit(" "), hour, lit(":00:00"))


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if as_utc(self.stop) < as_utc(self.start):
            raise ValueError(
                f"The range stops at {self.stop}, before its start at {self.start}."
            )

    @classmethod
    def ending(cls, stop: datetime, duration: timedelta = WEEK) -> "TimeRange":
        return cls(stop - duration, stop)

    def contains(self, col_name: str) -> Column:
        return self.overlaps(col_name, col_name)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the closed interval between two timestamp columns overlaps this range."""
        return (col(end_col) >= timestamp_literal(self.start)) & (
            col(start_col) < timestamp_literal(self.stop)
        )

    def touches_date(self, col_name: str) -> Column:
        """Check whether a date column overlaps this range. Enables partition pruning on tables partitioned by day."""
        inclusive_stop = as_utc(self.stop) - timedelta(microseconds=1)
        return col(col_name).between(as_utc(self.start).date(), inclusive_stop.date())
