"""Line protocol, the text format for loading time-series databases: ``measurement,tag=value field=1.5 time``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, unix_micros, when

# Escape sequences for reserved characters in names.
MEASUREMENT_ESCAPES = {",": r"\,", " ": r"\ ", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
NAME_ESCAPES = {**MEASUREMENT_ESCAPES, "=": r"\="}


def format_series_key(
    measurement: Column, tags: Iterable[tuple[Column, Column]]
) -> Column:
    """Format a measurement and its tags. Tags with a null or empty key or value are invalid and are omitted."""
    tag_pairs = [
        when(
            (key != "") & (value != ""),
            _format_key_value(key, _escape(value, NAME_ESCAPES)),
        )
        for key, value in tags
    ]
    return concat_ws(",", _escape(measurement, MEASUREMENT_ESCAPES), *tag_pairs)


def float_field(name: Column, value: Column) -> Column:
    return _format_key_value(name, value.cast("string"))


def integer_field(name: Column, value: Column) -> Column:
    return _format_key_value(name, concat(value.cast("string"), lit("i")))


def format_timestamp_ns(timestamp: Column | str) -> Column:
    """Format a timestamp as epoch nanoseconds, using a string because the value overflows 64 bits in 2262."""
    epoch_micros = unix_micros(timestamp)
    return when(epoch_micros == 0, "0").otherwise(
        concat(epoch_micros.cast("string"), lit("000"))
    )


def format_line(
    series_key: Column, fields: Iterable[Column], timestamp_ns: Column
) -> Column:
    return concat_ws(" ", series_key, concat_ws(",", *fields), timestamp_ns)


def _format_key_value(key: Column, value: Column) -> Column:
    return concat(_escape(key, NAME_ESCAPES), lit("="), value)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    """Escape reserved characters. Pad a trailing backslash with a space so it cannot escape the next separator."""
    padding = when(text.endswith("\\"), " ").otherwise("")
    for character, replacement in escapes.items():
        text = replace(text, lit(character), lit(replacement))
    return concat(text, padding)
