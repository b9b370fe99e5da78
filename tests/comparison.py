"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "lake_events",
    "topic_records",
    "speed_points",
    "batch_points",
    "publication_writes",
)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
