"""Synthetic e-commerce test data, including malformed messages. Files are written without Spark."""

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.event_types import EventType
from cartlake.operators.events import valid_events

VIEW, ADD, CHANGE, REMOVE, PURCHASE = (event_type.value for event_type in EventType)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LAKE_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "timestamp": pa.string(),
        "event_type": pa.string(),
        "user_id": pa.int64(),
        "product_id": pa.int64(),
        "quantity": pa.int32(),
        "items": pa.list_(
            pa.struct({"product_id": pa.int64(), "quantity": pa.int32()})
        ),
        "total": pa.decimal128(18, 2),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "record_offset": pa.int64(),
        "record_time": _TIMESTAMP_TYPE,
        "value": pa.binary(),
    }
)
SPEED_LOG_SCHEMA = pa.schema(
    {
        "write_seq": pa.int64(),
        "event_type": pa.string(),
        "product_id": pa.string(),
        "quantity": pa.float64(),
        "total": pa.float64(),
        "point_time": _TIMESTAMP_TYPE,
    }
)
BATCH_LOG_SCHEMA = pa.schema(
    {
        "write_seq": pa.int64(),
        "measurement": pa.string(),
        "tag_key": pa.string(),
        "tag_value": pa.string(),
        "field": pa.string(),
        "value": pa.float64(),
        "point_time": _TIMESTAMP_TYPE,
    }
)
PUBLICATION_LOG_SCHEMA = BATCH_LOG_SCHEMA.append(
    pa.field("published_at", _TIMESTAMP_TYPE)
)


def make_event(
    event_type: str | None, timestamp: str | None, user_id: int | None = 1, **fields
) -> dict:
    """Build a lake event row. Pass ``items`` as (product_id, quantity) pairs and ``total`` as a decimal string."""
    if fields.get("items"):
        fields["items"] = [
            item and dict(zip(("product_id", "quantity"), item))
            for item in fields["items"]
        ]
    if fields.get("total") is not None:
        fields["total"] = Decimal(fields["total"])
    return {
        "event_type": event_type,
        "timestamp": timestamp,
        "user_id": user_id,
        **fields,
    }


def create_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return valid_events(
        spark.createDataFrame(pa.Table.from_pylist(list(events), LAKE_SCHEMA))
    )


def message(row: dict) -> bytes:
    data = {
        name: value for name, value in row.items() if name not in ("id", "timestamp")
    }
    return json.dumps(
        {"id": row.get("id"), "timestamp": row["timestamp"], "data": data},
        default=float,
    ).encode()


def records(values: Iterable[bytes | None], first_offset: int = 0) -> list[dict]:
    """Wrap the values as topic records in a single partition, with timestamps one second apart."""
    start = datetime(2024, 1, 28, tzinfo=UTC)
    return [
        {
            "partition_id": 0,
            "record_offset": offset,
            "record_time": start + timedelta(seconds=offset),
            "value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def write_topic_file(
    topic: Path, rows: Sequence[dict], age: timedelta = timedelta(0)
) -> None:
    """Add a Parquet file of records to a topic directory, backdating its modification time by ``age``."""
    topic.mkdir(parents=True, exist_ok=True)
    # Stage the file under a name that Spark ignores so that a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), RECORDS_SCHEMA), topic / "_incoming"
    )
    os.utime(topic / "_incoming", ((datetime.now(UTC) - age).timestamp(),) * 2)
    (topic / "_incoming").rename(topic / f"{len(list(topic.iterdir())):04d}.parquet")


def write_data_folder(
    data_dir: Path, lake=(), topic=(), speed_log=(), batch_log=(), publication_log=()
) -> str:
    tables = {
        "lake_events": (lake, LAKE_SCHEMA),
        "topic_records": (topic, RECORDS_SCHEMA),
        "speed_points": (speed_log, SPEED_LOG_SCHEMA),
        "batch_points": (batch_log, BATCH_LOG_SCHEMA),
        "publication_writes": (publication_log, PUBLICATION_LOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_edge_case_folder(data_dir: Path, seed: int = 0) -> str:
    """Write a small edge-case dataset with skew (one user has a third of the rows), ties, nulls and extreme values."""
    rng = random.Random(seed)
    lake = [_random_edge_case_event(rng) for _ in range(1500)]
    lake += rng.choices(lake, k=60) + [make_event(None, None, None)] * 3
    payloads = [
        message(row)
        for row in [_random_edge_case_event(rng) for _ in range(900)]
        + rng.choices(lake, k=60)
    ]
    payloads += rng.choices(payloads, k=40) + [
        None,
        b"",
        b"null",
        b"[]",
        b"\xff\xfe",
        payloads[0][:-2],
        b'{"id": "x"}',
    ]
    rng.shuffle(payloads)
    topic = [
        {
            "partition_id": rng.choice([0, 0, 1, 5]),
            "record_offset": 100 + 2 * index + rng.randrange(2),
            "record_time": _random_edge_case_time(rng),
            "value": payload,
        }
        for index, payload in enumerate(payloads)
    ]
    speed_log = [
        _random_edge_case_speed_write(rng, write_seq)
        for write_seq in rng.sample(range(5000), 500)
    ]
    batch_log = [
        _random_edge_case_batch_write(rng, write_seq)
        for write_seq in rng.sample(range(5000), 2000)
    ]
    publication_times = [datetime(2024, 1, day, tzinfo=UTC) for day in (15, 16, 17)]
    publication_log = [
        write | {"published_at": rng.choice(publication_times)} for write in batch_log
    ]
    return write_data_folder(
        data_dir, lake, topic, speed_log, batch_log, publication_log
    )


def _random_edge_case_time(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a half hour near the query range boundaries, or a rare outlier."""
    if rng.random() < 0.02:
        return rng.choice(
            [
                datetime(1969, 12, 31, 23, 45, tzinfo=UTC),
                datetime(2300, 1, 1, tzinfo=UTC),
            ]
        )
    day = datetime(
        2024, 1, rng.choice([7, 13, 14, 20, 21, 24, 27, 28, 28, 31]), tzinfo=UTC
    )
    return day + timedelta(
        minutes=30 * rng.randint(-4, 6), microseconds=rng.choice([-1, 0, 0, 0, 1])
    )


def _random_edge_case_event(rng: random.Random) -> dict:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def random_product_id():
        return maybe_replace(
            rng.choice([1, rng.randint(2, 12), rng.randint(2, 40)]), None, 2**40, -3
        )

    def random_quantity():
        return maybe_replace(rng.randint(1, 3), None, 0, -2, 2**31 - 1)

    event_time = _random_edge_case_time(rng)
    naive_time = event_time.replace(tzinfo=None)
    ist_timestamp = f"{(naive_time + timedelta(hours=5, minutes=30)).isoformat()}+05:30"
    event_type = maybe_replace(
        rng.choice([VIEW, VIEW, VIEW, ADD, ADD, CHANGE, REMOVE, PURCHASE]),
        None,
        "",
        "unknown",
        "Ü",
    )
    has_order = (event_type == PURCHASE) != (rng.random() < 0.05)
    line_items = [
        maybe_replace((random_product_id(), random_quantity()), (1, 1), None)
        for _ in range(maybe_replace(rng.randint(1, 4), 0, 15, 30))
    ]
    total = maybe_replace(
        f"{rng.randint(1000, 30000) / 100:.2f}", None, "0", "-19.99", "900000000000.01"
    )
    return make_event(
        event_type,
        maybe_replace(
            naive_time.isoformat(),
            None,
            "12:00:00",
            "2024-02-30",
            f" {naive_time} ",
            ist_timestamp,
            str(naive_time.date()),
        ),
        maybe_replace(
            rng.choice([7, rng.randint(1, 14), rng.randint(1, 30)]), None, 2**33
        ),
        id=maybe_replace(f"e{rng.randrange(4000)}", None, "", "E1", "stuck"),
        product_id=random_product_id(),
        quantity=random_quantity(),
        items=maybe_replace(line_items, line_items, None) if has_order else None,
        total=total if has_order else None,
    )


def _random_edge_case_speed_write(rng: random.Random, write_seq: int) -> dict:
    return {
        "write_seq": write_seq,
        "event_type": rng.choice(
            [VIEW, PURCHASE, PURCHASE, "", "a b,c=d", "tab\there"]
        ),
        "product_id": rng.choice(["none", "none", "1", "10"]),
        "quantity": float(rng.randint(-1, 1)),
        "total": rng.choice([0.0, 19.99, -5.5]),
        "point_time": rng.choice(
            [_random_edge_case_time(rng), datetime(2024, 1, 30, 18, 10, tzinfo=UTC)]
        ),
    }


def _random_edge_case_batch_write(rng: random.Random, write_seq: int) -> dict:
    measurement, tag_key, field = rng.choice(
        [
            ("revenue_per_day", None, "revenue"),
            ("revenue_per_hour", None, "revenue"),
            ("revenue_per_hour", None, "num_orders"),
            ("events_per_hour", None, "event_count"),
            ("events_by_type", "event_type", "total"),
            ("top_viewed_per_hour", "product_id", "views"),
            ("top_products_by_qty", "product_id", "total_qty"),
            ("top_users", "user_id", "total_events"),
            ("aov", None, "avg_order_value"),
            ("funnel_counts", "stage", "count"),
            ("funnel_ratios", "ratio", "value"),
            (rng.choice(["", "AOV", "é/" * 200]), "a tag", "a=field"),
        ]
    )
    snapshot_times = [
        datetime(2024, 1, 31, tzinfo=UTC) - timedelta(microseconds=offset)
        for offset in (0, 1, 1, 2)
    ]
    return {
        "write_seq": write_seq,
        "measurement": measurement,
        "tag_key": rng.choice([tag_key] * 9 + [None]),
        "tag_value": tag_key and rng.choice([None, "none", "", *map(str, range(30))]),
        "field": field,
        "value": rng.randint(-4, 30) / 4,
        "point_time": rng.choice([_random_edge_case_time(rng), *snapshot_times]),
    }
