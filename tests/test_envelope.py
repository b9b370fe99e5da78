"""Tests for message decoding and encoding. All messages, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from cartlake import schemas
from cartlake.functions.event_types import EventType
from cartlake.jobs.lake import publish_lake
from cartlake.operators.envelope import decode_events
from cartlake.plans.data_folder import DataFolder
from cartlake.plans.lake import publish_events
from cartlake.sources.topics import FolderTopic
from tests import shop
from tests.comparison import assert_same_rows, collect_rows

ORDER = {
    "event_type": shop.PURCHASE,
    "user_id": 2**40,
    "product_id": 5,
    "quantity": 2,
    "items": [{"product_id": 1, "quantity": 3}],
    "total": 19.99,
}


def decode_messages(spark, values, event_types=()) -> list[dict]:
    events = decode_events(
        spark.createDataFrame([(value,) for value in values], "value binary"),
        event_types,
    )
    return events.select(*schemas.EVENT_COLUMNS).toArrow().to_pylist()


def make_order_message(**overrides) -> bytes:
    return json.dumps(
        {"data": ORDER | overrides, "id": "a", "timestamp": "2024-01-05"}
    ).encode()


def make_order_event(**overrides) -> dict:
    return {
        "id": "a",
        "timestamp": "2024-01-05",
        **ORDER,
        "total": Decimal("19.99"),
        **overrides,
    }


def test_malformed_or_non_object_json_decodes_to_all_nulls(spark):
    payload = shop.message(
        {"id": "a", "timestamp": "2024-01-05", **ORDER, "user_id": "mistyped"}
    )
    malformed = [payload[:length] for length in range(len(payload))]
    malformed += [
        None,
        b"null",
        b"12",
        b'"text"',
        b"[" + payload + b"]",
        b"\x8f\xc0",
        payload.replace(b'"a"', b'"\xff"'),
    ]
    malformed += [
        payload.replace(b'"mistyped"', b"bare"),
        payload.replace(b'"quantity": 3', b'"quantity" 3'),
    ]
    malformed += [payload.replace(b"mistyped", b"raw\nline break")]
    assert decode_messages(spark, malformed) == [
        dict.fromkeys(schemas.EVENT_COLUMNS)
    ] * len(malformed)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = {
        "user_id": ["64", "", 1.5, True, 2**63, {"user_id": 1}, [1]],
        "quantity": ["two", 2.5, 2**31],
        "items": [3, "none", "", {"product_id": 1}],
        "total": ["n/a", False, 1e17, [1]],
    }
    cases = [
        (name, value) for name, values in invalid_values.items() for value in values
    ]
    events = decode_messages(
        spark, [make_order_message(**{name: value}) for name, value in cases]
    )
    assert events == [make_order_event(**{name: None}) for name, _ in cases]


def test_type_mismatch_in_line_item_does_not_affect_other_items(spark):
    items = [
        {"product_id": "x", "quantity": 1},
        None,
        {"product_id": 2, "quantity": 0.5},
        {"product_id": 3},
    ]
    expected = [
        {"product_id": None, "quantity": 1},
        None,
        *({"product_id": id, "quantity": None} for id in (2, 3)),
    ]
    assert decode_messages(spark, [make_order_message(items=items)]) == [
        make_order_event(items=expected)
    ]


def test_totals_round_half_up_to_cents_and_unknown_keys_are_ignored(spark):
    messages = [
        make_order_message(total=total, extra={"total": 1})
        for total in (1.005, -1.005, 1.004, 7, 1e3)
    ]
    assert [str(event["total"]) for event in decode_messages(spark, messages)] == [
        "1.01",
        "-1.01",
        "1.00",
        "7.00",
        "1000.00",
    ]


def test_extreme_totals_parse_without_hanging_or_losing_precision(spark):
    raw_totals = [
        b"1e300000000",
        b"1e-300000000",
        b'"1e-300000000"',
        b"9999999999999999.99",
        b"null",
    ]
    events = decode_messages(
        spark, [make_order_message().replace(b"19.99", total) for total in raw_totals]
    )
    assert [event["total"] for event in events] == [
        None,
        0,
        None,
        Decimal("9999999999999999.99"),
        None,
    ]


def test_event_type_filter_matches_unicode_escapes_and_ignores_other_fields(spark):
    escaped_type = "".join(f"\\u{ord(char):04x}" for char in shop.PURCHASE)
    escaped_message = make_order_message().replace(
        shop.PURCHASE.encode(), escaped_type.encode()
    )
    view_message = make_order_message(event_type=shop.VIEW, note=shop.PURCHASE)
    assert (
        decode_messages(
            spark,
            [make_order_message(), escaped_message, view_message, None],
            [EventType.PURCHASE],
        )
        == [make_order_event()] * 2
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_lake_round_trips_through_publish_and_decode(spark, request, tmp_path, folder):
    data = DataFolder(spark, request.getfixturevalue(folder))
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_lake(spark, data.lake_path, topic)
    assert_same_rows(
        decode_events(topic.read(spark)).select(*schemas.EVENT_COLUMNS), data.lake()
    )


def test_published_messages_are_single_lines_without_null_fields(spark, tmp_path):
    events = [
        shop.make_event(None, None, None),
        shop.make_event('a\n"é"', None, items=[None, (None, 2)], total="0.10"),
    ]
    published = collect_rows(
        publish_events(spark, shop.write_data_folder(tmp_path, events)).select(
            "message", "line_count"
        )
    )
    assert not any("\n" in message for message, _ in published)
    assert [(json.loads(message), line_count) for message, line_count in published] == [
        ({"data": {}}, None),
        (
            {
                "data": {
                    "event_type": 'a\n"é"',
                    "user_id": 1,
                    "items": [None, {"quantity": 2}],
                    "total": 0.1,
                }
            },
            2,
        ),
    ]
