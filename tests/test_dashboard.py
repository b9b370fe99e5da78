"""Tests for the dashboard panels, using hand-computed expected rows, and for the live store that backs them."""

from datetime import UTC, datetime

import pytest

from cartlake.jobs import both_layers
from cartlake.jobs.dashboard import refresh_live_panels
from cartlake.operators.events import allocate_revenue
from cartlake.plans.batch_layer import LAKE_PUBLICATION_TIME
from cartlake.plans.dashboard import dashboard_refresh
from cartlake.plans.data_folder import LAST_WEEK, DataFolder
from cartlake.plans.statements import load_statements
from cartlake.sources.live_store import LiveStore
from cartlake.sources.topics import FolderTopic
from cartlake.streaming.consumer import Consumer
from tests import shop
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.shop import PURCHASE, VIEW, make_event


def test_panels_handle_ties_nulls_and_time_range_boundaries(spark, tmp_path):
    events = [
        make_event(VIEW, "2024-01-23T23:59:59.999999", 1),
        make_event(
            PURCHASE,
            "2024-01-24T00:00:00",
            2,
            items=[(10, 1), (9, 1), (None, 1), (8, 0)],
            total="1.00",
        ),
        make_event(PURCHASE, "2024-01-31T01:59:59+02:00", None, total=None),
        make_event(None, "2024-01-30T23:00:00", 1),
        make_event(PURCHASE, "2024-01-31T00:00:00", 1, total="500"),
    ]
    writes = [
        (2, "revenue_per_hour", None, None, "revenue", 7.0, 24),
        (1, "revenue_per_hour", None, None, "revenue", 9.0, 24),
        (3, "revenue_per_day", None, None, "revenue", 8.0, 23),
        (4, "events_per_hour", None, None, "event_count", 3.9, 30),
        (5, "events_by_type", "event_type", "gone", "total", 4.0, 25),
        (6, "events_by_type", "event_type", "gone", "total", 5.0, 31),
        (7, "top_users", "user_id", "left", "total_events", 99.0, 25),
        (8, "top_users", "user_id", "9", "total_events", 6.0, 26),
        (9, "top_products_by_qty", "product_id", "none", "total_qty", 2.5, 26),
        (11, "funnel_counts", "stage", "buys", "count", 1.0, 25),
        (10, "funnel_counts", "stage", "buys", "count", 2.0, 26),
        (12, "funnel_ratios", "ratio", "add_to_buy", "value", 1.5, 26),
    ]
    batch_log = [
        dict(
            zip(
                shop.BATCH_LOG_SCHEMA.names,
                (*write, datetime(2024, 1, day, tzinfo=UTC)),
            )
        )
        for *write, day in writes
    ]
    first_hour = datetime(2024, 1, 24)
    last_hour = datetime(2024, 1, 30, 23)
    expected = [
        ("revenue_per_hour", "batch", first_hour, None, 7.0),
        ("events_per_hour", "batch", datetime(2024, 1, 30), None, 3.0),
        ("events_by_type", "batch", None, "gone", 4.0),
        ("top_users_batch", "batch", None, "9", 6.0),
        ("top_products_by_qty", "batch", None, "none", 2.5),
        ("funnel_counts", "batch", None, "buys", 2.0),
        ("funnel_ratios", "batch", None, "add_to_buy", 1.5),
        ("aov", "batch", None, None, None),
        ("revenue_per_hour", "speed", first_hour, None, 1.0),
        ("revenue_per_hour", "speed", last_hour, None, 0.0),
        ("events_per_hour", "speed", first_hour, None, 1.0),
        ("events_per_hour", "speed", last_hour, None, 2.0),
        ("events_by_type", "speed", None, PURCHASE, 2.0),
        ("events_by_type", "speed", None, "unknown", 1.0),
        *(
            ("top_products_by_revenue", "speed", None, *share)
            for share in [("10", 0.33), ("9", 0.33), ("none", 0.34)]
        ),
        ("aov", "speed", None, None, 1.0),
        *(
            ("top_users_live", "speed", None, user_id, 1.0)
            for user_id in ("1", "2", None)
        ),
    ]
    data_dir = shop.write_data_folder(
        tmp_path, topic=shop.records(map(shop.message, events)), batch_log=batch_log
    )
    assert_same_rows(
        dashboard_refresh(spark, data_dir),
        [(f"panel_{name}", *rest) for name, *rest in expected],
    )


def test_refresh_decodes_only_new_records_and_prunes_day_partitions(
    spark, tmp_path, configure, capsys
):
    def collect_hourly_counts(panels_df) -> list[tuple]:
        return sorted(
            collect_rows(
                panels_df.filter("panel = 'panel_events_per_hour'").select(
                    "bucket_time", "value"
                )
            )
        )

    configure("spark.sql.maxMetadataStringLength", "1000")
    topic = tmp_path / "topic"
    store = LiveStore(spark, str(tmp_path / "store"))
    consumer = Consumer(spark, FolderTopic(str(topic)), str(tmp_path / "checkpoint"))
    shop.write_topic_file(
        topic,
        shop.records(
            shop.message(make_event(VIEW, day))
            for day in ("2024-01-28", "2024-01-02", None)
        ),
    )
    refresh_live_panels(consumer, store, LAST_WEEK)

    next(topic.iterdir()).write_bytes(b"expired, as staged by the test")
    [late_record] = shop.records(
        [shop.message(make_event(VIEW, "2024-01-24T05:30:00"))], first_offset=3
    )
    shop.write_topic_file(
        topic, [late_record | {"record_time": datetime(2024, 2, 2, 6, tzinfo=UTC)}]
    )
    panels_df = refresh_live_panels(consumer, store, LAST_WEEK)
    expected = [(datetime(2024, 1, 24, 5), 1.0), (datetime(2024, 1, 28), 1.0)]
    assert collect_hourly_counts(panels_df) == expected
    panels_df.explain()
    plan = capsys.readouterr().out
    assert "from_json" not in plan and "PartitionFilters: [isnotnull(day" in plan

    store.compact()
    assert (
        collect_hourly_counts(refresh_live_panels(consumer, store, LAST_WEEK))
        == expected
    )


def test_batch_layer_failure_does_not_block_speed_layer_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    pipeline = both_layers.LambdaPipeline(spark, str(tmp_path))
    events_df = DataFolder(spark, awkward_dir).lake()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("cartlake.jobs.batch_layer.write_views", raise_interrupted)
        pipeline.run(events_df, LAKE_PUBLICATION_TIME, LAST_WEEK)
    assert (tmp_path / "speed" / "events").is_dir()
    panels_df = pipeline.run(events_df, LAKE_PUBLICATION_TIME, LAST_WEEK)
    assert_matches_sql(
        panels_df, awkward_dir, load_statements()["both_layers_end_to_end"]
    )


def test_allocates_large_order_revenue_to_the_cent(spark):
    order = make_event(
        PURCHASE,
        "2024-01-01",
        items=[(product_id, 1) for product_id in range(200_000)],
        total="3000.00",
    )
    allocations = collect_rows(
        allocate_revenue(shop.create_events_df(spark, [order])).selectExpr(
            "product_id", "CAST(cents AS int)"
        )
    )
    assert allocations == [
        (product_id, 1 + product_id % 2) for product_id in range(200_000)
    ]
