"""Tests for the on-disk output and idempotency of the batch jobs."""

import logging
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from cartlake import schemas
from cartlake.functions.times import TimeRange, timestamp_literal
from cartlake.jobs import batch_layer, lake, validation
from cartlake.jobs.dashboard import refresh_dashboard
from cartlake.jobs.hourly import IncrementalHours
from cartlake.jobs.points import backfill_speed_store
from cartlake.jobs.serving import ViewSyncResult, Status, publish_views
from cartlake.jobs.views import read_views, refresh_views
from cartlake.metrics.publications import compute_revisions
from cartlake.metrics.views import VIEWS, View
from cartlake.operators.envelope import decode_events
from cartlake.plans.batch_layer import TOPIC_PUBLICATION_TIME
from cartlake.plans.data_folder import LAKE_END, LAST_WEEK, NOW, DataFolder
from cartlake.plans.statements import load_statements
from cartlake.sources.batch_folders import append_batch
from cartlake.sources.lake import read_lake
from cartlake.sources.live_store import LiveStore
from cartlake.sources.point_stores import BatchStore, PublicationLog, SpeedStore
from cartlake.streaming.consumer import Consumer
from tests import shop
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

STATEMENTS = load_statements()


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def test_refresh_overwrites_all_view_directories(spark, data, sample_dir, tmp_path):
    refresh_views(spark, DataFolder(spark, sample_dir).lake_path, str(tmp_path))
    refresh_views(spark, data.lake_path, str(tmp_path))
    assert {view_dir.name for view_dir in tmp_path.iterdir()} == {
        view.name for view in VIEWS
    }
    assert pq.read_table(tmp_path / "revenue_per_day").column_names == [
        "day",
        "revenue_dia",
        "num_orders",
    ]
    assert_matches_sql(
        read_views(spark, str(tmp_path)), data.path, STATEMENTS["refresh_batch_views"]
    )


def test_invalid_views_are_reported_and_valid_views_are_published(
    spark, tmp_path, caplog
):
    view_data = {
        "events_by_type": {"event_type": [None, "unknown"], "total_eventos": [1, 2]},
        "revenue_per_day": {
            "day": ["2024-01-01", "2024-01-02"],
            "revenue_dia": [9.5, None],
            "num_orders": [1, 2],
        },
        "avg_items_per_order": {"avg_items_per_order": pa.array([None], pa.float64())},
        "funnel_ratios": {
            "ratio": pa.array([], pa.string()),
            "value": pa.array([], pa.float64()),
        },
        "funnel_counts": {"wrong_column": [1]},
        "aov": {"avg_order_value": [5.0]},
    }
    for name, columns in view_data.items():
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "part-0.parquet")
    # Write a deliberately corrupt file alongside a valid one.
    (tmp_path / "aov" / "part-1.parquet").write_bytes(b"this is not a Parquet file")

    with caplog.at_level(logging.INFO, "cartlake"):
        report = publish_views(spark, str(tmp_path), str(tmp_path / "store"), NOW)
    assert {
        outcome for outcome in report.outcomes if outcome.status != Status.MISSING
    } == {
        ViewSyncResult("events_by_type", Status.WRITTEN, 1),
        ViewSyncResult("revenue_per_day", Status.WRITTEN, 2),
        ViewSyncResult("avg_items_per_order", Status.WRITTEN, 0),
        ViewSyncResult("funnel_ratios", Status.EMPTY),
        ViewSyncResult("funnel_counts", Status.UNREADABLE),
        ViewSyncResult("aov", Status.UNREADABLE),
    }
    assert "Published 3 points from 3 views, with 9 errors." in caplog.messages
    assert_same_rows(
        BatchStore(spark, str(tmp_path / "store")).points(),
        [
            (
                "events_by_type",
                "event_type",
                "unknown",
                "total",
                datetime(2024, 1, 31),
                3.0,
            ),
            ("revenue_per_day", None, None, "revenue", datetime(2024, 1, 1), 9.5),
            ("revenue_per_day", None, None, "num_orders", datetime(2024, 1, 1), 1.0),
            ("revenue_per_day", None, None, "num_orders", datetime(2024, 1, 2), 2.0),
        ],
    )


def test_batch_layer_reruns_after_interruption_and_populates_dashboard(
    spark, data, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    layer = batch_layer.BatchLayer.under(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_layer, "write_views", raise_interrupted)
        layer.run(spark, data.topic, TOPIC_PUBLICATION_TIME)
    for _ in range(2):
        assert layer.run(spark, data.topic, TOPIC_PUBLICATION_TIME).errors == 0
    assert_matches_sql(
        BatchStore(spark, layer.points).points(),
        data.path,
        STATEMENTS["batch_layer_end_to_end"],
    )

    consumer = Consumer(spark, data.topic, str(tmp_path / "progress"))
    live_store = LiveStore(spark, str(tmp_path / "live"))
    panels = collect_rows(
        refresh_dashboard(layer.points, consumer, live_store, LAST_WEEK)
    )
    batch_rows, speed_rows = (
        [row[2:] for row in panels if row[:2] == ("panel_events_per_hour", name)]
        for name in ("batch", "speed")
    )
    assert batch_rows and sorted(batch_rows) == sorted(speed_rows)


def test_legacy_lake_import_widens_types_and_is_idempotent(spark, tmp_path):
    order = shop.make_event(
        shop.PURCHASE, "2024-01-01", id="a", items=[(5, 2)], total="19.99"
    )
    legacy_schema = schemas.EVENT_SCHEMA.replace("bigint", "int").replace(
        schemas.MONEY_TYPE, "float"
    )
    spark.createDataFrame([order | {"total": 19.99}], legacy_schema).write.parquet(
        str(tmp_path / "old")
    )
    for _ in range(2):
        lake.import_lake(spark, str(tmp_path / "old"), str(tmp_path / "lake"))
    assert_same_rows(
        read_lake(spark, str(tmp_path / "lake")),
        [tuple(map(order.get, schemas.EVENT_COLUMNS))],
    )


def test_curation_overwrites_both_tables_and_preserves_all_columns(
    spark, data, sample_dir, tmp_path
):
    root = str(tmp_path)
    lake.curate_lake(spark, DataFolder(spark, sample_dir).lake_path, root)
    lake.curate_lake(spark, data.lake_path, root)
    curated = lake.read_curated(spark, root).select(*schemas.EVENT_COLUMNS)
    assert_same_rows(
        curated.unionByName(lake.read_quarantine(spark, root)), data.lake()
    )
    assert (tmp_path / "events" / "destination=curated" / "day=2024-01-28").is_dir()

    period = TimeRange(datetime(2024, 1, 27, 23), datetime(2024, 1, 28, 1))
    events_in_period = lake.read_curated(spark, root, period).drop("day")
    assert_same_rows(
        events_in_period, data.events().filter(period.contains("event_time"))
    )


def test_merge_is_idempotent_for_lake_and_rejects(spark, data, tmp_path):
    lake_path = str(tmp_path / "lake")
    rejects_path = str(tmp_path / "rejects")
    data.lake().write.parquet(lake_path)
    lake.merge_topic_into_lake(spark, data.topic, lake_path, rejects_path)
    merged = collect_rows(read_lake(spark, lake_path))
    lake.merge_topic_into_lake(spark, data.topic, lake_path, rejects_path)
    assert_same_rows(read_lake(spark, lake_path), merged)

    events = decode_events(data.records())
    recovered = read_lake(spark, lake_path).filter(lake.was_recovered())
    assert (
        not recovered.isEmpty()
        and recovered.exceptAll(events.select(*schemas.EVENT_COLUMNS)).isEmpty()
    )
    records_without_id = events.filter("coalesce(id, '') = ''").select(
        *data.records().columns
    )
    assert_same_rows(
        lake.open_rejects_table(spark, rejects_path).read(), records_without_id
    )


def test_append_rejects_spark_file_sink_directory(data, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        append_batch(data.lake(), str(tmp_path), "extra")


def test_quarantine_preserves_raw_bytes(spark, data, tmp_path):
    validation.validate_topic(spark, data.topic, str(tmp_path))
    accepted = validation.read_accepted(spark, str(tmp_path))
    expected_rejects = data.records().join(
        accepted, list(schemas.RECORD_KEY), "left_anti"
    )
    assert not accepted.isEmpty()
    assert_same_rows(
        validation.read_rejected(spark, str(tmp_path)).drop("verdict"), expected_rejects
    )


def test_backfill_is_idempotent(spark, data, tmp_path):
    store = SpeedStore(spark, str(tmp_path))
    store.load(data.speed_log())
    backfill_speed_store(spark, data.topic, str(tmp_path), NOW)
    first_run_points = collect_rows(store.points().drop("writes"))
    backfill_speed_store(spark, data.topic, str(tmp_path), NOW)
    assert_same_rows(store.points().drop("writes"), first_run_points)
    last_week_points = [
        point
        for point in first_run_points
        if datetime(2024, 1, 24) <= point[2] < datetime(2024, 1, 31)
    ]
    assert_same_rows(store.points(LAST_WEEK).drop("writes"), last_week_points)


def test_incremental_refresh_handles_out_of_order_batch_replay(spark, data, tmp_path):
    hourly_view = IncrementalHours(spark, str(tmp_path))
    hourly_view.rebuild(data.events())
    new_events = data.live_events().filter(
        col("record_time") >= timestamp_literal(LAKE_END)
    )
    first_batch = new_events.filter("partition_id = 0")
    second_batch = new_events.filter("partition_id > 0")
    for batch in (first_batch, second_batch, first_batch):
        hourly_view.fold(batch)
    assert_matches_sql(
        hourly_view.read(), data.path, STATEMENTS["incremental_view_refresh"]
    )


def test_overlapping_batches_count_each_record_once(spark, tmp_path):
    order = shop.message(shop.make_event(shop.PURCHASE, "2024-01-01", total="10"))
    records = spark.createDataFrame(
        pa.Table.from_pylist(
            shop.records([order] * 11, first_offset=58), shop.RECORDS_SCHEMA
        )
    )
    hourly_view = IncrementalHours(spark, str(tmp_path))
    for batch in (
        records.filter("record_offset <> 61"),
        records,
        records.filter("record_offset > 60"),
    ):
        hourly_view.fold(batch)
    assert collect_rows(hourly_view.read()) == [
        ("2024-01-01 00:00:00", 11, 11, 110.0, 11)
    ]


def test_publish_views_propagates_cluster_failures(spark, tmp_path, monkeypatch):
    def simulate_executor_failure(*args):
        return original_points(*args).withColumn(
            "tag_value", raise_error(lit("executor lost, as staged by the test"))
        )

    original_points = View.points
    monkeypatch.setattr(View, "points", simulate_executor_failure)
    spark.sql("SELECT 5.0 AS avg_order_value").write.parquet(str(tmp_path / "aov"))
    with pytest.raises(Exception, match="executor lost"):
        publish_views(spark, str(tmp_path), str(tmp_path / "store"), NOW)


def test_revisions_include_late_arriving_product_after_compaction(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"))
    history = PublicationLog(spark, str(tmp_path / "log"))
    store.table.merge_every = 2
    (tmp_path / "top_viewed_per_hour").mkdir()
    for day, view_counts in enumerate([{1: 5}, {1: 5, 2: 3}, {1: 8, 2: 4}], start=2):
        columns = {
            "hour": ["2024-01-01 10:00:00"] * len(view_counts),
            "product_id": list(view_counts),
            "views": list(view_counts.values()),
        }
        pq.write_table(
            pa.table(columns), tmp_path / "top_viewed_per_hour" / "part-0.parquet"
        )
        publish_views(
            spark, str(tmp_path), store, datetime(2024, 1, day), history=history
        )
    store.table.compact()
    bucket = "top_viewed_per_hour", "views", datetime(2024, 1, 1, 10)
    assert collect_rows(compute_revisions(history.read())) == [
        (*bucket, datetime(2024, 1, 2), 2, 1, 1, 5.0, 12.0)
    ]
