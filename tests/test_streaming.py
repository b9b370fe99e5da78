"""Test that streaming results are independent of batch boundaries, arrival order and failures."""

import random
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlake import schemas
from cartlake.operators.envelope import decode_events
from cartlake.plans.data_folder import NOW, DataFolder
from cartlake.plans.statements import load_statements, render_statement
from cartlake.plans.streams import console_tail, stream_dedup_events
from cartlake.sources.batch_folders import read_batches
from cartlake.sources.lake import read_lake
from cartlake.sources.point_stores import SpeedStore
from cartlake.sources.topics import FolderTopic
from cartlake.streaming import aggregates, delivery, shoppers
from cartlake.streaming.consumer import Consumer, StreamJob, run
from tests import shop
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.shop import ADD, CHANGE, PURCHASE, VIEW, make_event

STATEMENTS = load_statements()
LIVE_VIEWS = {
    "stream_hourly_metrics": aggregates.HourlyMetrics,
    "stream_late_events": aggregates.Lateness,
    "stream_sliding_product_views": aggregates.SlidingProductViews,
    "stream_top_lists": aggregates.TopLists,
    "stream_user_sessions": shoppers.Sessions,
    "stream_open_carts": shoppers.OpenCarts,
    "stream_cart_conversion": shoppers.CartConversion,
    "stream_new_and_returning_revenue": shoppers.BuyerRevenue,
}


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def consumer(spark, tmp_path, topic):
    return Consumer(
        spark, FolderTopic(str(topic), files_per_batch=1), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def shuffled_topic(topic, awkward_dir):
    """Write the edge-case records to the topic in random order, as three batches."""
    records = shop.read_table(awkward_dir, "topic_records")
    random.Random(0).shuffle(records)
    for batch_index in range(3):
        shop.write_topic_file(topic, records[batch_index::3])


@pytest.fixture
def send(topic):
    """Return a function that publishes events to the topic as one batch."""

    def send_batch(*events):
        shop.write_topic_file(
            topic,
            shop.records(
                map(shop.message, events), first_offset=100 * len(list(topic.iterdir()))
            ),
        )

    return send_batch


def inject_failure_after_write(write_fn, call: int):
    """Wrap ``write_fn`` so that invocation number ``call`` (1-based) raises after the write completes."""
    calls = []

    def write_and_fail(*args, **kwargs):
        write_fn(*args, **kwargs)
        calls.append(args)
        if len(calls) == call:
            raise OSError("failure staged by the test")

    return write_and_fail


def run_until_failure(*jobs: StreamJob) -> None:
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        run(*jobs)


def inject_second_batch_failure(job: StreamJob) -> StreamJob:
    return replace(job, write=inject_failure_after_write(job.write, call=2))


def decode_all_events(spark, data_dir):
    return decode_events(DataFolder(spark, data_dir).records()).select(
        *schemas.EVENT_COLUMNS
    )


def assert_deduplicated_by_id(actual_rows: list[tuple], data_dir: str) -> None:
    statement = "SELECT id, partition_id, record_offset, event_time, event_type, user_id, total FROM decoded"
    source_rows = [
        row for row in run_sql(data_dir, render_statement(statement))[1] if row[0]
    ]
    assert sorted(row[0] for row in actual_rows) == sorted(
        {row[0] for row in source_rows}
    )
    assert set(actual_rows) <= set(source_rows)


def test_ingest_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, awkward_dir, consumer, shuffled_topic
):
    lake_path = str(tmp_path / "lake")
    run_until_failure(inject_second_batch_failure(delivery.ingest(consumer, lake_path)))
    for _ in range(2):
        run(delivery.ingest(consumer, lake_path))
        assert_same_rows(
            read_lake(spark, lake_path), decode_all_events(spark, awkward_dir)
        )


def test_ingest_with_new_checkpoint_appends_to_existing_lake(
    spark, tmp_path, consumer, send
):
    send(make_event(VIEW, "2024-01-01"))
    for checkpoint in ("old", "new"):
        run(delivery.ingest(consumer.branch(checkpoint), str(tmp_path / "lake")))
    assert read_lake(spark, str(tmp_path / "lake")).count() == 2


def test_speed_layer_stores_each_point_exactly_once(
    spark, tmp_path, awkward_dir, consumer, shuffled_topic
):
    store = SpeedStore(spark, str(tmp_path / "store"))
    points_job, debug_job = delivery.speed_layer(consumer, store, NOW)
    run_until_failure(inject_second_batch_failure(points_job), debug_job)
    assert spark.streams.active == []
    run(points_job, debug_job)
    expected = [
        row[1:] for row in run_sql(awkward_dir, STATEMENTS["speed_layer_points"])[1]
    ]
    assert_same_rows(store.points().drop("writes"), expected)
    assert sum(row[-1] for row in collect_rows(store.points())) == len(
        shop.read_table(awkward_dir, "topic_records")
    )


def test_empty_batch_writes_no_points(spark, tmp_path, consumer, send):
    send()
    store = SpeedStore(spark, str(tmp_path / "store"))
    run(*delivery.speed_layer(consumer, store))
    assert not store.table.exists()


def test_invalid_event_time_defaults_to_processing_time(
    spark, tmp_path, consumer, send
):
    send(make_event(VIEW, "yesterday"))
    store = SpeedStore(spark, str(tmp_path / "store"))
    start_time = datetime.now(UTC).replace(tzinfo=None)
    run(*delivery.speed_layer(consumer, store))
    [(point_time,)] = collect_rows(store.points().select("point_time"))
    assert start_time <= point_time <= datetime.now(UTC).replace(tzinfo=None)


def test_fan_out_recovers_both_sinks_after_one_fails(
    spark, tmp_path, awkward_dir, consumer, shuffled_topic
):
    points_path = str(tmp_path / "points")
    debug_path = str(tmp_path / "debug")
    points_job, debug_job = delivery.fan_out(consumer, points_path, debug_path, NOW)
    run_until_failure(inject_second_batch_failure(points_job), debug_job)
    run(points_job, debug_job)
    assert_same_rows(
        read_lake(spark, debug_path), decode_all_events(spark, awkward_dir)
    )
    offsets_df = read_batches(
        spark, points_path, "partition_id bigint, record_offset bigint"
    )
    assert_same_rows(
        offsets_df, DataFolder(spark, awkward_dir).records().select(*schemas.RECORD_KEY)
    )


def test_deduplicates_by_id_across_batches_and_restarts(
    spark, tmp_path, awkward_dir, consumer, shuffled_topic
):
    job = delivery.deduplicate(consumer, str(tmp_path / "passed"))
    run_until_failure(inject_second_batch_failure(job))
    run(job)
    deduplicated_df = read_batches(
        spark, str(tmp_path / "passed"), delivery.EVENT_WITH_OFFSET_SCHEMA
    )
    columns = [
        "id",
        *schemas.RECORD_KEY,
        "event_time",
        "event_type",
        "user_id",
        "total",
    ]
    assert_deduplicated_by_id(
        collect_rows(deduplicated_df.select(*columns)), awkward_dir
    )


def test_deduplicates_sample_data_by_id(spark, sample_dir):
    assert_deduplicated_by_id(
        collect_rows(stream_dedup_events(spark, sample_dir)), sample_dir
    )


def test_console_tail_prints_untruncated_values_and_resumes(consumer, send, capsys):
    send(
        *(make_event(VIEW, "2024-01-01", id=f"first-{i}-{'x' * 60}") for i in range(25))
    )
    run(delivery.console_tail(consumer))
    output = capsys.readouterr().out
    assert "25 records" in output and output.count("x" * 60) == 20
    send(make_event(VIEW, "2024-01-01", id="second"))
    run(delivery.console_tail(consumer))
    output = capsys.readouterr().out
    assert "second" in output and "first" not in output


def test_console_tail_shows_earliest_sample_records(spark, sample_dir):
    statement = """
        SELECT partition_id, record_offset, id, count(*) OVER () AS batch_records FROM messages
        ORDER BY record_time, partition_id, record_offset LIMIT 20"""
    actual_df = console_tail(spark, sample_dir).select(
        *schemas.RECORD_KEY, "id", "batch_records"
    )
    assert_matches_sql(actual_df, sample_dir, render_statement(statement))


def test_from_latest_skips_only_initial_backlog(spark, tmp_path, consumer, send):
    progress = aggregates.PartitionProgress(spark, str(tmp_path / "progress"))
    for total in ("1", "20", "300"):
        send(make_event(PURCHASE, None, total=total))
        run(progress.job(replace(consumer, from_latest=True)))
    assert collect_rows(progress.read()) == [(0, 2, 100, 200, 2, 320.0)]


@pytest.mark.parametrize(("from_latest", "records"), [(False, 3), (True, 2)])
def test_files_with_old_modification_times_are_consumed_once(
    spark, tmp_path, topic, consumer, from_latest, records
):
    lake_path = str(tmp_path / "lake")
    for offset, age in enumerate(
        [timedelta(0), timedelta(minutes=2), timedelta(days=9)]
    ):
        shop.write_topic_file(topic, shop.records([b"{}"], offset), age)
        run(delivery.ingest(replace(consumer, from_latest=from_latest), lake_path))
    assert read_lake(spark, lake_path).count() == records


def test_single_user_batch_reads_only_that_users_state_bucket(
    spark, tmp_path, consumer, send
):
    history_df = shop.create_events_df(
        spark, [make_event(PURCHASE, "2023-01-01", user) for user in range(200)]
    )
    carts = shoppers.OpenCarts(spark, str(tmp_path))
    buyers = shoppers.BuyerRevenue(spark, str(tmp_path), history_df)
    send(
        *(
            make_event(ADD, "2024-01-01", user, product_id=9, quantity=1)
            for user in range(200)
        )
    )
    run(carts.job(consumer.branch("carts")), buyers.job(consumer.branch("buyers")))
    other_files = [
        file
        for file in tmp_path.glob("**/bucket=*/*.parquet")
        if 7 not in pq.read_table(file)[0].to_pylist()
    ]
    assert len(other_files) >= 2 * (shoppers.USER_BUCKETS - 2)
    for file in other_files:
        file.write_bytes(b"damaged by the test, so that opening it fails")
    send(make_event(PURCHASE, "2024-01-02", 7, total="5"))
    run(carts.job(consumer.branch("carts")), buyers.job(consumer.branch("buyers")))
    assert carts.read().count() == 199
    assert collect_rows(buyers.read()) == [("2024-01-02 00:00:00", "returning", 1, 5.0)]


def test_late_event_merges_two_sessions(spark, tmp_path, consumer, send):
    view = shoppers.Sessions(spark, str(tmp_path / "sessions"))
    send(
        make_event(VIEW, "2024-01-01T23:30:00"),
        make_event(PURCHASE, "2024-01-02T00:30:00", total="5"),
    )
    run(view.job(consumer))
    assert view.read().count() == 2
    send(make_event(VIEW, "2024-01-02T00:00:00"))
    run(view.job(consumer))
    assert collect_rows(view.read()) == [
        (1, datetime(2024, 1, 1, 23, 30), datetime(2024, 1, 2, 0, 30), 3, 1, 5.0)
    ]


def test_late_cart_events_are_applied_in_event_time_order(
    spark, tmp_path, consumer, send
):
    view = shoppers.OpenCarts(spark, str(tmp_path / "carts"))
    batches = [
        (
            [
                make_event(ADD, f"2024-01-0{day}", product_id=9, quantity=day)
                for day in (1, 3, 5)
            ],
            [(9,)],
        ),
        ([make_event(CHANGE, "2024-01-02", product_id=9, quantity=20)], [(28,)]),
        ([make_event(PURCHASE, "2024-01-05")], []),
    ]
    for events, expected_quantities in batches:
        send(*events)
        run(view.job(consumer))
        assert collect_rows(view.read().select("quantity")) == expected_quantities


def test_unchanged_product_enters_top_k_when_leader_quantity_decreases(
    spark, tmp_path, consumer, send
):
    view = aggregates.TopLists(spark, str(tmp_path / "lists"), k=1)
    for items in ([(1, 9), (2, 5)], [(1, -6)]):
        send(make_event(PURCHASE, "2024-01-01", items=items))
        run(view.job(consumer))
    assert_same_rows(
        view.read(), [("top_products_by_qty", 1, 2, 5), ("top_users", 1, 1, 2)]
    )


def test_max_delay_drops_only_late_events_despite_future_timestamps(
    spark, tmp_path, consumer, send
):
    view = aggregates.HourlyMetrics(
        spark, str(tmp_path / "hours"), max_delay=timedelta(hours=2)
    )
    for timestamps in (
        ["2024-01-27T23:10:00", "2024-03-01"],
        ["2024-01-27T22:10:00", "2024-01-20"],
    ):
        send(*(make_event(VIEW, timestamp) for timestamp in timestamps))
        run(view.job(consumer))
    expected_hours = "2024-01-27 22:00:00", "2024-01-27 23:00:00", "2024-03-01 00:00:00"
    assert_same_rows(view.read().select("hour"), [(hour,) for hour in expected_hours])


def test_job_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, tmp_path, consumer, send
):
    view = aggregates.HourlyMetrics(spark, str(tmp_path / "hours"))
    query = view.job(replace(consumer, every="100 milliseconds")).start()
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        time.sleep(0.3)
        send(make_event(VIEW, "2024-01-01"))
        query.processAllAvailable()
        assert query.isActive and view.read().count() == 1
    finally:
        query.stop()
