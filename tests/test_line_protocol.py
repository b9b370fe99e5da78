import json
import re
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from cartlake.jobs.points import export_lines
from cartlake.jobs.serving import ViewSyncResult, Status, publish_views
from cartlake.jobs.views import write_views
from cartlake.plans.data_folder import NOW, DataFolder
from cartlake.plans.points import export_point_lines
from cartlake.sources.line_endpoint import LineEndpoint
from cartlake.sources.point_stores import SpeedStore
from cartlake.streaming.consumer import Consumer, run
from cartlake.streaming.delivery import speed_layer
from tests import shop
from tests.comparison import collect_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass
class RecordingConnection:
    """Fake HTTP connection and response that records each accepted request to a file."""

    folder: str
    usual_status: int

    def request(self, method, target, body, headers):
        self.status = 400 if b"invalid" in body else self.usual_status
        if self.status == 204:
            request = json.dumps([method, target, headers, body.decode()])
            Path(self.folder, f"{uuid.uuid4()}.request").write_text(request)

    def getresponse(self):
        return self

    def read(self):
        return b"answer"

    def close(self):
        pass


@dataclass(frozen=True)
class RecordingEndpoint(LineEndpoint):
    connection: RecordingConnection | None = None

    def connect(self):
        return self.connection

    def requests(self) -> list[list]:
        return [
            json.loads(file.read_text())
            for file in Path(self.connection.folder).glob("*.request")
        ]

    def lines(self) -> list[str]:
        return sorted(line for *_, body in self.requests() for line in body.split("\n"))


def make_recording_endpoint(output_dir, status=204) -> RecordingEndpoint:
    # The URL and token are dummy test values.
    connection = RecordingConnection(str(output_dir), status)
    return RecordingEndpoint(
        "https://db.example/base/",
        "my shop",
        "live",
        "not-a-token",
        4,
        connection=connection,
    )


def parse_line(line: str) -> tuple:
    def unescape(text):
        return re.sub(
            r"\\(.)",
            lambda match: {"n": "\n", "r": "\r", "t": "\t"}.get(match[1], match[1]),
            text,
        )

    def parse_pairs(parts):
        return dict(map(unescape, re.split(r"(?<!\\)=", part)) for part in parts)

    series, fields, nanoseconds = re.split(r"(?<!\\) ", line)
    measurement, *tags = re.split(r"(?<!\\),", series)
    field_values = {
        name: text if text.endswith("i") else float(text)
        for name, text in parse_pairs(fields.split(",")).items()
    }
    return (
        unescape(measurement),
        parse_pairs(tags),
        field_values,
        EPOCH + timedelta(microseconds=int(nanoseconds) // 1000),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_points_round_trip_through_line_protocol(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for row in shop.read_table(data_dir, "speed_points"):
        tags = {name: row[name] for name in ("event_type", "product_id") if row[name]}
        fields = {name: row[name] for name in ("quantity", "total")}
        expected["speed", row["write_seq"]] = "sales", tags, fields, row["point_time"]
    for row in shop.read_table(data_dir, "batch_points"):
        tags = (
            {row["tag_key"]: row["tag_value"]}
            if row["tag_key"] and row["tag_value"]
            else {}
        )
        is_integer = row["field"] in (
            "num_orders",
            "event_count",
            "total",
            "views",
            "total_events",
            "count",
        )
        fields = {row["field"]: f"{int(row['value'])}i" if is_integer else row["value"]}
        expected["batch", row["write_seq"]] = (
            row["measurement"],
            tags,
            fields,
            row["point_time"],
        )
    exported = collect_rows(export_point_lines(spark, data_dir))
    assert {
        (layer, write_seq): parse_line(line)
        for layer, write_seq, _, _, line in exported
    } == expected
    assert all(
        line.startswith(f"{series} ") and line.endswith(f" {timestamp}")
        for _, _, series, timestamp, line in exported
    )


def test_export_writes_escaped_lines_to_one_directory_per_layer(spark, tmp_path):
    speed_row = dict(
        zip(shop.SPEED_LOG_SCHEMA.names, [1, "é\r\n", "", 2.0, 0.1, EPOCH])
    )
    batch_row = dict(
        zip(
            shop.BATCH_LOG_SCHEMA.names,
            [1, "a=b, c", "k=", "v, =\\", "views", -2.9, EPOCH.replace(year=2300)],
        )
    )
    data = DataFolder(
        spark,
        shop.write_data_folder(tmp_path, speed_log=[speed_row], batch_log=[batch_row]),
    )
    export_lines(data.speed_log(), data.batch_log(), str(tmp_path))
    output_by_layer = {
        file.parent.name: file.read_text(encoding="utf-8")
        for file in tmp_path.glob("*/part-*")
    }
    assert output_by_layer == {
        "speed": r"sales,event_type=é\r\n quantity=2.0,total=0.1 0" + "\n",
        "batch": r"a=b\,\ c,k\==v\,\ \=\  views=-2i 10413792000000000000" + "\n",
    }


def test_endpoint_writes_all_lines_in_chunks(spark, tmp_path):
    endpoint = make_recording_endpoint(tmp_path)
    assert (
        endpoint.write(
            spark.range(10, numPartitions=2).selectExpr("concat('m v=', id) AS line")
        )
        == 10
    )
    assert endpoint.lines() == [f"m v={i}" for i in range(10)]
    assert len(endpoint.requests()) == 4
    method, target, headers, _ = endpoint.requests()[0]
    assert (method, target) == (
        "POST",
        "/base/api/v2/write?org=my+shop&bucket=live&precision=ns",
    )
    assert headers[
        "Authorization"
    ] == "Token not-a-token" and "not-a-token" not in repr(endpoint)


def test_write_fails_on_rejected_request(spark, tmp_path):
    with pytest.raises(PythonException, match="status 401"):
        make_recording_endpoint(tmp_path, status=401).write(
            spark.range(1, numPartitions=1).selectExpr("'m v=1' AS line")
        )


@pytest.mark.parametrize("refused", [1, 3, 4, 100])
def test_write_fails_on_any_invalid_line(spark, tmp_path, refused):
    lines = spark.range(100, numPartitions=1).selectExpr(
        f"if(id < {refused}, 'invalid', 'm v=1') AS line"
    )
    with pytest.raises(PythonException, match="status 400"):
        replace(make_recording_endpoint(tmp_path), lines_per_request=100).write(lines)


def test_micro_batch_with_rejected_point_fails_and_is_retried(spark, tmp_path):
    data_dir = shop.write_data_folder(
        tmp_path,
        topic=shop.records([shop.message(shop.make_event(shop.VIEW, "1970-01-01"))]),
    )
    consumer = Consumer(
        spark, DataFolder(spark, data_dir).topic, str(tmp_path / "checkpoint")
    )
    store = SpeedStore(spark, str(tmp_path / "speed"))
    with pytest.raises(StreamingQueryException, match="status 400"):
        run(
            speed_layer(
                consumer, store, endpoint=make_recording_endpoint(tmp_path, status=400)
            )[0]
        )
    run(speed_layer(consumer, store, endpoint=make_recording_endpoint(tmp_path))[0])
    assert len(make_recording_endpoint(tmp_path).lines()) == store.points().count() == 1


def test_rejected_view_is_reported_without_blocking_other_views(spark, tmp_path):
    events = [
        shop.make_event("invalid", "2024-01-01"),
        shop.make_event(shop.VIEW, "2024-01-01", product_id=1),
    ]
    events.append(
        shop.make_event(shop.PURCHASE, "2024-01-01", items=[(1, 1)], total="5")
    )
    write_views(shop.create_events_df(spark, events), str(tmp_path / "views"))
    report = publish_views(
        spark,
        str(tmp_path / "views"),
        str(tmp_path / "batch"),
        NOW,
        make_recording_endpoint(tmp_path),
    )
    assert (
        report.errors == 1
        and ViewSyncResult("events_by_type", Status.REFUSED) in report.outcomes
    )
    assert (
        len({parse_line(line)[0] for line in make_recording_endpoint(tmp_path).lines()})
        == 12
    )


def test_export_fails_on_int64_overflow(spark, tmp_path):
    row = dict(
        zip(shop.BATCH_LOG_SCHEMA.names, [1, "m", None, None, "views", 2.0**63, EPOCH])
    )
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        export_point_lines(spark, shop.write_data_folder(tmp_path, batch_log=[row]))


def test_batch_and_speed_layers_write_points_to_endpoint(spark, tmp_path):
    orders = [
        shop.message(shop.make_event(shop.PURCHASE, "1970-01-01", total=total))
        for total in ("1", "2")
    ]
    data = DataFolder(
        spark, shop.write_data_folder(tmp_path, topic=shop.records(orders))
    )
    endpoint = make_recording_endpoint(tmp_path)
    consumer = Consumer(spark, data.topic, str(tmp_path / "checkpoint"))
    run(
        *speed_layer(
            consumer, SpeedStore(spark, str(tmp_path / "speed")), endpoint=endpoint
        )
    )
    spark.sql("SELECT 'buys' AS stage, 2 AS count").write.parquet(
        str(tmp_path / "views" / "funnel_counts")
    )
    publish_views(
        spark, str(tmp_path / "views"), str(tmp_path / "batch"), NOW, endpoint
    )
    assert endpoint.lines() == [
        "funnel_counts,stage=buys count=2i 1706659200000000000",
        "sales,event_type=compra,product_id=none quantity=0.0,total=2.0 0",
    ]
