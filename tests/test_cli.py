import pyarrow.parquet as pq
import pytest

from cartlake.cli import TOKEN_ENV_VAR, main
from tests import shop


@pytest.fixture
def cartlake(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a new data directory whose lake and topic hold the same two events."""
    events = [
        shop.make_event(shop.VIEW, "2024-01-28T10:00:00", id="a", product_id=5),
        shop.make_event(
            shop.PURCHASE, "2024-01-28T10:05:00", id="b", items=[(5, 2)], total="30"
        ),
    ]
    shop.write_data_folder(tmp_path, events, shop.records(map(shop.message, events)))
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def column(path, name) -> list:
    return pq.read_table(path, columns=[name])[name].to_pylist()


def test_end_to_end_from_topic_replay_to_dashboard(cartlake, tmp_path):
    assert cartlake("replay @/lake_events.parquet @/topic") == 0
    assert cartlake("ingest @/topic @/lake --checkpoint @/ingest") == 0
    assert cartlake("refresh-views @/lake @/raw-views") == 0
    assert (
        cartlake("curate @/lake @/curated")
        == cartlake("refresh-views @/curated @/views --curated")
        == 0
    )
    assert cartlake("publish-views @/views @/batch --at 2024-01-29") == 0
    assert cartlake("speed-layer @/topic @/speed --checkpoint @/live") == 0
    assert cartlake("export-lines @/speed @/batch @/lines") == 0
    assert cartlake("live-events @/topic @/events --checkpoint @/seen") == 0
    assert (
        cartlake("compact-live-store @/events") == cartlake("compact-lake @/lake") == 0
    )
    assert (
        cartlake(
            "dashboard @/batch @/topic @/events --checkpoint @/seen --stop 2024-01-30 --output @/panels"
        )
        == 0
    )
    panels = pq.read_table(tmp_path / "panels").to_pylist()
    assert [row["value"] for row in panels if row["panel"] == "panel_aov"] == [
        30.0,
        30.0,
    ]
    assert (
        sum(
            file.read_text().count("sales,")
            for file in tmp_path.glob("lines/speed/part-*")
        )
        == 2
    )


def test_materializes_and_reads_live_view(cartlake, capsys):
    cartlake(
        "live buyer-revenue @/topic_records.parquet @/buyers --checkpoint @/live --history @/lake_events.parquet"
    )
    cartlake("read-live buyer-revenue @/buyers")
    assert "|2024-01-28 10:00:00|new" in capsys.readouterr().out


def test_rebuilds_merges_and_compacts_hourly_aggregates(cartlake, tmp_path, capsys):
    cartlake("rebuild-hours @/lake_events.parquet @/hours")
    cartlake(
        "fold-hours @/topic_records.parquet @/hours --sent-since 2024-01-28T00:00:01 --output @/result"
    )
    assert column(tmp_path / "result", "eventos_por_hora") == [3]
    cartlake("compact hours @/hours")
    assert capsys.readouterr().out.count("/hours/commits=") == 2


def test_incremental_aggregation_of_growing_topic_matches_full_recompute(
    cartlake, tmp_path
):
    for run in ("first", "second"):
        cartlake("replay @/lake_events.parquet @/topic")
        cartlake(f"fold-hours @/topic @/hours --output @/{run}")
    assert column(tmp_path / "first", "revenue_hora") + column(
        tmp_path / "second", "revenue_hora"
    ) == [30.0, 60.0]


@pytest.mark.parametrize(
    ("line", "output", "name"),
    [
        ("curate @/lake_events.parquet @/out", "out/events/destination=curated", "id"),
        (
            "validate @/topic_records.parquet @/out",
            "out/records/destination=accepted",
            "id",
        ),
        ("recover @/topic_records.parquet @/empty @/rejects", "empty", "id"),
        ("backfill @/topic_records.parquet @/out", "out", "total"),
        (
            "batch-layer @/topic_records.parquet @/out",
            "out/views/events_by_type",
            "event_type",
        ),
        (
            "fan-out @/topic_records.parquet @/out --checkpoint @/progress",
            "out/points",
            "total",
        ),
        (
            "deduplicate @/topic_records.parquet @/out --checkpoint @/progress",
            "out",
            "id",
        ),
        ("query events_by_type @ --output @/out", "out", "event_type"),
    ],
)
def test_command_writes_a_row_per_event(cartlake, tmp_path, line, output, name):
    (tmp_path / "empty").mkdir()
    assert cartlake(line) == 0
    assert len(set(column(tmp_path / output, name))) == 2


def test_tail_prints_events(cartlake, capsys):
    cartlake("tail @/topic_records.parquet --checkpoint @/tail")
    assert shop.PURCHASE in capsys.readouterr().out


def test_publishing_missing_views_exits_with_an_error(cartlake):
    assert cartlake("publish-views @/nowhere @/batch") == 1


def test_sending_points_requires_auth_token(cartlake, monkeypatch):
    monkeypatch.delenv(TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=TOKEN_ENV_VAR):
        cartlake(
            "publish-views @/views @/batch --send-to https://db.example shop batch"
        )
