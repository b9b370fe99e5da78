import random
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, inline, lit, struct

from cartlake.sources.keyed_table import KeyedTable
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = "key int, value bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], **options
    )


@pytest.fixture
def frame(spark):
    def create_df(*rows, columns=("key", "value")):
        structs = [
            struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
            for row in rows
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    return create_df


def test_uninitialized_table_is_empty(open_table):
    assert not open_table().exists()
    assert collect_rows(open_table().read()) == []


def test_upserts_and_deletes_match_dict_semantics_across_merges(
    open_table, frame, tmp_path
):
    table, expected, rng = (
        open_table(merge_every=2, partition_by={"odd": col("key") % 2}),
        {},
        random.Random(0),
    )
    for commit in range(11):
        changes = [
            (key, commit, rng.random() < 0.4)
            for key in rng.sample([None, *range(7)], 3)
        ]
        table.upsert(frame(*changes, columns=("key", "value", "deleted")))
        expected = {
            key: value
            for key, value in expected.items()
            if key not in [change[0] for change in changes]
        }
        expected |= {key: value for key, value, deleted in changes if not deleted}
        assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.iterdir())) <= 5
    assert_same_rows(
        table.read(col("odd") == 1),
        [row for row in expected.items() if row[0] in (1, 3, 5)],
    )


def test_upsert_is_idempotent_per_batch_id_after_compaction(open_table, frame):
    for batch_id in ("first", "second", "second"):
        open_table(counters=["value"]).upsert(frame((1, 10)), batch_id)
        open_table(counters=["value"]).compact()
    assert collect_rows(open_table(counters=["value"]).read()) == [(1, 20)]


def test_stale_upsert_does_not_overwrite_newer_version(open_table, frame):
    table = open_table(newest_by=["value"])
    table.upsert(frame((1, 9), (2, 1)))
    table.upsert(frame((1, 5), (2, 5)))
    assert_same_rows(table.read(), [(1, 9), (2, 5)])


def test_update_commits_only_changed_rows(open_table, frame):
    table = open_table()
    table.upsert(frame((1, 1), (2, 2), (3, 3), (4, 4)))
    existing_rows = table.fetch(frame((1,), (2,), (3,), (3,), (9,)))
    table.update(existing_rows, frame((1, 1), (2, 20), (None, 0)))
    assert_same_rows(table.read(), [(1, 1), (2, 20), (4, 4), (None, 0)])
    committed = table.versions().filter(col("commit") == 1).select("key", "deleted")
    assert_same_rows(committed, [(2, False), (3, True), (None, False)])


def test_incomplete_commit_is_ignored_and_can_be_retried(open_table, frame, tmp_path):
    table = open_table()
    table.upsert(frame((1, 1)), "first")
    table.upsert(frame((1, 2)), "second")
    next(tmp_path.glob("*second/_COMMITTED")).unlink()
    assert collect_rows(table.read()) == [(1, 1)]
    table.upsert(frame((1, 3)), "second")
    assert collect_rows(table.read()) == [(1, 3)]


def test_commit_fails_on_concurrent_write_conflict(open_table, frame, monkeypatch):
    slow_writer = open_table()

    def write_with_concurrent_commit(*args):
        KeyedTable._write(slow_writer, *args)
        open_table().upsert(frame((1, 1)), "fast")

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        slow_writer.upsert(frame((1, 2)), "slow")
    assert collect_rows(open_table().read()) == [(1, 1)]


def test_writer_retains_directories_from_previous_runs(open_table, frame, tmp_path):
    open_table().upsert(frame((1, 1), (2, 2)))
    previous_run_dir = next(tmp_path.iterdir())
    table = open_table()
    for _ in range(4):
        table.replace(
            table.read().filter(col("key") == 1).withColumn("value", col("value") + 1)
        )
    assert collect_rows(table.read()) == [(1, 5)]
    assert len(list(tmp_path.iterdir())) == 3
    assert previous_run_dir in map(Path, table.superseded())
