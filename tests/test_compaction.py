"""Check that compaction rewrites files without changing rows, even when interrupted or interleaved with appends."""

import shutil
from pathlib import Path

import pytest

from cartlake import files
from cartlake.sources.batch_folders import (
    append_batch,
    compact_batches,
    read_batches,
    list_superseded_batches,
)
from tests.comparison import collect_rows

SCHEMA = "id bigint"


@pytest.fixture
def table(spark, tmp_path) -> str:
    for batch_id in range(3):
        append(spark, str(tmp_path), batch_id)
    return str(tmp_path)


def append(spark, table: str, batch_id: int) -> None:
    append_batch(
        spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=2),
        table,
        str(batch_id),
    )


def assert_rows_and_count_files(spark, table: str, expected_row_count: int) -> int:
    stored_df = read_batches(spark, table, SCHEMA)
    assert sorted(collect_rows(stored_df)) == [
        (row_id,) for row_id in range(expected_row_count)
    ]
    return len(stored_df.inputFiles())


def test_merges_small_files_and_allows_later_appends_and_compactions(spark, table):
    for _ in range(2):
        compact_batches(spark, table, SCHEMA)
        assert (
            assert_rows_and_count_files(spark, table, 30) == 1
            and len(list_superseded_batches(spark, table)) == 3
        )
    append(spark, table, 3)
    assert assert_rows_and_count_files(spark, table, 40) == 3
    compact_batches(spark, table, SCHEMA)
    assert assert_rows_and_count_files(spark, table, 40) == 1


def test_superseded_batches_can_be_deleted_in_any_order(spark, table):
    compact_batches(spark, table, SCHEMA)
    append(spark, table, 3)
    compact_batches(spark, table, SCHEMA)
    for batch_dir in reversed(list_superseded_batches(spark, table)):
        shutil.rmtree(batch_dir)
        assert assert_rows_and_count_files(spark, table, 40) == 1
    assert len(list(Path(table).iterdir())) == 1


def test_batch_replay_after_compaction_is_idempotent(spark, table):
    compact_batches(spark, table, SCHEMA)
    append(spark, table, 2)
    assert assert_rows_and_count_files(spark, table, 30) == 1


def test_uncommitted_compaction_is_not_visible_to_readers(spark, table, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", raise_interrupted)
        compact_batches(spark, table, SCHEMA)
    assert assert_rows_and_count_files(spark, table, 30) == 6
    compact_batches(spark, table, SCHEMA)
    assert assert_rows_and_count_files(spark, table, 30) == 1


def test_skips_large_files_and_uncommitted_batches(spark, table):
    compact_batches(spark, table, SCHEMA, target_bytes=100)
    assert list_superseded_batches(spark, table) == []
    Path(table, "batch=2", "_SUCCESS").unlink()
    compact_batches(spark, table, SCHEMA)
    assert assert_rows_and_count_files(spark, table, 30) == 3
