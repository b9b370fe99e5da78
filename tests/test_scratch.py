from types import SimpleNamespace

import pytest

from cartlake import files, scratch
from cartlake.session import run_concurrently


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        inner_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert scratch.get_scratch_root(spark).removeprefix("file:") in inner_file
        assert files.exists(spark, inner_file)
    assert not files.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_scope_propagates_to_concurrent_jobs(spark):
    with scratch.scope(spark):
        tables = run_concurrently(
            spark, scratch.materialize, [spark.range(1), spark.range(2)]
        )
        assert [table.count() for table in tables] == [1, 2]
    assert not any(files.exists(spark, table.inputFiles()[0]) for table in tables)


def test_iteration_retains_only_latest_state(spark):
    state = scratch.IterationState()
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.filter("id > 0"))
    assert not files.exists(spark, first_df.inputFiles()[0])
    assert second_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
