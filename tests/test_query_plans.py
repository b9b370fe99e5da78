"""Test that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from cartlake.jobs.lake import curate_lake, read_curated
from cartlake.plans.catalog import QUERIES
from cartlake.plans.data_folder import LAST_WEEK, DataFolder


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query) -> str:
        df = QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_view_prunes_columns_and_parses_timestamps_once(plan_of):
    plan = plan_of("revenue_per_day")
    assert (
        "ReadSchema: struct<timestamp:string,event_type:string,total:decimal(18,2)>"
        in plan
    )
    assert "EqualTo(event_type,compra)" in plan
    assert plan.count("RLIKE") == 1 and plan.count("Exchange") == 1


def test_each_message_is_parsed_once(plan_of):
    assert plan_of("panel_top_products_by_revenue").count("from_json") == 1


def test_deduplication_scans_and_shuffles_once(plan_of):
    plan = plan_of("dedup_events")
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_panel_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)]", plan_of("panel_revenue_per_day")
    )[1]
    assert (
        "EqualTo(measurement,revenue_per_day)" in pushed_filters
        and "LessThan(point_time" in pushed_filters
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_users")
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of("points_top_viewed_each_hour")
    )


def test_curated_lake_read_prunes_date_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    curate_lake(spark, DataFolder(spark, awkward_dir).lake_path, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[.*>= 2024-01-24",
        plan_of(read_curated(spark, str(tmp_path), LAST_WEEK)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "users_ranked_by_activity",
        "revenue_trend_hourly",
        "active_users_daily",
        "products_bought_together",
    ],
)
def test_plan_avoids_single_partition_sorts_cross_joins_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|Python",
        plan,
    )
