"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from cartlake.metrics.estimates import heavy_hitters, order_value_quantiles
from cartlake.plans.estimates import (
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_unique_users,
)
from cartlake.plans.statements import render_statement
from tests.comparison import collect_rows, run_sql
from tests.shop import PURCHASE, make_event, create_events_df


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, render_statement(statement))[1]


def assert_heavy_hitters(estimates: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count * 1000 >= total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0005 * total >= abs(estimate - exact_counts[key])


def assert_percentiles(row: tuple, sorted_totals: list) -> None:
    assert row[1] == len(sorted_totals)
    for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
        min_rank = bisect_left(sorted_totals, value) + 1
        max_rank = bisect_right(sorted_totals, value)
        tolerance = 0.002 * len(sorted_totals) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_totals)
            <= max_rank + tolerance
        )


def test_unique_users(spark, data_dir):
    statement = """
        SELECT coalesce(hour, day, 'all'), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (event_type = 'compra')
        FROM timed WHERE user_id IS NOT NULL GROUP BY ROLLUP (day, hour)"""
    exact_counts = {
        period: user_counts
        for period, *user_counts in run_reference_query(data_dir, statement)
    }
    estimates = collect_rows(approx_unique_users(spark, data_dir))
    assert sorted(period for _, period, _, _ in estimates) == sorted(exact_counts)
    for grain, period, *user_counts in estimates:
        assert grain == {3: "all", 10: "day", 19: "hour"}[len(period)]
        assert user_counts == pytest.approx(exact_counts[period], rel=0.03)


def test_order_value_quantiles(spark, data_dir):
    statement = """
        SELECT coalesce(day, 'all'), list(total ORDER BY total)
        FROM timed WHERE event_type = 'compra' AND total IS NOT NULL GROUP BY ROLLUP (day)"""
    totals = dict(run_reference_query(data_dir, statement))
    estimates = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(totals)
    for row in estimates:
        assert_percentiles(row, totals[row[0]])


def test_quantiles_when_order_count_exceeds_sketch_capacity(spark):
    orders = spark.range(400_000).select(
        lit(PURCHASE).alias("event_type"),
        timestamp_seconds(lit(0)).alias("event_time"),
        col("id").cast("decimal(18,2)").alias("total"),
    )
    for row in collect_rows(order_value_quantiles(orders)):
        assert_percentiles(row, range(400_000))


def test_quantiles_preserve_decimal_precision_for_large_totals(spark):
    orders = create_events_df(
        spark, [make_event(PURCHASE, "2024-01-01", total="9999999999999999.99")]
    )
    assert {row[2] for row in collect_rows(order_value_quantiles(orders))} == {
        Decimal("9999999999999999.99")
    }


@pytest.mark.parametrize("kind", ["user", "product"])
def test_heavy_hitters(spark, data_dir, kind):
    exact_counts = dict(
        run_reference_query(
            data_dir,
            f"SELECT {kind}_id, count(*) FROM timed WHERE {kind}_id IS NOT NULL GROUP BY 1",
        )
    )
    estimates = (
        approx_heavy_hitters(spark, data_dir).filter(col("kind") == kind).drop("kind")
    )
    assert_heavy_hitters(dict(collect_rows(estimates)), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 3000
    user_id = (
        when(bucket < 1000, -1)
        .when(bucket < 1003, -2)
        .when(bucket == 1003, -3)
        .otherwise(col("id"))
    )
    events = spark.range(600_000).select(
        user_id.alias("user_id"), lit(None).cast("bigint").alias("product_id")
    )
    estimates = dict(collect_rows(heavy_hitters(events).drop("kind")))
    assert_heavy_hitters(
        estimates, dict(collect_rows(events.groupBy("user_id").count()))
    )
    assert estimates.keys() == {-1, -2}
