"""Test that skew-safe operators match the standard operators and distribute hot keys across partitions."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    pmod,
    rank,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from cartlake.operators import skew
from cartlake.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    with_quantile_scores,
)
from cartlake.operators.running import (
    max_before,
    sum_before,
    as_of_join,
    with_running_aggregates,
)
from cartlake.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    repeated_join,
    salted_join,
    tiled_join,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame: a third of the rows have key 0, a third have a null key, and other keys have ten each."""
    configure("spark.cartlake.rowsPerLane", "100")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 300)
    return spark.range(3000, numPartitions=4).withColumns(
        {"key": key, "value": pmod(F.hash("id"), lit(50))}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, how):
    right_df = spark.range(200).select(
        (col("id") % 100).alias("key"), col("id").alias("partner")
    )
    assert_same_rows(
        salted_join(rows, right_df, ["key"], how), rows.join(right_df, "key", how)
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="copies"):
        salted_join(rows, rows, ["key"], "full")


def test_salted_join_rejects_mismatched_key_types(rows):
    with pytest.raises(TypeError, match="same types"):
        salted_join(rows, rows.select(col("key").cast("int")), ["key"])


def test_only_hot_keys_are_salted_and_bucket_size_is_bounded(rows):
    salt_counts = collect_rows(
        HotKeys.find(rows, ["key"])
        .spread(rows, ["key"])
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert {key for key, salt, _ in salt_counts if salt > 0} == {0, None}
    assert max(count for _, _, count in salt_counts) < 150


def test_all_hot_keys_are_salted_when_broadcast_limit_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    salt_counts = collect_rows(
        HotKeys.find(rows, ["key"])
        .spread(rows, ["key"])
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert {key for key, salt, _ in salt_counts if salt > 0} == {0, None}


def test_salt_buckets_of_identical_rows_are_not_coalesced(spark, rows):
    joined_df = salted_join(
        rows.select("key").repartition(30), spark.range(5).toDF("key"), ["key"]
    )
    assert (
        len(
            {
                partition
                for key, partition in collect_rows(
                    joined_df.select("key", spark_partition_id())
                )
                if key == 0
            }
        )
        >= 4
    )


def test_finds_no_hot_keys_without_skew(rows):
    assert not HotKeys.find(rows, ["id"])


def test_tiled_join_matches_standard_join_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 4)
    sizes = {
        "large": (30, 30),
        "lopsided": (2, 30),
        "unmatched": (30, 0),
        "small": (3, 3),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [(key, n) for key, counts in sizes.items() for n in range(counts[side])],
            ["key", name],
        )
        for side, name in enumerate("ab")
    )
    joined_df = tiled_join(left_df, right_df, "key", col("a") < col("b"))
    assert_same_rows(joined_df, left_df.join(right_df, "key").filter("a < b"))
    assert (
        len(
            set(
                collect_rows(
                    joined_df.filter("key = 'large'").select(spark_partition_id())
                )
            )
        )
        == 8
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(rows, keys):
    order_by = [desc("value"), "id"]
    sparse_id = when(col("id") % 700 < 3, col("id"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        coalesce(F.sum("value").over(window), lit(0)),
        F.max(sparse_id).over(window),
    )
    actual_df = with_running_aggregates(
        rows,
        keys,
        order_by,
        {"sum": sum_before(col("value")), "max": max_before(sparse_id)},
    )
    assert_same_rows(actual_df, expected_df)


def test_row_number_distributes_tied_hot_key_rows_across_partitions(rows):
    numbered_df = with_row_number(
        rows.select("key", lit(1).alias("tie")), ["tie"], ["key"]
    )
    hot_rows = [
        row
        for row in collect_rows(
            numbered_df.select("key", "position", spark_partition_id())
        )
        if row[0] == 0
    ]
    assert sorted(position for _, position, _ in hot_rows) == list(range(1, 1001))
    assert len({partition for _, _, partition in hot_rows}) > 1


@pytest.mark.parametrize("seconds", [-3, 3])
def test_as_of_join_matches_brute_force(rows, seconds):
    left_df = rows.select(
        "id", "key", timestamp_seconds(pmod(F.hash("id"), lit(500))).alias("time")
    )
    right_df = left_df.filter(col("id") % 7 == 0).select(
        "key", col("time").alias("mark")
    )
    right_rows = collect_rows(right_df)

    def find_nearest(key, time):
        candidates = [
            ts for right_key, ts in right_rows if key is not None and right_key == key
        ]
        within_tolerance = [
            ts for ts in candidates if 0 <= (ts - time).total_seconds() / seconds <= 1
        ]
        return min(within_tolerance, key=lambda ts: abs(ts - time), default=None)

    joined_df = as_of_join(
        left_df, right_df, ["key"], "time", "mark", timedelta(seconds=seconds)
    )
    assert_same_rows(
        joined_df,
        [
            (row_id, key, time, find_nearest(key, time))
            for row_id, key, time in collect_rows(left_df)
        ],
    )


def test_quantile_scores_match_global_rank_scores(rows):
    zero_based_rank = rank().over(Window.orderBy("value")) - 1
    expected_df = rows.withColumn(
        "score", (floor(zero_based_rank * 4 / 3000) + 1).cast("int")
    )
    assert_same_rows(
        with_quantile_scores(rows, {"score": col("value")}, levels=4), expected_df
    )


@pytest.mark.parametrize("order", [["turn"], ["turn", "tie"]])
def test_latest_per_key_preserves_nulls_in_latest_row(spark, order):
    versions = [(None, 1, 0, "old", 2), (None, 2, 0, None, 3)]
    df = spark.createDataFrame(
        versions, "key int, turn int, tie int, text string, seen bigint"
    )
    assert collect_rows(get_latest_per_key(df, ["key"], order, counters=["seen"])) == [
        (None, 2, 0, None, 5)
    ]


def test_repeated_join_uses_one_partition_per_core_for_small_input(spark, configure):
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.cartlake.rowsPerLane", "8")
    configure("spark.sql.shuffle.partitions", str(10 * num_cores))
    keys_df = spark.range(80 * num_cores)
    with repeated_join(keys_df, "id") as join:
        joined_df = join(keys_df.withColumn("value", lit(1)))
        assert (
            joined_df.count() == 80 * num_cores
            and joined_df.rdd.getNumPartitions() == num_cores
        )
