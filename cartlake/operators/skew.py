"""Skew-resistant joins for data in which one key, such as a shared guest account, has a large share of the rows.

Adaptive query execution (AQE) cannot split a skewed partition when the other side of the join is an aggregate on the
same key, which is the usual case here. Instead, hot keys are detected from a sample and salted: their rows are spread
over several salt buckets, and the matching rows on the other side are replicated to each bucket. Sampling only affects
how rows are assigned to tasks; results are the same whichever keys it detects.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cartlake.scratch import materialize
from cartlake.session import get_setting

SALT_COLUMN = "_lane"

# Broadcast up to this many hot keys, at 16 bytes each. Larger sets are materialized and joined as a table.
MAX_BROADCAST_KEYS = 1_000_000
SAMPLED_ROWS_PER_SALT_BUCKET = 100
TILE_ROWS = 512
# In every iteration, each task emits a partial sum for every key it sees, so fewer, larger tasks shuffle less data.
SALT_BUCKETS_PER_LOOP_TASK = 20


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than ``spark.cartlake.rowsPerLane``. False if there is none.

    Keys are held as hashes, so one finding serves every column that holds the same values, and null is a key
    like any other.
    """

    lanes: DataFrame | None = None
    total_lanes: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], at_most: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one scan, which is skipped if the row count bound ``at_most`` fits in one salt bucket."""
        rows_per_bucket = _rows_per_salt_bucket()
        if at_most is not None and at_most <= rows_per_bucket:
            return cls()
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
        hot_keys_df = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("_key_hash"))
            .agg(ceil(count("*") / (fraction * rows_per_bucket)).alias("_lanes"))
            .filter(col("_lanes") > 1)
            .withColumn("_lanes", least("_lanes", lit(_max_salt_buckets(rows))))
        )
        arrow_table = hot_keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
        if arrow_table.num_rows > MAX_BROADCAST_KEYS:
            hot_keys_df = materialize(hot_keys_df)
            return cls(hot_keys_df, hot_keys_df.agg(F.sum("_lanes")).first()[0])
        if not arrow_table.num_rows:
            return cls()
        return cls(
            broadcast(rows.sparkSession.createDataFrame(arrow_table)),
            sum(arrow_table["_lanes"].to_pylist()),
        )

    def __bool__(self) -> bool:
        return self.lanes is not None

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with hot keys and the rest."""
        if not self:
            return rows.limit(0), rows
        return self._match(rows, keys, "left_semi"), self._match(
            rows, keys, "left_anti"
        )

    def join_columns(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys for the outputs of `spread` and `replicate`."""
        return [*keys, SALT_COLUMN] if self else list(keys)

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row's values and partition ID but not on row order, so it is stable across task
        retries, and exact duplicates are distributed too.
        """
        if not self:
            return rows
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), col("_lanes"))
        return (
            self._match(rows, keys, "left")
            .withColumn(SALT_COLUMN, coalesce(salt, lit(0)))
            .select(*rows.columns, SALT_COLUMN)
        )

    def replicate(self, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self:
            return right
        salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
        return self._match(right, keys, "left").select(
            *right.columns, explode(salts).alias(SALT_COLUMN)
        )

    def join(
        self,
        rows: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join the skewed ``rows`` to ``right`` on ``keys`` and ``extra_keys`` (inner, left, semi or anti only)."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join would return the copies of the partners.")
        join_keys = [*self.join_columns(keys), *extra_keys]
        if not self:
            return rows.join(right, join_keys, how)
        if rows.select(*keys).dtypes != right.select(*keys).dtypes:
            raise TypeError(
                f"The keys {list(keys)} need the same types on both sides, or their hashes would differ."
            )
        # A fixed partition count keeps AQE from coalescing salt buckets of highly compressible rows.
        salted_df = self.spread(rows, keys).repartition(
            get_shuffle_partitions(rows), *join_keys
        )
        return salted_df.join(self.replicate(right, keys), join_keys, how).drop(
            SALT_COLUMN
        )

    def _match(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        return rows.join(self.lanes, xxhash64(*keys) == col("_key_hash"), how)


def salted_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``rows`` and join with salting. ``rows`` is read twice, so it should be cheap to read."""
    return HotKeys.find(rows, keys).join(rows, right, keys, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Inner-join on a many-to-many key, where a few input rows can fan out to very many output rows.

    A hot key's rows are split into buckets on each side, and every pair of left and right buckets is joined as a
    separate tile, so no task processes all of a key's pairs. Both sides should be cheap to read.
    """
    sides = {"left": left, "right": right}
    occurrences = reduce(
        DataFrame.union,
        (rows.select(key, lit(side).alias("side")) for side, rows in sides.items()),
    )
    bucket_counts = [
        ceil(count_if(col("side") == side) / TILE_ROWS).alias(f"_{side}_strips")
        for side in sides
    ]
    hot_keys_df = materialize(
        occurrences.groupBy(key)
        .agg(*bucket_counts)
        .filter("_left_strips > 1 OR _right_strips > 1")
    )
    tile_keys = [key, "_left_strip", "_right_strip"]

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        rows = sides[side]
        num_buckets, num_other_buckets = (
            coalesce(f"_{name}_strips", lit(1)) for name in (side, other_side)
        )
        tiled_df = rows.join(hot_keys_df, key, "left").filter(num_other_buckets > 0)
        tiled_df = tiled_df.select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), num_buckets).alias(f"_{side}_strip"),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(
                f"_{other_side}_strip"
            ),
        )
        # A fixed partition count keeps AQE from coalescing partitions that are small only before the join.
        return tiled_df.repartition(get_shuffle_partitions(rows), *tile_keys)

    return (
        assign_tiles("left", "right")
        .join(assign_tiles("right", "left"), tile_keys)
        .filter(condition)
        .drop(*tile_keys[1:])
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for iterative jobs that inner-joins ``rows`` to its argument, shuffling only the argument.

    ``rows`` is salted, partitioned and sorted once, and cached until the context exits. It should be cheap to read,
    so that lost cache partitions are cheap to recompute.
    """
    row_count = rows.count()
    hot_keys = HotKeys.find(rows, [key], at_most=row_count)
    join_keys = hot_keys.join_columns([key])
    num_partitions = choose_partition_count(
        rows, math.ceil(num_salt_buckets(row_count) / SALT_BUCKETS_PER_LOOP_TASK)
    )
    partitioned_df = (
        hot_keys.spread(rows, [key])
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )

    def join(right: DataFrame) -> DataFrame:
        return partitioned_df.join(
            hot_keys.replicate(right, [key])
            .repartition(num_partitions, *join_keys)
            .hint("merge"),
            join_keys,
        )

    try:
        # The planner only uses a cache's partitioning and sort order once the cache is materialized.
        partitioned_df.persist().count()
        yield join
    finally:
        partitioned_df.unpersist()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame, pieces: int) -> int:
    """Choose a partition count where AQE cannot: max(default parallelism, ``pieces``), capped at shuffle partitions."""
    return min(
        get_shuffle_partitions(rows),
        max(rows.sparkSession.sparkContext.defaultParallelism, pieces),
    )


def num_salt_buckets(row_count: int) -> int:
    return math.ceil(row_count / _rows_per_salt_bucket())


def _rows_per_salt_bucket() -> int:
    return int(get_setting("rowsPerLane", "100000"))


def _max_salt_buckets(rows: DataFrame) -> int:
    """Return the maximum number of salt buckets per key.

    Buckets are hashed to partitions. A few per partition balance the load, and more would only add replication.
    """
    return 4 * get_shuffle_partitions(rows)
