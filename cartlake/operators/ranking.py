"""Sorting, top-k selection, row numbering, latest-record selection and quantile scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    desc_nulls_last,
    greatest,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cartlake.operators.running import rows_before, sum_before, with_running_aggregates
from cartlake.scratch import materialize


def ranking_order(score_col: str, member_col: str) -> list[Column]:
    """Return the sort order used by all rankings: score descending, then member ascending, nulls last."""
    return [desc_nulls_last(score_col), asc_nulls_last(member_col)]


def sort_by_value(
    df: DataFrame, score_col: str, member_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sort rows by ``keys`` and then by ranking order, for display."""
    return df.orderBy(*keys, *ranking_order(score_col, member_col))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per key, or overall if there are no keys, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per key.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per key, or overall if there are no keys. ``df`` should be cheap to read."""
    numbered_df = with_running_aggregates(
        df, keys, order_by, {"position": rows_before()}
    )
    return numbered_df.withColumn("position", col("position") + 1)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with ``counters`` summed over all rows of the key.

    Uses an aggregation rather than a window so that rows are partially aggregated before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *counters)
    ]
    if len(order_by) == 1:
        # Primitive values in the aggregation buffer allow a hash aggregate; a struct forces a sort aggregate.
        latest_exprs = [
            max_by(name, order_by[0]).alias(name) for name in (*order_by, *other_cols)
        ]
    else:
        max_struct = F.max(struct(*order_by, *other_cols))
        latest_exprs = [
            max_struct[name].alias(name) for name in (*order_by, *other_cols)
        ]
    sum_exprs = [
        F.sum(name).cast(df.schema[name].dataType).alias(name) for name in counters
    ]
    return df.groupBy(*keys).agg(*latest_exprs, *sum_exprs).select(*df.columns)


def with_quantile_scores(
    df: DataFrame, value_exprs: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each entry of ``value_exprs``.

    The score is 1 + levels * (rows with a smaller value) // (total rows), so there are at most ``levels`` bucket
    boundaries. These are computed exactly from the counts of distinct values, and the rows are then scored without
    a shuffle. Values must be non-null integers or monetary amounts, and ``df`` should be cheap to read.
    """
    decimal_exprs = {
        name: value.cast("decimal(38,2)") for name, value in value_exprs.items()
    }
    value_counts = materialize(
        df.select(*(expr.alias(name) for name, expr in decimal_exprs.items()))
        .unpivot([], list(value_exprs), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    score = call_function("div", col("smaller") * levels, lit(df.count())) + 1
    boundaries = (
        with_running_aggregates(
            value_counts, ["name"], ["value"], {"smaller": sum_before(col("count"))}
        )
        .groupBy("name", score.alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {name: lit(1) for name in value_exprs}
    for bound in boundaries:
        scores[bound.name] = greatest(
            scores[bound.name],
            when(decimal_exprs[bound.name] >= bound.lowest, bound.score),
        )
    return df.withColumns(scores)
