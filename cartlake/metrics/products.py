"""Product metrics: conversion funnels, market basket analysis, co-view similarity and view transitions."""

import math
from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from cartlake.functions.amounts import conversion_ratios, stage_counts
from cartlake.functions.event_types import EventType, is_event_type, is_purchase
from cartlake.functions.times import to_micros, micros_between
from cartlake.operators.events import filter_stage, filter_not_null
from cartlake.operators.graphs import connected_components, page_rank
from cartlake.operators.itemsets import Baskets
from cartlake.operators.running import max_before, with_running_aggregates
from cartlake.operators.sessions import SESSION_GAP
from cartlake.operators.similarity import jaccard_self_join
from cartlake.scratch import materialize


def product_funnel(events: DataFrame) -> DataFrame:
    """Compute the conversion funnel per product. A purchase counts once for each distinct product it contains."""
    product_ids = when(is_purchase(), _distinct_product_ids()).otherwise(
        array("product_id")
    )
    exploded = events.filter(is_event_type(*EventType)).select(
        "event_type", explode(product_ids).alias("product_id")
    )
    return (
        filter_not_null(exploded, "product_id")
        .groupBy("product_id")
        .agg(
            *stage_counts(), count_if(is_event_type(EventType.REMOVE)).alias("removals")
        )
        .select("product_id", "views", "adds", "removals", "buys")
        .withColumns(conversion_ratios())
    )


def bought_together(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return co-purchased product pairs with their lift and their confidence in each direction."""
    baskets = _build_baskets(events)
    confidence_a_to_b = col("baskets") / col("baskets_a")
    confidence_b_to_a = col("baskets") / col("baskets_b")
    return baskets.pairs(min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("baskets").alias("together"),
        confidence_a_to_b.alias("confidence_a_to_b"),
        confidence_b_to_a.alias("confidence_b_to_a"),
        (confidence_a_to_b * baskets.count() / col("baskets_b")).alias("lift"),
    )


def find_frequent_itemsets(
    events: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 100_000),
) -> DataFrame:
    """Return the itemsets of one to three products that meet both ``min_baskets`` and ``min_support``."""
    baskets = _build_baskets(events)
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets * min_support))
    pairs = materialize(baskets.pairs(min_count))
    itemsets_by_columns = {
        "a": baskets.singles.filter(col("baskets") >= min_count),
        "ab": pairs,
        "abc": baskets.triples(pairs, min_count),
    }
    itemset_dfs = [
        itemsets.select(
            concat_ws(",", *columns).alias("products"),
            lit(len(columns)).alias("set_size"),
            "baskets",
        )
        for columns, itemsets in itemsets_by_columns.items()
    ]
    return reduce(DataFrame.unionByName, itemset_dfs).withColumn(
        "support", try_divide("baskets", lit(num_baskets))
    )


def find_product_families(
    events: DataFrame, min_baskets: int = 2, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each purchased product to a family: its connected component in the co-purchase graph.

    An edge joins products that share at least ``min_baskets`` baskets and at least ``min_share`` of each one's baskets.
    """
    baskets = _build_baskets(events)
    edges = baskets.links(min_baskets, min_share).toDF("src", "dst")
    return baskets.singles.join(
        connected_components(edges), col("a") == col("node"), "left"
    ).select(
        col("a").alias("product_id"),
        coalesce("component", "a").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def find_similar_products(
    events: DataFrame, threshold: Fraction = Fraction(2, 5), min_viewers: int = 5
) -> DataFrame:
    """Return all product pairs whose viewer sets have a Jaccard similarity of at least ``threshold``."""
    views = filter_not_null(filter_stage(events, "views"), "user_id", "product_id")
    product_viewers = views.select(
        col("product_id").alias("set_id"), col("user_id").alias("member")
    )
    return jaccard_self_join(product_viewers, threshold, min_viewers).toDF(
        "product_a", "product_b", "similarity"
    )


def compute_product_page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each viewed product in the graph of transitions between a user's consecutive views."""
    views = filter_not_null(filter_stage(events, "views"), "user_id", "product_id")
    views = materialize(views.select("user_id", "event_time", "product_id"))
    products = materialize(views.select(col("product_id").alias("node")).distinct())
    return page_rank(
        products, materialize(count_product_transitions(views)), damping
    ).toDF("product_id", "score")


def count_product_transitions(
    visits: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count users' direct transitions from one product to another, as ``src, dst, weight`` edges.

    ``visits`` must have non-null ``user_id, event_time, product_id`` and should be cheap to scan.
    """
    order_by = ["event_time", "product_id"]
    return (
        with_running_aggregates(
            visits, ["user_id"], order_by, {"previous": max_before(struct(*order_by))}
        )
        .filter(col("previous.product_id") != col("product_id"))
        .filter(
            micros_between("previous.event_time", "event_time") <= to_micros(max_gap)
        )
        .groupBy(
            col("previous.product_id").alias("src"), col("product_id").alias("dst")
        )
        .agg(count("*").alias("weight"))
    )


def _distinct_product_ids() -> Column:
    """Return the distinct non-null product ids in ``items``."""
    return array_except("items.product_id", array(lit(None).cast("bigint")))


def _build_baskets(events: DataFrame) -> Baskets:
    orders = filter_stage(events, "buys").select(
        sort_array(_distinct_product_ids()).alias("products")
    )
    return Baskets(orders.filter(array_size("products") > 0))
