"""Item-to-item recommendations, learned from the order in which users interact with products.

Products are related if users move directly from one to the other. This yields one observation per interaction, whereas
co-occurrence would pair every product in a user's history, and it needs no user-by-product score matrix.

A bestseller is weakly related to the whole catalogue, so traversing all its edges for every user is infeasible.
The top k are therefore computed iteratively, based on the threshold algorithm of Fagin, Lotem and Naor (2001):

1. Traverse only strong edges. Bound each weak or missing edge of a product by that product's highest weak affinity
   (the ``allowance`` column). This gives every product an upper bound on its score (the ``ceiling`` column).
2. Take the products with the highest upper bounds as the user's candidates. Compute exact scores for those that can
   still reach the top k.
3. A user's result is final if its last score reaches the lowest upper bound among the candidates. Repeat for the few
   remaining users with more edges and more candidates. Once every edge is traversed, the bounds equal the scores.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    nth_value,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.event_types import EventType, is_event_type, is_purchase
from cartlake.metrics.products import count_product_transitions
from cartlake.operators.events import filter_not_null
from cartlake.operators.ranking import ranking_order, top_k, with_row_number
from cartlake.operators.skew import HotKeys, choose_partition_count, salted_join
from cartlake.scratch import materialize

# Scores are fixed-point integers, so sums do not depend on evaluation order and rankings are deterministic.
_FIXED_POINT_SCALE = 1 << 34
# At depth n, the strong edges are those with an affinity above 1 / n. No product has more than n of them.
_FIRST_DEPTH, _GROWTH = 256, 4
_CANDIDATE_MULTIPLIER = 4
# Up to this count, Spark applies a top-k limit before the shuffle. Once it is reached, only the depth grows.
_LARGE_CANDIDATE_COUNT = 1000
_POSITIONS_PER_ROW = 1000
_SOURCES_PER_TASK = 25_000
_USER_PRODUCT_KEY = ["user_id", "product_id"]
_EDGE_COLUMNS = ["affinity", "popularity", "product_id"]


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unseen products as ``user_id, position, product_id, score``.

    A product's score is its share of all distinct user-product interactions plus its affinity to each product the
    user has interacted with. The result is the exact top ``k`` over all products and all edges.
    """
    interactions = materialize(_extract_interactions(events))
    seen = materialize(interactions.select(*_USER_PRODUCT_KEY).distinct())
    hot_products = HotKeys.find(seen, ["product_id"])
    hot_users = HotKeys.find(seen, ["user_id"])
    share = floor(col("count") / seen.agg(count("*")).scalar() * _FIXED_POINT_SCALE)
    popularity = materialize(
        seen.groupBy("product_id")
        .count()
        .select("product_id", share.alias("popularity"))
    )
    ranked_products = materialize(
        with_row_number(popularity, ranking_order("popularity", "product_id"))
    )
    edges = materialize(
        hot_products.join(
            _compute_affinities(interactions, hot_products), popularity, ["product_id"]
        )
    )

    sources = seen.withColumnRenamed("product_id", "src")
    results = []
    depth = _FIRST_DEPTH
    num_candidates = _CANDIDATE_MULTIPLIER * k
    while True:
        is_strong = col("affinity") > _FIXED_POINT_SCALE // depth
        strong_edges = edges.filter(is_strong)
        weak_edges = edges.filter(~is_strong)
        if results:
            strong_edges = hot_products.join(
                strong_edges, sources.select("src").distinct(), ["src"], "left_semi"
            )
        weak_bounds = weak_edges.groupBy("src").agg(
            F.max("affinity").alias("allowance")
        )
        sources = materialize(
            hot_products.join(sources, weak_bounds, ["src"], "left").fillna(
                0, "allowance"
            )
        )
        candidate_dfs = _generate_candidates(
            sources,
            _pack_edges(strong_edges, depth),
            ranked_products,
            num_candidates,
            hot_products,
            hot_users,
        )
        candidates = materialize(
            reduce(DataFrame.union, (_prune_candidates(df, k) for df in candidate_dfs))
        )
        top_candidates = materialize(
            _select_top_candidates(
                _score_candidates(candidates, sources, weak_edges, hot_users),
                k,
                num_candidates,
            )
        )
        results.append(top_candidates.filter("is_final"))
        pending_users = top_candidates.filter(
            ~col("is_final") & (col("position") == 1)
        ).select("user_id")
        if pending_users.isEmpty():
            break
        sources = hot_users.join(
            sources.drop("allowance"), pending_users, ["user_id"], "left_semi"
        )
        depth = depth * _GROWTH
        num_candidates = max(
            num_candidates, min(num_candidates * _GROWTH, _LARGE_CANDIDATE_COUNT)
        )
    score = (col("score") / _FIXED_POINT_SCALE).alias("score")
    return reduce(DataFrame.union, results).select(
        "user_id", "position", "product_id", score
    )


def _pack_edges(strong_edges: DataFrame, depth: int) -> DataFrame:
    """Pack the edges of each ``src`` into parallel arrays, a few hundred per row, to reduce shuffle size."""
    bucket = pmod(xxhash64("product_id"), lit(depth // _FIRST_DEPTH))
    packed_edges = strong_edges.groupBy("src", bucket).agg(
        sort_array(collect_list(struct(*_EDGE_COLUMNS))).alias("edges")
    )
    return packed_edges.select(
        "src", *(col("edges")[name].alias(name) for name in _EDGE_COLUMNS)
    )


def _generate_candidates(
    sources: DataFrame,
    packed_edges: DataFrame,
    ranked_products: DataFrame,
    num_candidates: int,
    hot_products: HotKeys,
    hot_users: HotKeys,
) -> list[DataFrame]:
    """Select each user's ``num_candidates`` unseen products with the highest upper bounds.

    Returns DataFrames of ``user_id, product_id, score, ceiling``. The score excludes weak edges. The upper bound,
    ``ceiling``, is the product's ``lead`` (its score minus the ``allowance`` of each source with a strong edge to it)
    plus the total ``allowance`` of the user's sources.

    Edges are unpacked only after repartitioning by user, so they are summed and ranked without another shuffle.
    For ``hot_users``, the aggregation is also distributed by product to avoid skew.
    """

    def to_singleton_arrays(**columns: str) -> list[Column]:
        return [
            array(columns.get(name, lit(0).cast("bigint"))).alias(name)
            for name in _EDGE_COLUMNS
        ]

    def build_candidate_pool(user_sources: DataFrame) -> DataFrame:
        neighbours = hot_products.join(user_sources, packed_edges, ["src"]).drop("src")
        popular = _get_popular_candidates(user_sources, ranked_products, num_candidates)
        popular = popular.select(
            "user_id",
            *to_singleton_arrays(product_id="product_id", popularity="popularity"),
        )
        seen = user_sources.select(
            "user_id",
            lit(True).alias("is_known"),
            *to_singleton_arrays(product_id="src"),
        )
        return neighbours.unionByName(popular, allowMissingColumns=True).unionByName(
            seen, allowMissingColumns=True
        )

    def sum_weak_bounds(user_sources: DataFrame) -> DataFrame:
        return user_sources.groupBy("user_id").agg(
            F.sum("allowance").alias("allowances")
        )

    def select_by_upper_bound(
        candidate_pool: DataFrame, user_bounds: DataFrame
    ) -> DataFrame:
        score = F.max("popularity") + F.sum("affinity")
        margin = score - coalesce(F.sum("allowance"), lit(0))
        unseen = (
            candidate_pool.select(
                "user_id", "allowance", "is_known", inline(arrays_zip(*_EDGE_COLUMNS))
            )
            .groupBy(*_USER_PRODUCT_KEY)
            .agg(
                score.alias("score"),
                margin.alias("lead"),
                F.max("is_known").alias("is_known"),
            )
            .filter(col("is_known").isNull())
        )
        top_candidates = top_k(
            unseen, num_candidates, ranking_order("lead", "product_id"), ["user_id"]
        ).join(user_bounds, "user_id")
        return top_candidates.select(
            *_USER_PRODUCT_KEY,
            "score",
            (col("lead") + col("allowances")).alias("ceiling"),
        )

    hot_sources, normal_sources = hot_users.split(sources, ["user_id"])
    # Set the partition count explicitly, because AQE sizes partitions before the edges are unpacked.
    num_partitions = max(
        choose_partition_count(sources, 1),
        math.ceil(sources.count() / _SOURCES_PER_TASK),
    )
    candidates = select_by_upper_bound(
        *(
            df.repartition(num_partitions, "user_id")
            for df in (
                build_candidate_pool(normal_sources),
                sum_weak_bounds(normal_sources),
            )
        )
    )
    return (
        [
            candidates,
            select_by_upper_bound(
                build_candidate_pool(hot_sources), sum_weak_bounds(hot_sources)
            ),
        ]
        if hot_users
        else [candidates]
    )


def _prune_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop candidates whose upper bound ranks behind the scores of ``k`` others, even before adding weak edges."""
    user_window = Window.partitionBy("user_id").orderBy(
        *ranking_order("score", "product_id")
    )
    threshold = nth_value(_rank("score"), k).over(
        user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates.withColumn("bar", threshold)
        .filter(isnull("bar") | (_rank("ceiling") <= col("bar")))
        .drop("bar")
    )


def _score_candidates(
    candidates: DataFrame, sources: DataFrame, weak_edges: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Compute each candidate's exact ``score`` by adding the affinities of its weak edges."""
    lookups = hot_users.join(
        sources.filter(col("allowance") > 0),
        candidates.select(*_USER_PRODUCT_KEY),
        ["user_id"],
    )
    weak_scores = lookups.join(weak_edges, ["src", "product_id"]).select(
        *_USER_PRODUCT_KEY, col("affinity").alias("score")
    )
    partial_scores = candidates.unionByName(weak_scores, allowMissingColumns=True)
    return partial_scores.groupBy(*_USER_PRODUCT_KEY).agg(
        F.sum("score").alias("score"), F.max("ceiling").alias("ceiling")
    )


def _select_top_candidates(scored: DataFrame, k: int, num_candidates: int) -> DataFrame:
    """Return each user's top ``k`` candidates with their ``position`` and an ``is_final`` flag.

    Every non-candidate ranks behind the lowest upper bound among the candidates. The result is therefore final if
    ``k`` scores reach that bound, or if fewer than ``num_candidates`` products were scored.
    """
    user_window = Window.partitionBy("user_id")
    flagged = scored.withColumn(
        "is_safe", _rank("score") <= F.max(_rank("ceiling")).over(user_window)
    )
    flagged = flagged.withColumn(
        "is_final",
        (count_if("is_safe").over(user_window) >= k)
        | (count("*").over(user_window) < num_candidates),
    )
    return top_k(
        flagged.select(*_USER_PRODUCT_KEY, "score", "is_final"),
        k,
        ranking_order("score", "product_id"),
        ["user_id"],
    )


def _rank(name: str) -> Column:
    """Build a sort key that orders by the named column descending, then by ``product_id``. Smaller keys rank first."""
    return struct((-col(name)).alias("value"), "product_id")


def _extract_interactions(events: DataFrame) -> DataFrame:
    product_ids = when(is_purchase(), col("items.product_id")).otherwise(
        array("product_id")
    )
    interaction_events = filter_not_null(events, "user_id").filter(
        is_event_type(
            EventType.VIEW, EventType.ADD, EventType.CHANGE, EventType.PURCHASE
        )
    )
    return filter_not_null(
        interaction_events.select(
            "user_id", "event_time", explode(product_ids).alias("product_id")
        ),
        "product_id",
    )


def _compute_affinities(interactions: DataFrame, hot_products: HotKeys) -> DataFrame:
    """Return ``src, product_id, affinity``: the share of transitions to or from ``src`` that involve the product."""
    directions = [
        struct(col(a).alias("src"), col(b).alias("product_id"))
        for a, b in (("src", "dst"), ("dst", "src"))
    ]
    transitions = count_product_transitions(interactions).select(
        inline(array(*directions)), "weight"
    )
    transitions = materialize(
        transitions.groupBy("src", "product_id").agg(F.sum("weight").alias("weight"))
    )
    totals = transitions.groupBy("src").agg(F.sum("weight").alias("total"))
    affinity = ceil(col("weight") / col("total") * _FIXED_POINT_SCALE)
    return hot_products.join(transitions, totals, ["src"]).select(
        "src", "product_id", affinity.alias("affinity")
    )


def _get_popular_candidates(
    seen: DataFrame, ranked_products: DataFrame, k: int
) -> DataFrame:
    """Return the n + k most popular products for each user who has interacted with n products.

    No other product can reach the user's top k on popularity alone.
    """
    user_counts = seen.groupBy("user_id").agg(count("*").alias("touched"))
    max_position = col("touched") + k
    # Explode in chunks, so that a user who has seen the whole catalogue does not produce one array of that size.
    chunks = user_counts.withColumn(
        "first", explode(sequence(lit(1), max_position, lit(_POSITIONS_PER_ROW)))
    )
    chunk_positions = sequence(
        "first", least(col("first") + (_POSITIONS_PER_ROW - 1), max_position)
    )
    user_positions = chunks.select(
        "user_id", explode(chunk_positions).alias("position")
    )
    return salted_join(user_positions, ranked_products, ["position"]).drop("position")
