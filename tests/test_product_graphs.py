"""Test itemsets, set similarity, connected components and PageRank against brute-force results."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from cartlake.operators.graphs import connected_components, page_rank
from cartlake.operators.itemsets import Baskets
from cartlake.operators.similarity import jaccard_self_join
from cartlake.plans.products import product_browse_rank
from cartlake.plans.statements import render_statement
from cartlake.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows, run_sql


def make_baskets(spark, baskets) -> Baskets:
    return Baskets(
        spark.createDataFrame(
            [(sorted(basket),) for basket in baskets], "products array<bigint>"
        )
    )


def exact_page_rank(nodes, edges, damping=0.85) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


@pytest.mark.parametrize("needed", [2, 3])
def test_frequent_pairs_and_triples_match_brute_force(spark, tiny_lanes, needed):
    rng = random.Random(needed)
    sizes = [1, 2, 3, 4, 8] * 12 + [9, 9, 20, 20, 35]
    baskets = [
        {rng.choice([0, 0, -7]), *rng.sample(range(1, 60), size - 1)} for size in sizes
    ]
    baskets.append(baskets[-2])

    def find_frequent_itemsets(size):
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        return [
            (*itemset, count) for itemset, count in counts.items() if count >= needed
        ]

    miner = make_baskets(spark, baskets)
    pairs_df = materialize(miner.pairs(needed))
    assert_same_rows(pairs_df.select("a", "b", "baskets"), find_frequent_itemsets(2))
    assert_same_rows(miner.triples(pairs_df, needed), find_frequent_itemsets(3))


def test_large_basket_is_counted_without_enumerating_subsets(spark):
    miner = make_baskets(spark, [range(200_000), [1, 2, 3], [1, 2, 3, -1]])
    pairs_df = materialize(miner.pairs(3))
    assert_same_rows(
        pairs_df.select("a", "b", "baskets"), [(1, 2, 3), (1, 3, 3), (2, 3, 3)]
    )
    assert collect_rows(miner.triples(pairs_df, 3)) == [(1, 2, 3, 3)]


def test_duplicate_large_baskets_are_expanded_once(spark):
    miner = Baskets(spark.range(300_000).selectExpr("sequence(1L, 60L) AS products"))
    triples_df = miner.triples(materialize(miner.pairs(3)), 3)
    assert collect_rows(triples_df.groupBy("baskets").count()) == [
        (300_000, math.comb(60, 3))
    ]


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


def test_links_yield_same_components_as_all_strong_pairs(spark, tiny_lanes):
    rng, baskets = random.Random(0), []
    for start in range(0, 2000, 50):
        for size in rng.choices([2, 3, 9, 12], k=8):
            baskets += [{-1, *rng.sample(range(start, start + 30), size)}] * rng.choice(
                [1, 1, 1, 2, 3]
            )
    support = Counter(product for basket in baskets for product in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    strong_pairs = [
        (a, b)
        for (a, b), n in pair_support.items()
        if n >= 2 and 3 * n >= 2 * max(support[a], support[b])
    ]
    assert find_connected_components(
        collect_rows(make_baskets(spark, baskets).links(2, Fraction(2, 3)))
    ) == find_connected_components(strong_pairs)


def test_duplicate_large_orders_produce_star_graph(spark):
    single_item_baskets = [[product] for product in range(2000)] * 19
    edges = collect_rows(
        make_baskets(spark, [range(50_000)] * 2 + single_item_baskets).links(
            2, Fraction(1, 10)
        )
    )
    assert sorted(edges) == [(product, 2000) for product in range(2000, 50_000)]


def test_near_duplicate_large_orders_produce_star_graph(spark):
    edges = collect_rows(
        make_baskets(spark, [range(50_000), range(1, 50_001)]).links(2, Fraction(1, 10))
    )
    assert sorted(edges) == [(product, 1) for product in range(1, 50_000)]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_jaccard_self_join_finds_all_similar_pairs(spark, tiny_lanes, threshold):
    rng = random.Random(1)
    pools = [rng.sample(range(1, 200), size) for size in (4, 6, 9, 15, 40, 70)]
    sets = [
        {0, *rng.sample(pool, rng.randint(2, len(pool))), rng.randrange(200)}
        for pool in pools * 12
    ]
    sets += [set(range(500, 500 + 3 * size)) for size in threshold.as_integer_ratio()]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert float(threshold) in [similarity for _, _, similarity in expected]
    memberships_df = spark.createDataFrame(
        rows + rows[:50], "set_id bigint, member bigint"
    )
    assert_same_rows(jaccard_self_join(memberships_df, threshold, min_size=5), expected)


@pytest.mark.parametrize("crawlers", ["-1, -2", "-1, -2, -3"])
def test_members_shared_by_all_sets_do_not_cause_join_explosion(spark, crawlers):
    member_expr = (
        f"explode(array({crawlers}, 4 * id, 4 * id + 1, 4 * id + 2)) AS member"
    )
    memberships_df = spark.range(300_000).selectExpr("id AS set_id", member_expr)
    assert collect_rows(jaccard_self_join(memberships_df, Fraction(2, 5))) == []


def test_connected_components_of_chain_star_and_pair(spark, tiny_lanes):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 40)),
        (-1, 2**40),
        (2**40, -1),
        (5, 5),
    ]
    expected = [(node, 100, 300) for node in chain] + [
        (node, 10, 31) for node in [50, *range(10, 40)]
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert_same_rows(components_df, [*expected, (-1, -1, 2), (2**40, -1, 2)])


def test_page_rank_with_hub_dangling_nodes_and_cycle(spark, tiny_lanes):
    nodes = list(range(40))
    edges = [
        *((0, leaf, leaf) for leaf in range(1, 30)),
        *((leaf, 0, 1) for leaf in range(1, 10)),
    ]
    edges += [(9, 30, 5), (30, 31, 1), (31, 30, 1), (32, 32, 2), (32, 0, 1)]
    scores_df = page_rank(
        spark.range(40).toDF("node"),
        materialize(
            spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
        ),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_page_rank(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_browse_rank_matches_page_rank_of_consecutive_views(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = """
        SELECT user_id, event_time, product_id FROM timed
        WHERE event_type = 'view_product' AND user_id IS NOT NULL AND product_id IS NOT NULL"""
    views = sorted(run_sql(data_dir, render_statement(statement))[1])
    edges = [
        (product, next_product, 1)
        for (user, time, product), (next_user, next_time, next_product) in pairwise(
            views
        )
        if user == next_user
        and product != next_product
        and (next_time - time).total_seconds() <= 1800
    ]
    scores = dict(collect_rows(product_browse_rank(spark, data_dir)))
    assert scores == pytest.approx(
        exact_page_rank(list({product for _, _, product in views}), edges), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)
