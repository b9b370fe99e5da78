"""Tests that the models beat simple baselines on held-out data or come close to the exact optimum."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal
from cartlake.models import demand, prices, propensity, recommendations, segments
from cartlake.operators.skew import repeated_join
from cartlake.plans import models
from cartlake.plans.data_folder import TRAINING_END, DataFolder
from cartlake.plans.statements import render_statement
from cartlake.scratch import materialize
from tests.comparison import collect_rows, run_sql
from tests.shop import PURCHASE, VIEW, make_event, create_events_df

INTERACTIONS_SQL = """
    SELECT DISTINCT user_id, product_id, event_time < '2024-01-21'
    FROM (SELECT user_id, product_id, event_time FROM timed
          WHERE event_type IN ('view_product', 'agregar_carrito', 'modificar_carrito')
          UNION ALL
          SELECT user_id, unnest(items).product_id, event_time FROM timed WHERE event_type = 'compra')
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL"""


def run_reference_query(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, render_statement(statement))[1]


def load_interaction_splits(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in run_reference_query(data_dir, INTERACTIONS_SQL):
        (train if is_train else holdout)[user].add(product)
    return train, holdout


def get_validated_recommendations(spark, data_dir: str, seen_by_user: dict) -> dict:
    """Return each user's recommended products, asserting that the lists are complete, unseen and sorted by score."""
    recs = defaultdict(list)
    catalogue = set().union(*seen_by_user.values())
    for user, *entry in sorted(
        collect_rows(models.recommend_products(spark, data_dir))
    ):
        recs[user].append(entry)
    assert recs.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        ranks, recommended, scores = zip(*recs[user]) if recs[user] else ((), (), ())
        assert ranks == tuple(range(1, min(10, len(catalogue - seen)) + 1))
        assert len(set(recommended) & (catalogue - seen)) == len(recommended)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        user: {product for _, product, _ in entries} for user, entries in recs.items()
    }


def create_view_events_df(spark, view_sequences: list[list[int]]):
    """Create view events spaced one second apart, with one user per product sequence."""
    views = [
        make_event(
            VIEW,
            (datetime(2024, 1, 1) + timedelta(seconds=step)).isoformat(),
            user,
            product_id=product,
        )
        for user, sequence in enumerate(view_sequences)
        for step, product in enumerate(sequence)
    ]
    return create_events_df(spark, views)


def record_input_row_counts(func, row_counts: list[int]):
    """Wrap `func` to append the row count of its first argument to `row_counts` on each call."""

    def wrapper(df, *args):
        row_counts.append(df.count())
        return func(df, *args)

    return wrapper


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def assert_near_optimal_prices(estimates: list[tuple], orders: list[tuple]) -> None:
    valid_orders = [
        (items, total)
        for items, total in orders
        if items
        and total
        and all(
            item and item["product_id"] and (item["quantity"] or 0) > 0
            for item in items
        )
        if 10 <= total / sum(item["quantity"] for item in items) <= 100
    ]
    product_index = {product: index for index, (product, _, _) in enumerate(estimates)}
    units = np.zeros((len(valid_orders), len(product_index)))
    for row, (items, _) in enumerate(valid_orders):
        for item in items:
            units[row, product_index[item["product_id"]]] += item["quantity"]
    prior_residuals = np.array(
        [float(total) for _, total in valid_orders]
    ) - 55 * units.sum(axis=1)

    def ridge_loss(offsets):
        return ((units @ offsets - prior_residuals) ** 2).sum() + offsets @ offsets

    optimal_offsets = np.linalg.solve(
        units.T @ units + np.eye(len(product_index)), units.T @ prior_residuals
    )
    assert [units_sold for _, units_sold, _ in estimates] == list(
        units.sum(axis=0)
    ) and units.sum(axis=0).all()
    assert ridge_loss(
        np.array([price - 55 for _, _, price in estimates])
    ) <= 1.05 * ridge_loss(optimal_offsets)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train, holdout = load_interaction_splits(large_sample_dir)
    recs = get_validated_recommendations(spark, large_sample_dir, train)
    popularity = Counter(product for products in train.values() for product in products)
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    hits = sum(bool(recs[user] & holdout[user]) for user in train)
    baseline_hits = sum(
        bool(
            set([p for p in popular_products if p not in train[user]][:10])
            & holdout[user]
        )
        for user in train
    )
    assert hits > 1.4 * baseline_hits


def test_recommendations_are_complete_for_users_with_few_unseen_products(
    spark, awkward_dir, tiny_lanes, monkeypatch
):
    monkeypatch.setattr(recommendations, "_POSITIONS_PER_ROW", 7)
    recs = get_validated_recommendations(
        spark, awkward_dir, load_interaction_splits(awkward_dir)[0]
    )
    assert min(map(len, recs.values())) < 10


def test_recommendations_match_unpruned_ranking_for_high_degree_products(spark):
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    weights = [1 / (1 + product) ** 0.7 for product in range(300)]
    view_sequences = [
        rng.choices(range(300), weights, k=rng.choice([1, 2, 3, 12, 40]))
        for _ in range(400)
    ]
    transitions = defaultdict(Counter)
    for a, b in (
        pair
        for sequence in view_sequences
        for pair in pairwise(sequence)
        if pair[0] != pair[1]
    ):
        transitions[a][b] += 1
        transitions[b][a] += 1
    popularity = Counter(
        product for sequence in view_sequences for product in set(sequence)
    )
    assert len(transitions[0]) > 150

    views = [
        make_event(
            VIEW,
            (start + timedelta(seconds=step)).isoformat(),
            user,
            product_id=product,
        )
        for user, sequence in enumerate(view_sequences)
        for step, product in enumerate(sequence)
    ]
    recs = defaultdict(dict)
    for user, _, product, score in sorted(
        collect_rows(recommendations.recommend(create_events_df(spark, views), k=3))
    ):
        recs[user][product] = score
    for user, seen in enumerate(map(set, view_sequences)):
        scores = {
            product: num_users / popularity.total()
            for product, num_users in popularity.items()
            if product not in seen
        }
        for source in seen:
            total = transitions[source].total()
            for product in transitions[source].keys() - seen:
                scores[product] += transitions[source][product] / total
        assert list(recs[user].values()) == pytest.approx(
            sorted(scores.values())[:-4:-1], abs=1e-8
        )
        assert recs[user] == pytest.approx(
            {product: scores[product] for product in recs[user]}, abs=1e-8
        )


def test_recommendations_avoid_join_explosion_on_hot_product(spark, monkeypatch):
    num_users, materialized_row_counts = 400, []
    monkeypatch.setattr(
        recommendations,
        "materialize",
        record_input_row_counts(materialize, materialized_row_counts),
    )
    recs = recommendations.recommend(
        create_view_events_df(spark, [[1000, user] for user in range(num_users)]), k=3
    )
    expected_products = {
        user: [product for product in range(4) if product != user][:3]
        for user in range(num_users)
    }
    expected = [
        (user, *entry)
        for user in range(num_users)
        for entry in enumerate(expected_products[user], 1)
    ]
    assert sorted(collect_rows(recs.drop("score"))) == expected
    assert sum(materialized_row_counts) < 50 * num_users


def test_recommendations_break_ties_with_extra_pass_over_low_weight_edges(spark):
    # Products 1 to 20 tie as neighbours of 500. Only low-weight edges from hot product 600 rank 19 and 20 higher.
    view_sequences = [
        [500, 600],
        *([500, product] for product in range(1, 21)),
        *([product] for product in range(1, 19)),
    ]
    view_sequences += [[600, product] for product in range(19, 319)]
    recs = (
        recommendations.recommend(create_view_events_df(spark, view_sequences), k=3)
        .where("user_id = 0")
        .drop("user_id")
    )
    tied_score = 2 / sum(map(len, view_sequences)) + 1 / 21
    top_score = pytest.approx(tied_score + 1 / 301)
    assert sorted(collect_rows(recs)) == [
        (1, 19, top_score),
        (2, 20, top_score),
        (3, 1, pytest.approx(tied_score)),
    ]


def test_propensity_beats_activity_baseline_and_is_calibrated(spark, large_sample_dir):
    predictions = (
        models.purchase_propensity(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert area_under_curve(
        predictions.probability, predictions.bought
    ) > area_under_curve(predictions.earlier_events, predictions.bought)
    assert predictions.probability.mean() == pytest.approx(
        predictions.bought.mean(), abs=0.05
    )


def test_propensity_has_exact_counts_and_labels_and_no_data_leakage(spark, awkward_dir):
    statement = """
        SELECT user_id, count(*) FILTER (event_time < '2024-01-21') AS earlier,
               count(*) FILTER (event_type = 'compra' AND day BETWEEN '2024-01-21' AND '2024-01-27') > 0
        FROM timed WHERE user_id IS NOT NULL GROUP BY user_id HAVING earlier > 0"""
    predictions = sorted(collect_rows(models.purchase_propensity(spark, awkward_dir)))
    assert [row[:3] for row in predictions] == sorted(
        run_reference_query(awkward_dir, statement)
    )
    train_events = (
        DataFolder(spark, awkward_dir)
        .events()
        .where(col("event_time") < timestamp_literal(TRAINING_END))
    )
    train_only_predictions = sorted(
        collect_rows(propensity.predict_purchase_propensity(train_events, TRAINING_END))
    )
    assert [row[3] for row in train_only_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-9
    )


def test_propensity_with_no_positive_training_labels(spark):
    events = create_events_df(
        spark, [make_event(VIEW, "2024-01-01", user) for user in (1, 2)]
    )
    assert {
        row[3]
        for row in collect_rows(
            propensity.predict_purchase_propensity(events, TRAINING_END)
        )
    } == {0.25}


def test_segments_have_lower_inertia_than_view_count_quintiles(spark, sample_dir):
    statement = """
        SELECT user_id, count(*) FILTER (event_type = 'view_product'),
               count(*) FILTER (event_type IN ('agregar_carrito', 'modificar_carrito')),
               count(*) FILTER (event_type = 'compra')
        FROM timed WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY 2, 1"""
    users = sorted(
        collect_rows(models.user_segments(spark, sample_dir)),
        key=lambda user: (user[1], user[0]),
    )
    assert [user[:4] for user in users] == run_reference_query(sample_dir, statement)
    features = np.log1p(np.array(users)[:, 1:4])
    labels = np.array(users)[:, 4]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(features, 5)
    )
    assert ((features - centroids[labels]) ** 2).sum() < baseline_inertia


def test_segmentation_with_fewer_distinct_users_than_segments(spark):
    events = create_events_df(
        spark, [make_event(VIEW, "2024-01-01", user) for user in (1, 2, 3, 3)]
    )
    assert sorted(collect_rows(segments.segment_users(events))) == [
        (1, 1, 0, 0, 0),
        (2, 1, 0, 0, 0),
        (3, 2, 0, 0, 1),
    ]


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, large_sample_dir):
    statement = "SELECT product_id, day, sum(quantity) FROM {{order_lines}} WHERE quantity > 0 GROUP BY ALL"
    units_sold = Counter(
        {
            (product, day): units
            for product, day, units in run_reference_query(large_sample_dir, statement)
            if product
        }
    )
    forecast = sorted(
        collect_rows(models.product_demand_forecast(spark, large_sample_dir))
    )
    products = sorted({product for product, day in units_sold if day < "2024-01-21"})
    days = [f"2024-01-{day}" for day in range(21, 28)]
    assert [row[:3] for row in forecast] == [
        (product, day, units_sold[product, day]) for product in products for day in days
    ]

    actual, predicted = np.array([row[2:] for row in forecast]).T
    seasonal_naive = np.array(
        [
            units_sold[product, str(date.fromisoformat(day) - timedelta(7))]
            for product, day, *_ in forecast
        ]
    )
    assert (predicted >= 0).all()
    assert ((actual - predicted) ** 2).sum() < min(
        ((actual - seasonal_naive) ** 2).sum(), (actual**2).sum()
    )


def test_forecast_ignores_holdout_events_and_is_robust_to_outliers(spark):
    regular_orders = [
        make_event(PURCHASE, f"2024-01-{day:02d}", items=[(1, 2)])
        for day in range(1, 21)
    ] * 10
    outlier_order = make_event(PURCHASE, "2024-01-20", items=[(1, 2**31 - 1)])
    retried_orders = [make_event(PURCHASE, "2024-01-19", items=[(3, 1)])] * 5000
    holdout_order = make_event(PURCHASE, "2024-01-21", items=[(1, 500), (2, 1)])
    events = create_events_df(
        spark, [*regular_orders, outlier_order, *retried_orders, holdout_order]
    )
    forecast = sorted(collect_rows(demand.forecast_demand(events, TRAINING_END)))
    assert forecast[0][:3] == (1, "2024-01-21", 500)
    assert [row[3] for row in forecast[:7]] == pytest.approx([20] * 7, rel=0.05)
    assert [row[0] for row in forecast[7:] if row[3] < 5] == [3] * 7


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_price_estimates_are_near_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = run_reference_query(
        data_dir, "SELECT items, total FROM timed WHERE event_type = 'compra'"
    )
    assert_near_optimal_prices(
        collect_rows(models.unit_price_estimates(spark, data_dir)), orders
    )


def test_price_estimates_with_hot_product_in_every_order(spark, tiny_lanes):
    orders = [
        make_event(
            PURCHASE, "2024-01-01", items=[(1, 1), (2 + n % 3, 2)], total=str(90 + n)
        )
        for n in range(40)
    ]
    estimates = collect_rows(
        prices.estimate_unit_prices(create_events_df(spark, orders))
    )
    assert_near_optimal_prices(
        estimates, [(order["items"], order["total"]) for order in orders]
    )


def test_price_iteration_joins_each_pair_once_and_skips_pairing_for_large_orders(
    spark, monkeypatch
):
    orders = [
        make_event(
            PURCHASE,
            "2024-01-01",
            items=[(1, 1), (2 + n % 3, 2)],
            total=str(90 + n % 50),
        )
        for n in range(600)
    ]
    orders.append(
        make_event(
            PURCHASE,
            "2024-01-01",
            items=[(product, 1) for product in range(1, 41)],
            total="2000",
        )
    )
    join_row_counts = []
    monkeypatch.setattr(
        prices, "repeated_join", record_input_row_counts(repeated_join, join_row_counts)
    )
    estimates = collect_rows(
        prices.estimate_unit_prices(create_events_df(spark, orders))
    )
    assert_near_optimal_prices(
        estimates, [(order["items"], order["total"]) for order in orders]
    )
    assert 0 < sum(join_row_counts) < 100


def test_single_order_price_estimate_shrinks_toward_prior(spark):
    order = make_event(PURCHASE, "2024-01-01", items=[(1, 1), (1, 1)], total="40")
    assert collect_rows(
        prices.estimate_unit_prices(create_events_df(spark, [order]))
    ) == [(1, 2, pytest.approx(27))]
