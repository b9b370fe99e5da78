"""Test metric views and revenue allocation against hand-calculated results for a small set of events."""

from datetime import datetime

import pytest

from cartlake.functions.times import TimeRange
from cartlake.metrics import layers, views
from cartlake.metrics.dashboard import LiveQueries
from cartlake.metrics.tallies import RollupAggregates, Tallies
from cartlake.operators.events import allocate_revenue
from tests.comparison import assert_same_rows, collect_rows
from tests.shop import ADD, CHANGE, PURCHASE, REMOVE, VIEW, make_event, create_events_df

EVENTS = [
    make_event(VIEW, "2026-03-01T09:15:00.000001", 1, product_id=1001),
    make_event(VIEW, "2026-03-01T09:59:59.999999", 2, product_id=1001),
    make_event(VIEW, "2026-03-01T09:59:59.999999", 2, product_id=1001),
    make_event(VIEW, "2026-03-01T10:00:00", 1, product_id=1002),
    make_event(ADD, "2026-03-01T10:05:00.25", 1, product_id=1001, quantity=2),
    make_event(CHANGE, "2026-03-01T10:06:00.5", 1, product_id=1001, quantity=3),
    make_event(REMOVE, "2026-03-01T10:07:00.75", 2, product_id=1003),
    make_event(
        PURCHASE,
        "2026-03-01T10:30:00.1",
        1,
        items=[(1001, 3), (1002, 1)],
        total="120.50",
    ),
    make_event(
        PURCHASE,
        "2026-03-01T10:30:00.1",
        2,
        items=[(1002, 1), (1002, 2)],
        total="60.25",
    ),
    make_event(PURCHASE, "2026-03-02T00:00:00", 3, items=[(1003, 1)], total="19.99"),
    make_event(PURCHASE, "2026-03-02T00:10:00", 3, items=[], total="10.00"),
    make_event(PURCHASE, "2026-03-02T00:20:00", 3),
    make_event(VIEW, "not-a-time", 1, product_id=1001),
    make_event(None, "2026-03-02T01:00:00", None),
    make_event(VIEW, "2026-03-02T01:05:00", None, product_id=1003),
    make_event(None, None, None),
]
NINE = "2026-03-01 09:00:00"
TEN = "2026-03-01 10:00:00"
MIDNIGHT = "2026-03-02 00:00:00"
ONE = "2026-03-02 01:00:00"
EXPECTED = {
    "events_by_type": [
        (PURCHASE, 5),
        (VIEW, 5),
        (ADD, 1),
        (CHANGE, 1),
        (REMOVE, 1),
        (None, 1),
    ],
    "events_per_day": [("2026-03-01", 9), ("2026-03-02", 5)],
    "events_per_hour": [(NINE, 3), (TEN, 6), (MIDNIGHT, 3), (ONE, 2)],
    "top_viewed_products": [(1001, 3), (1002, 1), (1003, 1)],
    "top_viewed_per_hour": [(NINE, 1001, 3), (TEN, 1002, 1), (ONE, 1003, 1)],
    "top_products_by_qty": [(1002, 4), (1001, 3), (1003, 1)],
    "revenue_per_day": [("2026-03-01", 180.75, 2), ("2026-03-02", 29.99, 3)],
    "revenue_per_hour": [(TEN, 180.75, 2), (MIDNIGHT, 29.99, 3)],
    "aov": [(52.685,)],
    "avg_items_per_order": [(1.25,)],
    "top_users": [(1, 5), (2, 4), (3, 3), (None, 2)],
    "funnel_counts": [("views", 5), ("adds", 2), ("buys", 5)],
    "funnel_ratios": [("view_to_add", 0.4), ("add_to_buy", 2.5), ("view_to_buy", 1.0)],
}


@pytest.mark.parametrize("tally", [Tallies, RollupAggregates])
def test_views_match_expected_for_event_and_rollup_aggregates(spark, tally):
    aggregates = tally(create_events_df(spark, EVENTS))
    for view in views.VIEWS:
        assert_same_rows(view.build(aggregates), EXPECTED[view.name])


def test_top_k_is_sorted_and_breaks_ties_by_ascending_id_nulls_last(spark):
    events = [make_event(VIEW, "2024-01-01", user) for user in (None, 10, 9, 30, 30)]
    assert collect_rows(
        views.top_users(Tallies(create_events_df(spark, events)), k=3)
    ) == [(30, 2), (9, 1), (10, 1)]


def test_event_type_names_are_configurable(spark, configure):
    configure("spark.cartlake.eventType.purchase", "order_placed")
    events = [
        make_event("order_placed", "2024-01-01", total="5"),
        make_event(PURCHASE, "2024-01-01", total="7"),
    ]
    assert collect_rows(
        views.revenue_per_day(Tallies(create_events_df(spark, events)))
    ) == [("2024-01-01", 5.0, 1)]


def test_revenue_is_allocated_by_quantity_with_unallocated_under_none(spark):
    live_queries = LiveQueries(
        create_events_df(spark, EVENTS), TimeRange.ending(datetime(2026, 3, 3))
    )
    expected = [("1002", 90.38), ("1001", 90.37), ("1003", 19.99), ("none", 10.0)]
    assert collect_rows(live_queries.top_products_by_revenue()) == expected


@pytest.mark.parametrize("sign", [1, -1])
def test_revenue_allocation_is_exact_at_numeric_type_limits(spark, sign):
    max_qty, cents = 2**31 - 1, 10**18 - 1
    order = make_event(
        PURCHASE,
        "2024-01-01",
        items=[(1, max_qty), (2, -5), (3, max_qty), (4, 1)],
        total=f"{sign * cents}e-2",
    )
    cumulative = [
        cents * units // (2 * max_qty + 1)
        for units in (0, max_qty, 2 * max_qty, 2 * max_qty + 1)
    ]
    allocations = collect_rows(
        allocate_revenue(create_events_df(spark, [order])).select("product_id", "cents")
    )
    assert allocations == [
        (product, sign * (cumulative[i + 1] - cumulative[i]))
        for i, product in enumerate([1, 3, 4])
    ]


@pytest.mark.parametrize(
    "cutover", [datetime(2026, 3, 1), datetime(2026, 3, 1, 10), datetime(2026, 3, 2)]
)
def test_merged_layers_match_full_recompute_at_any_cutover(spark, cutover):
    events_df = create_events_df(spark, EVENTS)
    merged_df = layers.merged_events(events_df, events_df, cutover)
    assert_same_rows(views.kpis(Tallies(merged_df)), views.kpis(Tallies(events_df)))


def test_rejects_cutover_not_aligned_to_hour(spark):
    events_df = create_events_df(spark, EVENTS)
    with pytest.raises(ValueError, match="split an hour"):
        layers.merged_events(events_df, events_df, datetime(2026, 3, 1, 10, 30))
