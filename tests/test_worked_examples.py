"""Test shopper, trend and point queries against hand-calculated results covering ties, nulls and range boundaries."""

from datetime import UTC, datetime

import pytest

from cartlake.plans import points, products, shoppers
from tests import shop
from tests.comparison import assert_same_rows, collect_rows
from tests.shop import ADD, PURCHASE, VIEW, make_event


def at(day: int, *time_parts: int) -> datetime:
    return datetime(2024, 1, day, *time_parts)


# 2024-01-01 is a Monday.
LAKE_EVENTS = [
    make_event(VIEW, "2024-01-01T10:00:00", 1, product_id=5),
    make_event(ADD, "2024-01-01T10:00:00", 1, product_id=5, quantity=1),
    make_event(
        PURCHASE,
        "2024-01-01T10:30:00",
        1,
        id="a",
        items=[(5, 1), (None, 1)],
        total="10",
    ),
    make_event(PURCHASE, "2024-01-08T10:00:00", 1, id="b", items=[(5, 1)], total="4"),
    make_event(PURCHASE, "2024-01-08T10:30:00.000001", 1, id="c", items=[(5, 1)]),
    make_event(ADD, "2024-01-01T09:00:00", 2, product_id=6, quantity=1),
    make_event(VIEW, "2024-01-01T09:10:00", 2, product_id=4),
    make_event(PURCHASE, "2024-01-07T23:59:59", 2, id="d", total="14"),
    make_event(VIEW, "2024-01-02T00:00:00", None, product_id=5),
    *[make_event(VIEW, "2024-01-02T00:00:00", None, product_id=4)] * 2,
    make_event(VIEW, "no time", 3, product_id=4),
]
SPEED_WRITES = [
    (1, 9.0, at(23, 18, 19)),
    (2, 1.0, at(23, 18, 20)),
    (5, 2.0, at(30, 18)),
    (4, 7.0, at(30, 18)),
    (3, 2.0, at(30, 18)),
    (6, 0.0, at(30, 18, 20)),
    (7, 9.0, at(31)),
    (8, 4.0, at(24)),
]
SERIES = PURCHASE, "none"

EXPECTED = {
    shoppers.user_sessions: [
        (1, at(1, 10), at(1, 10, 30), 3, 1, 10.0),
        (1, at(8, 10), at(8, 10), 1, 1, 4.0),
        (1, at(8, 10, 30, 0, 1), at(8, 10, 30, 0, 1), 1, 1, 0.0),
        (2, at(1, 9), at(1, 9, 10), 2, 0, 0.0),
        (2, at(7, 23, 59, 59), at(7, 23, 59, 59), 1, 1, 14.0),
    ],
    shoppers.ordered_user_funnel: [("2024-01-01", 2, 1, 1, 0.5)],
    shoppers.active_users_daily: [
        ("2024-01-01", 2, 2, 2, 1),
        ("2024-01-07", 1, 2, 0, 1),
        ("2024-01-08", 1, 2, 0, 1),
    ],
    shoppers.cohort_retention: [
        ("2024-01-01", 0, 2, 1.0, 24.0),
        ("2024-01-01", 1, 1, 0.5, 4.0),
    ],
    shoppers.purchase_view_attribution: [
        ("a", 1, 5, at(1, 10, 30), at(1, 10)),
        ("a", 1, None, at(1, 10, 30), None),
        ("b", 1, 5, at(8, 10), at(1, 10)),
        ("c", 1, 5, at(8, 10, 30, 0, 1), None),
    ],
    shoppers.users_ranked_by_activity: [
        (1, 5, 1, 5 / 11),
        (2, 3, 2, 8 / 11),
        (None, 3, 3, 1.0),
    ],
    shoppers.buyer_value_scores: [
        (1, at(8, 10, 30, 0, 1), 3, 14.0, 3, 3, 1),
        (2, at(7, 23, 59, 59), 1, 14.0, 1, 1, 1),
    ],
    products.trending_products: [
        ("2024-01-01", 1, 4, 1, 0),
        ("2024-01-01", 2, 5, 1, 0),
        ("2024-01-02", 1, 4, 2, 1),
    ],
    points.points_hourly_windows: [
        (*SERIES, at(23, 18, 20), at(23, 19), 1.0, 1.0, 1),
        (*SERIES, at(24), at(24, 1), 4.0, 1.0, 1),
        (*SERIES, at(30, 18), at(30, 18, 20), 2.0, 1.0, 1),
    ],
    points.points_series_last: [(*SERIES, at(30, 18, 20), 1.0, 0.0)],
    points.points_series_mean: [(*SERIES, 2.0, 1.0)],
    points.points_count_by_type: [(PURCHASE, 3)],
    points.points_sum_by_product: [("none", 6.0, 3.0)],
    points.point_overwrite_loss: [
        ("2024-01-23", PURCHASE, 2, 0, 0, 0.0),
        ("2024-01-24", PURCHASE, 1, 0, 0, 0.0),
        ("2024-01-30", PURCHASE, 4, 2, 1, 7.0),
        ("2024-01-31", PURCHASE, 1, 0, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        (write_seq, *SERIES, 1.0, total, time.replace(tzinfo=UTC))
        for write_seq, total, time in SPEED_WRITES
    ]
    speed_log = [dict(zip(shop.SPEED_LOG_SCHEMA.names, row)) for row in rows]
    return shop.write_data_folder(
        tmp_path_factory.mktemp("worked"), LAKE_EVENTS, speed_log=speed_log
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_revenue_trend_fills_missing_hours_and_looks_back_across_missing_days(
    spark, data_dir
):
    trend = {
        hour: tuple(values)
        for hour, *values in collect_rows(
            products.revenue_trend_hourly(spark, data_dir)
        )
    }
    assert len(trend) == 4 * 24
    assert (
        trend["2024-01-02 09:00:00"] == (0.0, 0.0, 10.0, 0.0)
        and trend["2024-01-02 10:00:00"] == (0.0,) * 4
    )
    assert trend["2024-01-08 10:00:00"] == (4.0, 4.0, 18.0, 10.0)
    assert trend["2024-01-08 23:00:00"] == (0.0, 4.0, 4.0, 0.0)
