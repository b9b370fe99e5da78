"""Shopper behaviour metrics: sessions, funnels, carts, retention and customer value.

A single shared guest account can heavily skew the events. To handle this, windows partitioned by user only run on
rows pre-aggregated by day, week or half hour, and joins on the user key are salted.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_micros,
    when,
)

from cartlake.functions.amounts import revenue_sum
from cartlake.functions.event_types import is_purchase, is_stage
from cartlake.functions.times import (
    WEEK,
    bucket_number,
    day_label,
    day_start,
    timestamp_literal,
    utc_date,
    week_start,
)
from cartlake.operators import carts, sessions
from cartlake.operators.events import (
    filter_stage,
    filter_not_null,
    explode_purchase_lines,
)
from cartlake.operators.ranking import ranking_order, with_quantile_scores
from cartlake.operators.running import (
    rows_before,
    sum_before,
    as_of_join,
    with_running_aggregates,
)
from cartlake.operators.skew import salted_join
from cartlake.operators.timeseries import last_not_null
from cartlake.scratch import materialize


def last_known_values(events: DataFrame) -> DataFrame:
    """Return each user's latest event time and the last non-null value of each field."""
    fields = ("event_type", "product_id", "quantity", "total")
    last_values = [
        last_not_null(name, "event_time").alias(f"last_{name}") for name in fields
    ]
    return (
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(F.max("event_time").alias("last_seen"), *last_values)
    )


def rank_users_by_activity(events: DataFrame) -> DataFrame:
    """Rank users by event count and compute the cumulative share of all events at each rank."""
    user_counts = materialize(
        events.groupBy("user_id").agg(count("*").alias("total_events"))
    )
    running_aggs = {
        "users_ahead": rows_before(),
        "events_ahead": sum_before(col("total_events")),
    }
    grand_total = user_counts.agg(F.sum("total_events")).scalar()
    return with_running_aggregates(
        user_counts, [], ranking_order("total_events", "user_id"), running_aggs
    ).select(
        "user_id",
        "total_events",
        (col("users_ahead") + 1).alias("position"),
        ((col("events_ahead") + col("total_events")) / grand_total).alias(
            "cumulative_share"
        ),
    )


def user_sessions(
    events: DataFrame, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    session_spans = sessions.merge_spans(sessions.build_event_spans(events, gap), gap)
    return session_spans.withColumn("revenue", col("revenue").cast("double"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count users per day who viewed, then added to the cart, then purchased, all within that day.

    A user completes the funnel if any add-to-cart falls between their first view and last purchase. A single scan
    of the events yields one row with those two timestamps per user and day, plus one row per add-to-cart timestamp.
    """
    event_time = col("event_time")
    add_time = col("added")
    step_times = materialize(
        filter_not_null(events, "user_id")
        .groupBy(
            "user_id",
            day_start("event_time").alias("day"),
            when(is_stage("adds"), event_time).alias("added"),
        )
        .agg(
            F.min(when(is_stage("views"), event_time)).alias("first_view"),
            F.max(when(is_stage("buys"), event_time)).alias("last_buy"),
        )
    )
    viewers = filter_not_null(step_times, "first_view").drop("added")
    cart_adds = filter_not_null(step_times, "added").select("user_id", "day", "added")
    conversion_counts = (
        salted_join(cart_adds, viewers, ["user_id", "day"])
        .filter(add_time >= col("first_view"))
        .groupBy("user_id", "day")
        .agg(bool_or(add_time <= col("last_buy")).alias("bought"))
        .groupBy("day")
        .agg(count("*").alias("adders"), count_if("bought").alias("buyers"))
    )
    return (
        viewers.groupBy("day")
        .agg(count("*").alias("viewers"))
        .join(conversion_counts, "day", "left")
        .fillna(0, ["adders", "buyers"])
        .withColumns(
            {"day": day_label("day"), "view_to_buy": col("buyers") / col("viewers")}
        )
    )


def abandoned_cart_lines(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return lines still in a cart that were last added or updated before ``cutoff``."""
    lines = carts.build_cart_lines(
        carts.drop_superseded_actions(materialize(carts.extract_cart_actions(events)))
    )
    return lines.filter(col("last_changed") < timestamp_literal(cutoff))


def view_attribution(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Return each purchase line with the buyer's latest view time for the product within ``lookback``, if any."""
    lines = explode_purchase_lines(events).select(
        col("id").alias("order_id"),
        "user_id",
        "product_id",
        col("event_time").alias("purchase_time"),
    )
    views = filter_stage(events, "views").withColumnRenamed("event_time", "view_time")
    return as_of_join(
        lines, views, ["user_id", "product_id"], "purchase_time", "view_time", -lookback
    )


def active_users_daily(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of active users, 7-day active users, new users and buyers.

    Each active day contributes to the trailing count for seven days or until the user's next active day. Plain sums
    then count each user once per day, avoiding a distinct count over a window.
    """
    user_days = (
        filter_not_null(events, "user_id")
        .groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(count_if(is_purchase()).alias("orders"))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(datediff(lead("day").over(user_window), "day"), lit(7))
    interval_counts = (
        user_days.withColumns(
            {
                "days_covered": days_covered,
                "is_first": row_number().over(user_window) == 1,
            }
        )
        .groupBy("day", "days_covered")
        .agg(
            count("*").alias("active_users"),
            count_if("is_first").alias("new_users"),
            count_if(col("orders") > 0).alias("buyers"),
        )
    )
    same_day_aggs = {
        name: F.sum(when(col("days_later") == 0, col(name))).alias(name)
        for name in ("active_users", "new_users", "buyers")
    }
    return (
        interval_counts.withColumn(
            "days_later", explode(sequence(lit(0), col("days_covered") - 1))
        )
        .groupBy(date_add("day", "days_later").cast("string").alias("day"))
        .agg(F.sum("active_users").alias("active_users_7d"), *same_day_aggs.values())
        .filter(col("active_users").isNotNull())
        .select("day", "active_users", "active_users_7d", "new_users", "buyers")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for user cohorts defined by the week of their first event."""
    user_weeks = (
        filter_not_null(events, "user_id")
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg(revenue_sum().alias("revenue"))
    )
    cohort_weeks = (
        user_weeks.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "week")
        .agg(
            count("*").alias("active_users"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort").orderBy("week")
    )
    return cohort_weeks.select(
        day_label("cohort").alias("cohort_week"),
        (bucket_number("week", WEEK) - bucket_number("cohort", WEEK))
        .cast("int")
        .alias("weeks_since"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def buyer_rfm_scores(events: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quantile scores across all buyers. Ties get the same score."""
    buyers = materialize(
        filter_not_null(filter_stage(events, "buys"), "user_id")
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            count("*").alias("num_orders"),
            revenue_sum().alias("revenue"),
        )
    )
    score_inputs = {
        "recency_score": unix_micros("last_purchase"),
        "frequency_score": col("num_orders"),
        "spend_score": col("revenue"),
    }
    return with_quantile_scores(buyers, score_inputs, num_quantiles).withColumn(
        "revenue", col("revenue").cast("double")
    )
