"""The dashboard: 15 queries in 11 panels, over the published batch points and the live events."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, row_number, struct

from cartlake.functions.amounts import from_cents, truncate_to_long
from cartlake.functions.times import TimeRange
from cartlake.metrics import views
from cartlake.metrics.tallies import RollupAggregates, Tallies
from cartlake.operators.events import filter_stage, allocate_revenue
from cartlake.operators.points import to_tag_value
from cartlake.operators.ranking import ranking_order, sort_by_value, top_k
from cartlake.operators.timeseries import (
    get_latest_snapshot,
    select_field,
    series_last,
    deduplicate_writes,
    filter_time_range,
)
from cartlake.schemas import BULK_MEASUREMENT
from cartlake.scratch import materialize


@dataclass(frozen=True)
class BatchQueries:
    """Queries on a log of batch point ``writes``. Time series return every point; snapshots return the latest value."""

    writes: DataFrame
    period: TimeRange

    def revenue_hourly(self) -> DataFrame:
        return self._over_time("revenue_per_hour", "revenue")

    def revenue_daily(self) -> DataFrame:
        return self._over_time("revenue_per_day", "revenue")

    def events_hourly(self) -> DataFrame:
        return self._over_time("events_per_hour", "event_count")

    def events_by_type(self) -> DataFrame:
        return self._last_per_tag("events_by_type", "total", "event_type")

    def funnel_counts(self) -> DataFrame:
        return self._last_per_tag("funnel_counts", "count", "stage")

    def funnel_ratios(self) -> DataFrame:
        return self._last_per_tag("funnel_ratios", "value", "ratio")

    def aov(self) -> DataFrame:
        """Return one row with the latest average order value, which is null if nothing was published in the period."""
        latest_value = max_by("value", struct("point_time", "write_seq"))
        return self._field("aov", "avg_order_value").agg(
            latest_value.alias("avg_order_value")
        )

    def top_products_by_qty(self) -> DataFrame:
        return self._newest_list("top_products_by_qty", "total_qty", "product_id")

    def top_users(self) -> DataFrame:
        """Rank the users in the latest snapshot. Ids are stored as tags, so ties are broken lexicographically."""
        snapshot = self._newest_list(
            "top_users", "total_events", "user_id", "point_time"
        )
        position = row_number().over(
            Window.partitionBy("point_time").orderBy(
                *ranking_order("total_events", "user_id")
            )
        )
        return snapshot.select("user_id", "total_events", position.alias("position"))

    def _field(self, measurement: str, field: str) -> DataFrame:
        field_writes = filter_time_range(
            select_field(self.writes, measurement, field), self.period
        )
        return field_writes.select("tag_value", "point_time", "write_seq", "value")

    def _over_time(self, measurement: str, field: str) -> DataFrame:
        points = deduplicate_writes(self._field(measurement, field), ["point_time"])
        return points.select(col("point_time").alias("bucket_time"), _value_as(field))

    def _last_per_tag(self, measurement: str, field: str, tag: str) -> DataFrame:
        latest_points = series_last(self._field(measurement, field), ["tag_value"])
        return latest_points.select(col("tag_value").alias(tag), _value_as(field))

    def _newest_list(
        self, measurement: str, field: str, tag: str, *extra_columns: str
    ) -> DataFrame:
        """Return only the latest snapshot. The last value per tag would include entries no longer in the ranking."""
        snapshot = get_latest_snapshot(self._field(measurement, field), ["tag_value"])
        return snapshot.select(
            col("tag_value").alias(tag), _value_as(field), *extra_columns
        )


@dataclass(frozen=True)
class LiveQueries:
    """Queries on decoded ``events``.

    The speed layer's points are not used because they lack user ids and order lines, and overwrite each other
    when two events have the same tags and timestamp.
    """

    events: DataFrame
    period: TimeRange
    rolled_up: Tallies | None = None

    def revenue_hourly(self) -> DataFrame:
        revenue = coalesce(F.sum("revenue").cast("double"), lit(0.0))
        return _hourly_series(
            filter_stage(self._tallies().activity(), "buys"), revenue.alias("revenue")
        )

    def events_hourly(self) -> DataFrame:
        return _hourly_series(
            self._tallies().activity(), F.sum("events").alias("event_count")
        )

    def events_by_type(self) -> DataFrame:
        per_type = (
            self._tallies()
            .activity()
            .groupBy(to_tag_value("event_type").alias("event_type"))
        )
        return per_type.agg(F.sum("events").alias("total"))

    def top_products_by_revenue(self, k: int = 10) -> DataFrame:
        """Rank products by revenue, allocating order totals by line quantity. Unattributed revenue goes to ``none``."""
        cents = (
            allocate_revenue(self.in_period())
            .groupBy("product_id")
            .agg(F.sum("cents").alias("cents"))
        )
        ranked = sort_by_value(
            cents.withColumn("product_id", to_tag_value("product_id")),
            "cents",
            "product_id",
        ).limit(k)
        return ranked.select(
            "product_id", from_cents(col("cents")).cast("double").alias("revenue")
        )

    def aov(self) -> DataFrame:
        return views.aov(self._tallies())

    def top_users(self, k: int = views.DEFAULT_TOP_K) -> DataFrame:
        counts = (
            self._tallies()
            .events_per_user()
            .withColumnRenamed("events", "total_events")
        )
        return top_k(counts, k, ranking_order("total_events", "user_id"))

    def in_period(self) -> DataFrame:
        return filter_time_range(self.events, self.period, "event_time")

    def _tallies(self) -> Tallies:
        return self.rolled_up or Tallies(self.in_period())


def batch_panels(queries: BatchQueries) -> DataFrame:
    """Union the results of the nine batch queries, scanning the source points once."""
    panel_writes = filter_time_range(queries.writes, queries.period).filter(
        col("measurement") != BULK_MEASUREMENT
    )
    queries = replace(queries, writes=materialize(panel_writes))
    panels = {
        "panel_revenue_per_hour": queries.revenue_hourly(),
        "panel_revenue_per_day": queries.revenue_daily(),
        "panel_events_per_hour": queries.events_hourly(),
        "panel_events_by_type": queries.events_by_type(),
        "panel_top_products_by_qty": queries.top_products_by_qty(),
        "panel_funnel_counts": queries.funnel_counts(),
        "panel_funnel_ratios": queries.funnel_ratios(),
        "panel_aov": queries.aov(),
        "panel_top_users_batch": queries.top_users(),
    }
    return reduce(
        DataFrame.unionByName,
        (_to_panel_rows(panel, "batch", df) for panel, df in panels.items()),
    )


def live_panels(queries: LiveQueries) -> DataFrame:
    """Union the results of the six live queries. Five share one aggregation of the events; one reads order lines."""
    queries = replace(
        queries, rolled_up=RollupAggregates(queries.in_period(), ["activity", "users"])
    )
    panels = {
        "panel_revenue_per_hour": queries.revenue_hourly(),
        "panel_events_per_hour": queries.events_hourly(),
        "panel_events_by_type": queries.events_by_type(),
        "panel_top_products_by_revenue": queries.top_products_by_revenue(),
        "panel_aov": queries.aov(),
        "panel_top_users_live": queries.top_users(),
    }
    return reduce(
        DataFrame.unionByName,
        (_to_panel_rows(panel, "speed", df) for panel, df in panels.items()),
    )


def _to_panel_rows(panel: str, layer: str, df: DataFrame) -> DataFrame:
    """Convert to the panel schema. Ignoring ``position``, expects at most one key column and then one numeric value."""
    *key_columns, value_column = df.drop("position").columns
    is_time_series = key_columns == ["bucket_time"]
    return df.select(
        lit(panel).alias("panel"),
        lit(layer).alias("layer"),
        (col("bucket_time") if is_time_series else lit(None))
        .cast("timestamp")
        .alias("bucket_time"),
        (col(key_columns[0]) if key_columns and not is_time_series else lit(None))
        .cast("string")
        .alias("member"),
        col(value_column).cast("double").alias("value"),
    )


def _value_as(field: str) -> Column:
    return (
        truncate_to_long(col("value"))
        if field in views.INTEGER_FIELDS
        else col("value")
    ).alias(field)


def _hourly_series(activity: DataFrame, measure: Column) -> DataFrame:
    """Aggregate by hour, labelling each bucket with its start time to align with the batch layer."""
    return activity.groupBy(col("hour").alias("bucket_time")).agg(measure)
