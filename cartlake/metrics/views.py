"""The 13 metric views of the batch layer.

Events are not deduplicated, and null keys form their own group. Column names match the shop's existing reports,
which is why some are in Spanish.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, when

from cartlake.functions.amounts import conversion_ratios, precise_mean
from cartlake.functions.event_types import CONVERSIONS, FUNNEL_STAGES, is_stage
from cartlake.functions.times import (
    day_label,
    day_start,
    hour_label,
    timestamp_literal,
    parse_time,
)
from cartlake.metrics.tallies import Tallies
from cartlake.operators.events import filter_stage
from cartlake.operators.points import to_tag_value
from cartlake.operators.ranking import sort_by_value

DEFAULT_TOP_K = 20


def events_by_type(tallies: Tallies) -> DataFrame:
    counts = (
        tallies.activity()
        .groupBy("event_type")
        .agg(F.sum("events").alias("total_eventos"))
    )
    return sort_by_value(counts, "total_eventos", "event_type")


def events_per_day(tallies: Tallies) -> DataFrame:
    return _aggregate_by_day(
        tallies.activity(), F.sum("events").alias("eventos_por_dia")
    )


def events_per_hour(tallies: Tallies) -> DataFrame:
    return _aggregate_by_hour(
        tallies.activity(), F.sum("events").alias("eventos_por_hora")
    )


def top_viewed_products(tallies: Tallies, k: int = DEFAULT_TOP_K) -> DataFrame:
    return _top_k_by_score(
        tallies.viewed().groupBy("product_id").agg(F.sum("views").alias("views")), k
    )


def top_viewed_per_hour(tallies: Tallies) -> DataFrame:
    """Return hourly view counts for all products. No top-k limit is applied; ranking is left to consumers."""
    return tallies.views_per_hour().withColumn("hour", hour_label("hour"))


def top_products_by_qty(tallies: Tallies, k: int = DEFAULT_TOP_K) -> DataFrame:
    return _top_k_by_score(
        tallies.units_per_product().withColumnRenamed("units", "total_qty"), k
    )


def revenue_per_day(tallies: Tallies) -> DataFrame:
    """Return daily revenue and order counts. Revenue is null if none of the day's orders has a total."""
    return _aggregate_by_day(
        filter_stage(tallies.activity(), "buys"), *_sales_aggregates("revenue_dia")
    )


def revenue_per_hour(tallies: Tallies) -> DataFrame:
    return _aggregate_by_hour(
        filter_stage(tallies.activity(), "buys"), *_sales_aggregates("revenue_hora")
    )


def aov(tallies: Tallies) -> DataFrame:
    """Return the average value of orders with a non-null total, or a single null row if there are none."""
    return filter_stage(tallies.activity(), "buys").agg(_avg_order_value())


def avg_items_per_order(tallies: Tallies) -> DataFrame:
    """Return the average number of lines (not units) per order with a non-null item list."""
    return filter_stage(tallies.activity(), "buys").agg(_avg_order_size())


def top_users(tallies: Tallies, k: int = DEFAULT_TOP_K) -> DataFrame:
    return _top_k_by_score(
        tallies.events_per_user().withColumnRenamed("events", "total_eventos"), k
    )


def kpis(tallies: Tallies) -> DataFrame:
    """Return one row with the funnel counts, conversion ratios, average order value and average order size."""
    counts = [
        coalesce(F.sum(when(is_stage(stage), col("events"))), lit(0)).alias(stage)
        for stage in FUNNEL_STAGES
    ]
    totals = tallies.activity().agg(*counts, _avg_order_value(), _avg_order_size())
    return totals.withColumns(conversion_ratios()).select(
        *FUNNEL_STAGES, *CONVERSIONS, *totals.drop(*FUNNEL_STAGES).columns
    )


def funnel_counts(tallies: Tallies) -> DataFrame:
    return kpis(tallies).unpivot([], list(FUNNEL_STAGES), "stage", "count")


def funnel_ratios(tallies: Tallies) -> DataFrame:
    return kpis(tallies).unpivot([], list(CONVERSIONS), "ratio", "value")


def _aggregate_by_day(df: DataFrame, *measures: Column) -> DataFrame:
    daily_totals = df.groupBy(day_start("hour").alias("day")).agg(*measures)
    return daily_totals.withColumn("day", day_label("day")).sortWithinPartitions("day")


def _aggregate_by_hour(df: DataFrame, *measures: Column) -> DataFrame:
    return (
        df.groupBy("hour")
        .agg(*measures)
        .withColumn("hour", hour_label("hour"))
        .sortWithinPartitions("hour")
    )


def _top_k_by_score(scores: DataFrame, k: int) -> DataFrame:
    member_col, score_col = scores.columns
    return sort_by_value(scores, score_col, member_col).limit(k)


def _sales_aggregates(revenue_alias: str) -> list[Column]:
    return [
        F.sum("revenue").cast("double").alias(revenue_alias),
        F.sum("events").alias("num_orders"),
    ]


def _avg_order_value() -> Column:
    return precise_mean(F.sum("revenue"), F.sum("priced")).alias("avg_order_value")


def _avg_order_size() -> Column:
    return precise_mean(F.sum("lines"), F.sum("listed")).alias("avg_items_per_order")


class Field(NamedTuple):
    """The published field name and type (integer or float) of a view column."""

    name: str
    is_integer: bool = True


@dataclass(frozen=True)
class View:
    """A view definition with its time ``bucket`` column, ``member`` dimension column and measures in ``fields``."""

    build: Callable[[Tallies], DataFrame]
    fields: dict[str, Field]
    bucket: str | None = None
    member: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    def measures(self, df: DataFrame) -> DataFrame:
        """Unpivot the view into the long format shared by all views: ``view_name, bucket, member, measure, value``."""
        id_cols = {
            "view_name": lit(self.name),
            "bucket": col(self.bucket) if self.bucket else lit(None),
            "member": col(self.member) if self.member else lit(None),
        }
        value_cols = [col(column).cast("double") for column in self.fields]
        wide = df.select(
            *(id_col.cast("string").alias(name) for name, id_col in id_cols.items()),
            *value_cols
        )
        return wide.unpivot(list(id_cols), list(self.fields), "measure", "value")

    def points(self, df: DataFrame, published_at: datetime) -> DataFrame:
        """Convert the view to points: ``measurement, tag_key, tag_value, point_time`` and a ``fields`` map.

        Rows with a time bucket use the bucket start as their timestamp, so the next publication overwrites them.
        Other rows use the publication time, so each publication appends a snapshot.
        """
        tagged = df.withColumn(
            "tag_value",
            to_tag_value(self.member) if self.member else lit(None).cast("string"),
        )
        if self.member == "event_type":
            # The placeholder tag for a missing event type can collide with a real type; numeric IDs cannot collide.
            tagged = tagged.groupBy("tag_value").agg(
                *(F.sum(column).alias(column) for column in self.fields)
            )
        field_names = lit([field.name for field in self.fields.values()])
        return tagged.select(
            lit(self.name).alias("measurement"),
            lit(self.member).cast("string").alias("tag_key"),
            "tag_value",
            (
                parse_time(self.bucket)
                if self.bucket
                else timestamp_literal(published_at)
            ).alias("point_time"),
            map_from_arrays(
                field_names, array(*self.fields).cast("array<double>")
            ).alias("fields"),
        )


VIEWS = (
    View(events_by_type, {"total_eventos": Field("total")}, member="event_type"),
    View(events_per_day, {"eventos_por_dia": Field("event_count")}, bucket="day"),
    View(events_per_hour, {"eventos_por_hora": Field("event_count")}, bucket="hour"),
    View(top_viewed_products, {"views": Field("views")}, member="product_id"),
    View(
        top_viewed_per_hour,
        {"views": Field("views")},
        bucket="hour",
        member="product_id",
    ),
    View(
        top_products_by_qty,
        {"total_qty": Field("total_qty", is_integer=False)},
        member="product_id",
    ),
    View(
        revenue_per_day,
        {
            "revenue_dia": Field("revenue", is_integer=False),
            "num_orders": Field("num_orders"),
        },
        bucket="day",
    ),
    View(
        revenue_per_hour,
        {
            "revenue_hora": Field("revenue", is_integer=False),
            "num_orders": Field("num_orders"),
        },
        bucket="hour",
    ),
    View(aov, {"avg_order_value": Field("avg_order_value", is_integer=False)}),
    View(
        avg_items_per_order,
        {"avg_items_per_order": Field("avg_items", is_integer=False)},
    ),
    View(top_users, {"total_eventos": Field("total_events")}, member="user_id"),
    View(funnel_counts, {"count": Field("count")}, member="stage"),
    View(funnel_ratios, {"value": Field("value", is_integer=False)}, member="ratio"),
)

INTEGER_FIELDS = sorted(
    {field.name for view in VIEWS for field in view.fields.values() if field.is_integer}
)
