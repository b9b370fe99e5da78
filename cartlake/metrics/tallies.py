"""Additive event aggregates at the grains required by the metric views.

Every view is a sum over one of these grains, so raw and pre-aggregated rows give the same result. A single view
reads `Tallies` and lets Spark prune what it does not need. A full refresh reads `RollupAggregates`, which
scans the lake once for all views.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, grouping, lit, when

from cartlake.functions.event_types import is_purchase, is_stage
from cartlake.functions.times import hour_start
from cartlake.operators.events import (
    filter_stage,
    explode_purchase_lines,
    explode_event_lines,
)
from cartlake.scratch import materialize


class Tallies:
    """Aggregates derived directly from the events, evaluated lazily when a view is computed."""

    def __init__(self, events: DataFrame) -> None:
        self._events = events.withColumn("hour", hour_start("event_time"))

    def activity(self) -> DataFrame:
        """Return ``hour, event_type, events``, possibly with multiple rows per key.

        Purchases also have ``revenue`` and ``lines``; ``priced`` and ``listed`` count the orders contributing to each.
        """
        return self._events.select(
            "hour",
            "event_type",
            *(value.alias(name) for name, value in _measure_columns().items())
        )

    def viewed(self) -> DataFrame:
        """Return ``hour, product_id, views``, possibly with multiple rows per key."""
        return filter_stage(self._events, "views").select(
            "hour", "product_id", lit(1).alias("views")
        )

    def views_per_hour(self) -> DataFrame:
        """Return ``hour, product_id, views`` with one row per hour and product."""
        return (
            self.viewed()
            .groupBy("hour", "product_id")
            .agg(F.sum("views").alias("views"))
        )

    def events_per_user(self) -> DataFrame:
        """Return ``user_id, events`` with one row per user."""
        return self._events.groupBy("user_id").agg(count("*").alias("events"))

    def units_per_product(self) -> DataFrame:
        """Return ``product_id, units`` with one row per purchased product."""
        return (
            explode_purchase_lines(self._events)
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"))
        )


class RollupAggregates(Tallies):
    """Event aggregates precomputed for the given ``grains`` (all by default) in one scan and one shuffle."""

    # The last key of each grain is unique to it, so it identifies the grouping set after aggregation.
    _GRAINS = {
        "activity": ["hour", "event_type"],
        "viewed": ["hour", "is_view", "viewed_product"],
        "users": ["user_id"],
        "bought": ["is_line", "bought_product"],
    }

    def __init__(
        self, events: DataFrame, grains: Collection[str] = tuple(_GRAINS)
    ) -> None:
        super().__init__(events)
        grouping_sets = {name: self._GRAINS[name] for name in grains}
        exploded = explode_event_lines(self._events).withColumns(
            {
                "is_view": is_stage("views"),
                "viewed_product": when(is_stage("views"), col("product_id")),
                "bought_product": col("line.product_id"),
            }
        )
        measure_sums = [
            F.sum(when(col("is_event"), value)).alias(name)
            for name, value in _measure_columns().items()
        ]
        grain = coalesce(
            *(
                when(grouping(keys[-1]) == 0, name)
                for name, keys in grouping_sets.items()
            )
        )
        all_keys = dict.fromkeys(key for keys in grouping_sets.values() for key in keys)
        grouped = exploded.groupingSets(list(grouping_sets.values()), *all_keys)
        self._sums = materialize(
            grouped.agg(
                grain.alias("grain"),
                *measure_sums,
                F.sum("line.quantity").alias("units")
            ),
            partition_by=["grain"],
        )

    def activity(self) -> DataFrame:
        return self._grain("activity").select(
            "hour", "event_type", "events", "revenue", "priced", "lines", "listed"
        )

    def viewed(self) -> DataFrame:
        views = self._grain("viewed").filter("is_view")
        return views.select(
            "hour",
            col("viewed_product").alias("product_id"),
            col("events").alias("views"),
        )

    def views_per_hour(self) -> DataFrame:
        return self.viewed()

    def events_per_user(self) -> DataFrame:
        return self._grain("users").select("user_id", "events")

    def units_per_product(self) -> DataFrame:
        return (
            self._grain("bought")
            .filter("is_line")
            .select(col("bought_product").alias("product_id"), "units")
        )

    def _grain(self, name: str) -> DataFrame:
        return self._sums.filter(col("grain") == name)


def _measure_columns() -> dict[str, Column]:
    is_order = is_purchase()
    revenue = when(is_order, col("total"))
    line_count = when(is_order, array_size("items"))
    return {
        "events": lit(1),
        "revenue": revenue,
        "priced": revenue.isNotNull().cast("int"),
        "lines": line_count,
        "listed": line_count.isNotNull().cast("int"),
    }
