"""Revenue and product traffic trends. Windows run on hourly or daily totals, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from cartlake.functions.amounts import from_cents, revenue_sum
from cartlake.functions.times import (
    DAY,
    HOUR,
    bucket_number,
    day_label,
    day_start,
    hour_label,
    hour_start,
    shift_timestamp,
)
from cartlake.metrics.views import DEFAULT_TOP_K
from cartlake.operators.events import filter_stage, filter_not_null, allocate_revenue
from cartlake.operators.ranking import ranking_order, top_k

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def product_revenue_per_day(events: DataFrame) -> DataFrame:
    """Compute daily units and estimated revenue per product. Daily revenue reconciles with order totals to the cent."""
    return (
        allocate_revenue(events)
        .groupBy(day_start("event_time").alias("day"), "product_id")
        .agg(F.sum("units").alias("units"), from_cents(F.sum("cents")).alias("revenue"))
        .withColumn("day", day_label("day"))
    )


def revenue_trend_hourly(events: DataFrame) -> DataFrame:
    """Compute hourly, day-to-date, trailing 24-hour and week-ago revenue for all 24 hours of each day with events.

    Each hour's revenue is exploded to the three days that depend on it, avoiding a window over the full history.
    """
    hourly_revenue = events.groupBy(hour_start("event_time").alias("earned")).agg(
        revenue_sum().alias("amount")
    )
    exploded = (
        hourly_revenue.withColumn("days_later", explode(lit([0, 1, 7])))
        .withColumn("hour_of_day", explode(lit(list(range(HOURS_PER_DAY)))))
        .withColumn(
            "hour",
            shift_timestamp(
                shift_timestamp(day_start("earned"), DAY, col("days_later")),
                HOUR,
                col("hour_of_day"),
            ),
        )
    )
    lag_hours = bucket_number("hour", HOUR) - bucket_number("earned", HOUR)
    is_same_day = col("days_later") == 0

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")).otherwise(0)).cast("double")

    return (
        exploded.groupBy(hour_label("hour").alias("hour"))
        .agg(
            sum_revenue_if(lag_hours == 0).alias("revenue"),
            sum_revenue_if(is_same_day & (lag_hours >= 0)).alias("revenue_day_so_far"),
            sum_revenue_if(lag_hours.between(0, HOURS_PER_DAY - 1)).alias(
                "revenue_24h"
            ),
            sum_revenue_if(lag_hours == HOURS_PER_WEEK).alias("revenue_week_before"),
            bool_or(is_same_day).alias("day_has_events"),
        )
        .filter("day_has_events")
        .drop("day_has_events")
    )


def view_anomalies(
    events: DataFrame, baseline_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compute z-scores of each product's hourly views against a trailing baseline. Hours without views count as 0."""
    hourly_views = _count_product_views(events, hour_start("event_time").alias("hour"))
    product_window = Window.partitionBy("product_id").orderBy(
        bucket_number("hour", HOUR)
    )

    def sum_over_baseline(value: Column) -> Column:
        """Subtract two running sums, because Spark recomputes a sliding frame for every row."""
        cumulative_sum, expired_sum = (
            coalesce(
                F.sum(value).over(
                    product_window.rangeBetween(Window.unboundedPreceding, -lag_hours)
                ),
                lit(0),
            )
            for lag_hours in (1, baseline_hours + 1)
        )
        return cumulative_sum - expired_sum

    def square(col_name: str) -> Column:
        """Square in decimal arithmetic, so a constant baseline of any magnitude has a standard deviation of exactly 0."""
        return col(col_name).cast("decimal(15,0)") * col(col_name).cast("decimal(15,0)")

    stddev = sqrt(col("squares") * baseline_hours - square("earlier")) / baseline_hours
    return (
        hourly_views.withColumns(
            {
                "earlier": sum_over_baseline(col("views")),
                "squares": sum_over_baseline(square("views")),
            }
        )
        .select(
            "product_id",
            hour_label("hour").alias("hour"),
            "views",
            (col("earlier") / baseline_hours).alias("baseline_mean"),
            stddev.alias("baseline_sd"),
        )
        .withColumn(
            "z_score", try_divide(col("views") - col("baseline_mean"), "baseline_sd")
        )
    )


def trending_products(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` products per day with the largest increase in views over the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("product_id")
        .orderBy(bucket_number("day", DAY))
        .rangeBetween(-1, -1)
    )
    view_increases = (
        _count_product_views(events, day_start("event_time").alias("day"))
        .withColumn(
            "views_day_before",
            coalesce(F.sum("views").over(previous_day_window), lit(0)),
        )
        .withColumn("rise", col("views") - col("views_day_before"))
        .filter(col("rise") > 0)
    )
    ranked = top_k(view_increases, k, ranking_order("rise", "product_id"), ["day"])
    return ranked.select(
        day_label("day").alias("day"),
        "position",
        "product_id",
        "views",
        "views_day_before",
    )


def _count_product_views(events: DataFrame, bucket: Column) -> DataFrame:
    views = filter_not_null(filter_stage(events, "views"), "product_id")
    return views.groupBy("product_id", bucket).agg(count("*").alias("views"))
