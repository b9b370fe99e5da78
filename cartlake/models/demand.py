"""Top-down forecasting of daily demand per product.

Most products have sales too sparse to estimate their own level or weekly seasonality. Instead, shop-wide order lines
are forecast as last week's level times a day-of-week factor, then allocated by each product's long-run units per line.
"""

from datetime import datetime
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    lit,
    log2,
    median,
    pmod,
    posexplode,
    try_divide,
    when,
)

from cartlake.functions.times import as_utc, utc_date
from cartlake.operators.events import filter_not_null, explode_purchase_lines
from cartlake.scratch import materialize

HALF_LIFE_DAYS = 14
# Smoothing prior: a weekday's seasonal factor shrinks towards 1 until its line count is well above this value.
PATTERN_PRIOR_LINES = 500


def forecast_demand(
    events: DataFrame,
    cutoff: datetime,
    horizon_days: int = 7,
    outlier_factor: float | None = 10,
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` from the cutoff date, for each product sold before that date.

    In training, days above ``outlier_factor`` times the product's baseline units are treated as outliers and
    replaced with baseline values. Pass None to disable outlier replacement.
    """
    cutoff_date = lit(as_utc(cutoff).date())
    sales = materialize(
        filter_not_null(explode_purchase_lines(events), "product_id")
        .filter(col("quantity") > 0)
        .groupBy(
            "product_id", datediff(utc_date("event_time"), cutoff_date).alias("ahead")
        )
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )
    training_sales = sales.filter(col("ahead") < 0)
    if outlier_factor is not None:
        training_sales = materialize(_replace_outliers(training_sales, outlier_factor))
    decay_weight = F.pow(lit(0.5), -col("ahead") / HALF_LIFE_DAYS)
    daily_totals = (
        training_sales.groupBy("ahead")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("weight", decay_weight)
    )
    return (
        training_sales.groupBy("product_id")
        .agg(F.sum(col("units") * decay_weight).alias("past_units"))
        .select(
            "*",
            posexplode(
                lit(_compute_daily_scale_factors(daily_totals, horizon_days))
            ).alias("ahead", "scale"),
        )
        .join(
            sales.filter(col("ahead").between(0, horizon_days - 1)),
            ["product_id", "ahead"],
            "left",
        )
        .select(
            "product_id",
            date_add(cutoff_date, "ahead").cast("string").alias("day"),
            coalesce("units", lit(0)).alias("actual_units"),
            (col("past_units") * col("scale")).alias("forecast_units"),
        )
    )


def _replace_outliers(sales: DataFrame, outlier_factor: float) -> DataFrame:
    """Replace days above ``outlier_factor`` times both the product's leave-one-out mean and the global median."""
    # Round up to powers of two so the exact median tracks at most 64 distinct values.
    median_units = sales.agg(F.pow(lit(2), median(ceil(log2("units"))))).scalar()
    product_window = Window.partitionBy("product_id")

    def leave_one_out_mean(col_name: str, fallback: Column) -> Column:
        mean = try_divide(
            F.sum(col_name).over(product_window) - col(col_name),
            count("*").over(product_window) - 1,
        )
        return coalesce(mean, fallback)

    baseline = {
        "units": leave_one_out_mean("units", median_units),
        "lines": leave_one_out_mean("lines", lit(1)),
    }
    is_outlier = col("units") > outlier_factor * greatest(
        baseline["units"], median_units
    )
    return sales.withColumns(
        {
            name: when(is_outlier, baseline[name]).otherwise(col(name))
            for name in baseline
        }
    )


def _compute_daily_scale_factors(
    daily_totals: DataFrame, horizon_days: int
) -> list[float]:
    """Return one factor per forecast day that scales a product's weighted historical units to its forecast."""
    recent_line_counts = [
        row.lines for row in daily_totals.orderBy(desc("ahead")).take(7)
    ]
    weekday_totals = (
        daily_totals.groupBy(pmod("ahead", lit(7)).alias("weekday"))
        .agg(
            F.sum(col("lines") * col("weight")).alias("lines"),
            F.sum("weight").alias("weight"),
        )
        .collect()
    )
    total_lines = sum(row.lines for row in weekday_totals)
    if total_lines < 1e-9:
        return [0.0] * horizon_days
    mean_daily_lines = total_lines / sum(row.weight for row in weekday_totals)
    seasonality = {
        row.weekday: (row.lines + PATTERN_PRIOR_LINES)
        / (mean_daily_lines * row.weight + PATTERN_PRIOR_LINES)
        for row in weekday_totals
    }
    return [
        fmean(recent_line_counts) * seasonality.get(day_offset % 7, 1.0) / total_lines
        for day_offset in range(horizon_days)
    ]
