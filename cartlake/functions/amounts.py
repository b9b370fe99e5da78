"""Monetary amounts, counts and ratios. Amounts are summed as decimals and cast to double only in final results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    try_divide,
    when,
)

from cartlake.functions.event_types import (
    CONVERSIONS,
    FUNNEL_STAGES,
    is_purchase,
    is_stage,
)

MONEY_SUM_TYPE = "decimal(28,2)"


def order_count() -> Column:
    """Count purchase events, including those with a null total."""
    return count_if(is_purchase())


def revenue_sum() -> Column:
    """Sum purchase totals as exact decimals, defaulting to 0. Totals on other event types are ignored."""
    return coalesce(
        F.sum(when(is_purchase(), col("total"))), lit(0).cast(MONEY_SUM_TYPE)
    )


def stage_counts() -> list[Column]:
    """Return a count aggregate for each funnel stage: ``views``, ``adds`` and ``buys``."""
    return [count_if(is_stage(stage)).alias(stage) for stage in FUNNEL_STAGES]


def conversion_ratios() -> dict[str, Column]:
    """Return conversion ratios from the `stage_counts` columns. They use event counts, so they may exceed 1."""
    return {
        name: ratio_or_zero(to_stage, from_stage)
        for name, (from_stage, to_stage) in CONVERSIONS.items()
    }


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precise_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null for no rows. A decimal ``avg`` would keep only six places."""
    return try_divide(total.cast("double"), count)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(28,0)") / 100).cast(MONEY_SUM_TYPE)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double to a 64-bit integer, failing the job on overflow."""
    overflow_error = raise_error(
        concat(value.cast("string"), lit(" does not fit a 64-bit integer."))
    )
    return when(
        (value >= 2.0**63) | (value < -(2.0**63)), overflow_error
    ).otherwise(value.cast("bigint"))
