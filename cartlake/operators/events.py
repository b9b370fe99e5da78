"""Row-level transformations of shop events, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    sequence,
    transform,
    try_multiply,
    when,
    zip_with,
)

from cartlake.functions.amounts import to_cents
from cartlake.functions.event_types import is_purchase, is_stage
from cartlake.functions.times import day_label, hour_label, parse_time


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot do that to the output
    of a generator, while filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where none of the given columns is null. Unlike ``dropna``, this is pushed down to the scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the producer's ``timestamp`` string, or null if it cannot be parsed."""
    return with_column_evaluated_once(events, "event_time", parse_time("timestamp"))


def valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``event_time``, parsing it first if the column is missing."""
    return filter_not_null(
        events if "event_time" in events.columns else with_event_time(events),
        "event_time",
    )


def with_time_buckets(events: DataFrame) -> DataFrame:
    """Add the ``day`` and ``hour`` labels of the event time."""
    return events.withColumns(
        {"day": day_label("event_time"), "hour": hour_label("event_time")}
    )


def filter_stage(events: DataFrame, stage: str) -> DataFrame:
    """Keep the events of one funnel stage: ``views``, ``adds`` or ``buys``."""
    return events.filter(is_stage(stage))


def explode_purchase_lines(events: DataFrame) -> DataFrame:
    """Explode purchases into one row per line item, whose ``product_id`` and ``quantity`` replace the event's.

    ``total`` remains the order total and is repeated on every line, so it must not be summed across lines.
    """
    return (
        filter_stage(events, "buys")
        .drop("product_id", "quantity")
        .select("*", inline("items"))
        .drop("items")
    )


def explode_event_lines(events: DataFrame) -> DataFrame:
    """Explode purchases into one row per ``line``, keeping all other events, so one pass can count events and lines.

    ``is_event`` is true on exactly one row per event, and ``is_line`` on rows that represent a line item.
    """
    exploded = events.select(
        "*", posexplode_outer(when(is_purchase(), col("items"))).alias("index", "line")
    )
    flags = {
        "is_event": coalesce("index", lit(0)) == 0,
        "is_line": col("index").isNotNull(),
    }
    return exploded.withColumns(flags).drop("index")


def order_lines(events: DataFrame) -> DataFrame:
    """Return purchased line items with their order's id, day, hour, buyer and total."""
    return explode_purchase_lines(with_time_buckets(events)).select(
        col("id").alias("order_id"),
        "day",
        "hour",
        "user_id",
        col("total").alias("order_total"),
        "product_id",
        "quantity",
    )


def allocate_revenue(events: DataFrame) -> DataFrame:
    """Allocate each order total to its lines pro rata by units, returning ``event_time, product_id, units, cents``.

    Lines have no price, so this is an estimate, but the allocations sum exactly to the total: each line gets the
    difference between the cumulative amounts after and before it, both truncated to whole cents. A purchase with no
    units is allocated entirely to a null product. Each order row is processed independently, so duplicate order
    ids are safe.
    """
    orders = filter_stage(events, "buys").select(
        "event_time",
        F.filter("items", lambda line: line.quantity > 0).alias("lines"),
        coalesce(to_cents(col("total")), lit(0)).alias("order_cents"),
    )

    def with_units_before(line: Column, cumulative_units: Column) -> Column:
        return line.withField("units_before", cumulative_units - line.quantity)

    def prorate_cents(units: Column) -> Column:
        """Prorate the order total to ``units``. Decimal division is slow, so it is used only on 64-bit overflow."""
        numerators = (
            try_multiply("order_cents", units),
            col("order_cents").cast("decimal(18,0)") * units,
        )
        return coalesce(
            *(
                call_function("div", numerator, col("order_units"))
                for numerator in numerators
            )
        )

    lines = orders.select(
        "event_time",
        "order_cents",
        aggregate(
            "lines.quantity", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("order_units"),
        zip_with("lines", _prefix_sums(col("lines.quantity")), with_units_before).alias(
            "lines"
        ),
    ).select("event_time", "order_cents", "order_units", inline_outer("lines"))
    line_cents = prorate_cents(col("units_before") + col("quantity")) - prorate_cents(
        col("units_before")
    )
    return lines.select(
        "event_time",
        "product_id",
        coalesce("quantity", lit(0)).alias("units"),
        coalesce(line_cents, "order_cents").cast("decimal(18,0)").alias("cents"),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, which needs 20 passes for a million elements."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    num_passes = length(F.bin(greatest(array_size(numbers) - 1, lit(0))))
    return aggregate(
        sequence(lit(0), num_passes - 1), numbers.cast("array<bigint>"), scan_step
    )
