"""Metrics on published batch layer output, computed from its point write log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
)

from cartlake import schemas
from cartlake.functions.amounts import truncate_to_long
from cartlake.metrics.views import DEFAULT_TOP_K
from cartlake.operators.ranking import ranking_order, top_k
from cartlake.operators.timeseries import select_field, series_last, deduplicate_writes
from cartlake.scratch import materialize


def top_viewed_per_published_hour(
    writes: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most viewed products per published hour. IDs are tags, so ties break by ID in string order."""
    points = deduplicate_writes(
        select_field(writes, "top_viewed_per_hour", "views"),
        ["tag_value", "point_time"],
    )
    views = points.select(
        col("point_time").alias("bucket_time"),
        col("tag_value").alias("product_id"),
        truncate_to_long(col("value")).alias("views"),
    )
    ranked = top_k(views, k, ranking_order("views", "product_id"), ["bucket_time"])
    return ranked.select("bucket_time", "position", "product_id", "views")


def series_last_values(writes: DataFrame) -> DataFrame:
    """Return the latest point of each series.

    ``is_stale`` is true if the same field has a later point, e.g. after a product drops out of a top list.
    """
    latest_points = materialize(
        series_last(writes, ["measurement", "tag_key", "tag_value", "field"])
    )
    latest_field_times = materialize(
        latest_points.groupBy("measurement", "field").agg(
            F.max("point_time").alias("newest")
        )
    )
    is_stale = (col("point_time") < col("newest")).alias("is_stale")
    return latest_points.join(latest_field_times, ["measurement", "field"]).select(
        *latest_points.columns, is_stale
    )


def compute_revisions(writes: DataFrame) -> DataFrame:
    """Summarize changes per field and bucket since the bucket was first published, from a `PublicationLog`.

    ``added_points`` counts points absent from the first publication, and ``revised_points`` counts original points
    whose value has changed. Buckets that keep changing are still receiving late events, so the cutover should stay
    before them.
    """
    bucket_keys = ["measurement", "field", "point_time"]
    points = writes.groupBy(*schemas.BATCH_POINT_KEY).agg(
        F.min("published_at").alias("since"),
        min_by("value", struct("published_at", bitwise_not("write_seq"))).alias(
            "first"
        ),
        max_by("value", struct("published_at", "write_seq")).alias("current"),
    )
    cohorts = points.groupBy(*bucket_keys, "since").agg(
        count("*").alias("points"),
        count_if(col("first") != col("current")).alias("revised"),
        F.sum("first").alias("first"),
        F.sum("current").alias("current"),
    )
    return cohorts.groupBy(*bucket_keys).agg(
        F.min("since").alias("first_published"),
        F.sum("points").alias("points"),
        (F.sum("points") - min_by("points", "since")).alias("added_points"),
        min_by("revised", "since").alias("revised_points"),
        min_by("first", "since").alias("first_sum"),
        F.sum("current").alias("current_sum"),
    )
