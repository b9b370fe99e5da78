"""Top users, most viewed products and best-selling products, scored and ranked in a single scan of the events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from cartlake.functions.event_types import is_stage
from cartlake.metrics.views import DEFAULT_TOP_K
from cartlake.operators.events import explode_event_lines
from cartlake.operators.ranking import ranking_order, top_k


def member_scores(events: DataFrame) -> DataFrame:
    """Return ``list_name, member_id, score`` for every user and product. Supports batch and streaming input."""
    units = coalesce("line.quantity", lit(0))
    entries = array(
        when(col("is_event"), _score_struct("top_users", "user_id", lit(1))),
        when(
            is_stage("views"),
            _score_struct("top_viewed_products", "product_id", lit(1)),
        ),
        when(
            col("is_line"),
            _score_struct("top_products_by_qty", "line.product_id", units),
        ),
    )
    scored = (
        explode_event_lines(events)
        .select(inline(entries))
        .filter(col("list_name").isNotNull())
    )
    return scored.groupBy("list_name", "member_id").agg(F.sum("score").alias("score"))


def top_lists(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    ranked = top_k(scores, k, ranking_order("score", "member_id"), ["list_name"])
    return ranked.select("list_name", "position", "member_id", "score")


def _score_struct(list_name: str, member_col: str, score: Column) -> Column:
    return struct(
        lit(list_name).alias("list_name"),
        col(member_col).alias("member_id"),
        score.alias("score"),
    )
