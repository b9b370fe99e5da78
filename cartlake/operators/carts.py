"""Reconstruct shopping carts from events without replaying each user's history in order.

An add increases a product's quantity, a change sets it, a removal clears it and a purchase empties the whole cart.
Cart state therefore depends only on the user's last purchase, each product's last change or removal after that, and
the adds after both. Each is computed with an aggregation, which is robust to skew from hot users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from cartlake.functions.event_types import (
    EventType,
    is_event_type,
    is_purchase,
    is_stage,
)
from cartlake.operators.events import filter_not_null
from cartlake.operators.skew import salted_join
from cartlake.scratch import materialize

# Actions with the same timestamp apply in this order, smaller quantities first. The action column indexes this tuple.
CART_KINDS = (EventType.ADD, EventType.CHANGE, EventType.REMOVE, EventType.PURCHASE)
_ADD = CART_KINDS.index(EventType.ADD)
_PURCHASE = CART_KINDS.index(EventType.PURCHASE)

CART_ACTION_SCHEMA = "user_id bigint, product_id bigint, event_time timestamp, action int, quantity bigint"
CART_ACTION_KEY = ("user_id", "product_id", "event_time", "action")
CART_LINE_SCHEMA = (
    "user_id bigint, product_id bigint, quantity bigint, last_changed timestamp"
)
CART_LINE_KEY = ("user_id", "product_id")


def extract_cart_actions(events: DataFrame) -> DataFrame:
    """Extract cart actions from events that have a ``user_id``. A missing or negative quantity counts as 0."""
    cart_events = filter_not_null(events, "user_id").filter(
        is_event_type(*CART_KINDS) & (is_purchase() | col("product_id").isNotNull())
    )
    return cart_events.select(
        "user_id",
        when(~is_purchase(), col("product_id")).alias("product_id"),
        "event_time",
        coalesce(
            *(
                when(is_event_type(event_type), action)
                for action, event_type in enumerate(CART_KINDS)
            )
        ).alias("action"),
        when(is_stage("adds"), greatest("quantity", lit(0)))
        .otherwise(0)
        .cast("bigint")
        .alias("quantity"),
    )


def drop_superseded_actions(actions: DataFrame) -> DataFrame:
    """Drop actions superseded by a later action. Late-arriving events cannot make them relevant again.

    ``actions`` is scanned more than once, so it should be cheap to read.
    """
    checkouts = (
        actions.filter(col("action") == _PURCHASE)
        .groupBy("user_id")
        .agg(F.max("event_time").alias("checkout"))
    )
    is_in_open_cart = (col("event_time") > col("checkout")) | col("checkout").isNull()
    is_last_checkout = (col("event_time") == col("checkout")) & (
        col("action") == _PURCHASE
    )
    current_actions = materialize(
        salted_join(actions, checkouts, ["user_id"], "left")
        .filter(is_in_open_cart | is_last_checkout)
        .select(*actions.columns)
    )

    sort_key = struct("event_time", "action", "quantity")
    resets = (
        current_actions.filter(col("action") != _ADD)
        .groupBy(*CART_LINE_KEY)
        .agg(F.max(sort_key).alias("reset"))
    )
    return (
        salted_join(current_actions, resets, CART_LINE_KEY, "left")
        .filter((sort_key >= col("reset")) | col("reset").isNull())
        .select(*actions.columns)
    )


def merge_simultaneous_actions(actions: DataFrame) -> DataFrame:
    """Merge actions into one equivalent row per `CART_ACTION_KEY`, summing adds and keeping the largest change."""
    quantity = when(col("action") == _ADD, F.sum("quantity")).otherwise(
        F.max("quantity")
    )
    return actions.groupBy(*CART_ACTION_KEY).agg(quantity.alias("quantity"))


def build_cart_lines(effective_actions: DataFrame) -> DataFrame:
    """Build the current cart lines from the output of `drop_superseded_actions`."""
    is_add = col("action") == _ADD
    base_quantity = F.max(when(~is_add, col("quantity")).otherwise(0))
    added_quantity = F.sum(when(is_add, col("quantity")).otherwise(0))
    return (
        filter_not_null(effective_actions, "product_id")
        .groupBy(*CART_LINE_KEY)
        .agg(
            (base_quantity + added_quantity).alias("quantity"),
            F.max("event_time").alias("last_changed"),
        )
        .filter(col("quantity") > 0)
    )
