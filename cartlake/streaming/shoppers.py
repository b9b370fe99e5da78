"""Live views of individual shoppers: sessions, carts, conversions and returning buyers.

Spark's session windows and stream-stream outer joins require a watermark, which drops late events, and its per-key
state sends a hot key to a single task. State is therefore kept in keyed tables. Each micro-batch fetches the rows
it can affect, applies the same skew-safe operators as the batch reports, and commits the changes.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    exists,
    explode,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from cartlake import schemas
from cartlake.functions.amounts import MONEY_SUM_TYPE, revenue_sum
from cartlake.functions.event_types import FUNNEL_STAGES
from cartlake.functions.times import (
    DAY,
    HOUR,
    bucket_number,
    hour_label,
    hour_start,
    shift_timestamp,
    utc_date,
)
from cartlake.operators import carts, sessions
from cartlake.operators.events import (
    filter_stage,
    filter_not_null,
    explode_purchase_lines,
)
from cartlake.operators.running import as_of_join
from cartlake.operators.skew import salted_join
from cartlake.scratch import materialize
from cartlake.sources.batch_folders import read_or_materialize
from cartlake.sources.keyed_table import KeyedTable, repartition_for_write
from cartlake.streaming.consumer import Consumer, StreamJob
from cartlake.streaming.live_view import LiveView

# Number of hash buckets for state looked up by user, each sorted by user ID. Existing tables depend on this value.
USER_BUCKETS = 32
# A batch's day numbers are taken modulo this value, so bad timestamps cannot inflate the partition pruning list.
_DAY_PARTITION_MODULUS = 512


class Sessions(LiveView):
    """Sessions per user, including open ones. A late event that bridges the gap between two sessions merges them."""

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = sessions.SESSION_GAP
    ) -> None:
        partition_by = {
            "first_day": utc_date("session_start"),
            "last_day": utc_date("session_end"),
        }
        self.table = KeyedTable(
            spark,
            path,
            sessions.SESSION_SCHEMA,
            ["user_id", "session_start"],
            partition_by=partition_by,
        )
        self.gap = gap

    def job(self, consumer: Consumer) -> StreamJob:
        events = consumer.valid_events().select(
            "user_id", "event_time", "event_type", "total"
        )
        return StreamJob(consumer, events, self._fold)

    def _fold(self, events: DataFrame, batch_id: str) -> None:
        spans = materialize(sessions.build_event_spans(events, self.gap))
        days = _collect_day_partitions(
            spans,
            shift_timestamp("session_start", -self.gap),
            shift_timestamp("session_end", self.gap),
        )
        stored_sessions = self.table.fetch(
            spans.select("user_id"), _day_pruning_filter(days, "first_day", "last_day")
        )
        self.table.update(
            stored_sessions,
            sessions.merge_spans(spans.unionByName(stored_sessions), self.gap),
            batch_id,
        )


class OpenCarts(LiveView):
    """Current cart contents. Non-superseded cart actions are also stored so late events can be applied in order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/lines", carts.CART_LINE_SCHEMA, carts.CART_LINE_KEY
        )
        layout = {"partition_by": {"bucket": _user_bucket()}, "sort_by": ["user_id"]}
        self.steps = KeyedTable(
            spark,
            f"{path}/steps",
            carts.CART_ACTION_SCHEMA,
            carts.CART_ACTION_KEY,
            **layout,
        )

    def job(self, consumer: Consumer) -> StreamJob:
        return StreamJob(
            consumer,
            carts.extract_cart_actions(consumer.valid_events(carts.CART_KINDS)),
            self._fold,
        )

    def _fold(self, actions: DataFrame, batch_id: str) -> None:
        actions = materialize(actions)
        stored_actions = self.steps.fetch(
            actions.select("user_id"), user_pruning_filter(actions)
        )
        effective_actions = materialize(
            carts.merge_simultaneous_actions(
                carts.drop_superseded_actions(actions.unionByName(stored_actions))
            )
        )
        # Commit the actions last, so a batch that fails before then is replayed from the same state.
        self.table.update(
            carts.build_cart_lines(stored_actions),
            carts.build_cart_lines(effective_actions),
            batch_id,
        )
        self.steps.update(stored_actions, effective_actions, batch_id)


class CartConversion(LiveView):
    """Matches each cart add to the user's first purchase of that product within ``conversion_window``, if any."""

    def __init__(
        self, spark: SparkSession, path: str, conversion_window: timedelta = HOUR
    ) -> None:
        key_fields = "user_id bigint, product_id bigint"
        self.table = KeyedTable(
            spark,
            f"{path}/adds",
            f"partition_id bigint, record_offset bigint, {key_fields}, add_time timestamp, purchase_time timestamp",
            schemas.RECORD_KEY,
            partition_by={"day": utc_date("add_time")},
        )
        self.purchases = KeyedTable(
            spark,
            f"{path}/purchases",
            f"{key_fields}, purchase_time timestamp",
            [*carts.CART_LINE_KEY, "purchase_time"],
            partition_by={"day": utc_date("purchase_time")},
        )
        self.patience = conversion_window

    def job(self, consumer: Consumer) -> StreamJob:
        events = filter_not_null(
            consumer.valid_events(FUNNEL_STAGES["adds"] + FUNNEL_STAGES["buys"]),
            "user_id",
        )
        projected = events.select(
            *schemas.RECORD_KEY,
            "event_time",
            "event_type",
            "user_id",
            "product_id",
            "items",
        )
        return StreamJob(consumer, projected, self._fold)

    def _fold(self, events: DataFrame, batch_id: str) -> None:
        events = materialize(events)
        join_keys = carts.CART_LINE_KEY
        adds = filter_not_null(filter_stage(events, "adds"), "product_id")
        adds = adds.select(
            *schemas.RECORD_KEY, *join_keys, col("event_time").alias("add_time")
        )
        purchases = filter_not_null(explode_purchase_lines(events), "product_id")
        purchases = purchases.select(
            *join_keys, col("event_time").alias("purchase_time")
        )

        days = _collect_day_partitions(
            events,
            shift_timestamp("event_time", -self.patience),
            shift_timestamp("event_time", self.patience),
        )
        stored_adds = self.table.fetch(
            purchases.select(*join_keys), _day_pruning_filter(days, "day", "day")
        )
        stored_purchases = self.purchases.fetch(
            adds.select(*join_keys), _day_pruning_filter(days, "day", "day")
        )

        candidate_adds = adds.unionByName(
            stored_adds.withColumnRenamed("purchase_time", "known"),
            allowMissingColumns=True,
        )
        matched = as_of_join(
            candidate_adds,
            purchases.unionByName(stored_purchases),
            join_keys,
            "add_time",
            "purchase_time",
            self.patience,
        )
        self.table.update(
            stored_adds,
            matched.withColumn("purchase_time", least("purchase_time", "known")),
            batch_id,
        )
        self.purchases.upsert(purchases.distinct(), batch_id)


class BuyerRevenue(LiveView):
    """Hourly orders and revenue for ``new``, ``returning`` and ``anonymous`` buyers.

    A buyer is returning if they have an earlier purchase in ``history``. First purchases are snapshotted on the
    first run, so the classification stays stable as the lake grows and later runs do not need ``history``.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ) -> None:
        schema = f"hour string, buyer_kind string, num_orders bigint, revenue {MONEY_SUM_TYPE}"
        keys = ["hour", "buyer_kind"]
        counters = ["num_orders", "revenue"]
        self.table = KeyedTable(
            spark, f"{path}/revenue", schema, keys, counters=counters
        )
        self.first_purchases_path = f"{path}/first_purchases"
        self.history = history

    def job(self, consumer: Consumer) -> StreamJob:
        path = self.first_purchases_path
        schema = "user_id bigint, first_purchase timestamp, bucket int"
        first_purchases = read_or_materialize(
            consumer.spark, path, schema, self._first_purchases, ["bucket"]
        )
        orders = consumer.valid_events(FUNNEL_STAGES["buys"]).select(
            "user_id", "event_time", "event_type", "total"
        )
        return StreamJob(consumer, orders, partial(self._fold, first_purchases))

    def _first_purchases(self) -> DataFrame:
        if self.history is None:
            raise ValueError("The first start needs the lake's events as history.")
        purchases_by_user = filter_not_null(
            filter_stage(self.history, "buys"), "user_id"
        ).groupBy("user_id")
        first_purchases = purchases_by_user.agg(
            F.min("event_time").alias("first_purchase")
        )
        return repartition_for_write(
            first_purchases.withColumn("bucket", _user_bucket()),
            ["bucket"],
            ["user_id"],
        )

    def _fold(
        self, first_purchases: DataFrame, orders: DataFrame, batch_id: str
    ) -> None:
        orders = materialize(orders)
        # Filter to this batch's buyers first, so Spark broadcasts a small batch instead of shuffling the full history.
        buyers = materialize(orders.select("user_id").distinct())
        known_buyers = first_purchases.filter(user_pruning_filter(buyers)).join(
            buyers, "user_id", "left_semi"
        )
        buyer_kind = (
            when(col("user_id").isNull(), "anonymous")
            .when(col("first_purchase") < col("event_time"), "returning")
            .otherwise("new")
        )
        increments = (
            salted_join(orders, known_buyers, ["user_id"], "left")
            .groupBy(
                hour_start("event_time").alias("hour"), buyer_kind.alias("buyer_kind")
            )
            .agg(count("*").alias("num_orders"), revenue_sum().alias("revenue"))
        )
        self.table.upsert(increments.withColumn("hour", hour_label("hour")), batch_id)


def user_pruning_filter(df: DataFrame) -> Column:
    """Build a predicate that prunes to the buckets of the users in ``df`` and skips data outside their ID range."""
    buckets, min_id, max_id = df.agg(
        collect_set(_user_bucket()), F.min("user_id"), F.max("user_id")
    ).first()
    return col("bucket").isin(buckets) & col("user_id").between(
        lit(min_id), lit(max_id)
    )


def _user_bucket() -> Column:
    return pmod(xxhash64("user_id"), lit(USER_BUCKETS)).cast("int")


def _collect_day_partitions(df: DataFrame, start: Column, end: Column) -> list[int]:
    """Collect the distinct epoch days covered by the rows' time ranges, modulo `_DAY_PARTITION_MODULUS`."""
    days = df.select(
        explode(sequence(bucket_number(start, DAY), bucket_number(end, DAY))).alias(
            "day"
        )
    )
    return days.agg(collect_set(pmod("day", lit(_DAY_PARTITION_MODULUS)))).first()[0]


def _day_pruning_filter(days: list[int], start_col: str, end_col: str) -> Column:
    """Build a pruning predicate for partitions whose date range overlaps ``days``, allowing rare false positives."""
    day_array = lit(days).cast("array<int>")
    span_days = datediff(end_col, start_col)
    return exists(
        day_array,
        lambda day: pmod(day - unix_date(start_col), lit(_DAY_PARTITION_MODULUS))
        <= span_days,
    )
