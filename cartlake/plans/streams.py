"""Run each streaming job over the entire topic and return its stored output."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, lit, to_json, transform

from cartlake import schemas
from cartlake.functions.amounts import MONEY_SUM_TYPE
from cartlake.operators.points import SALES_MEASUREMENT
from cartlake.operators.skew import choose_partition_count
from cartlake.plans.data_folder import NOW, DataFolder
from cartlake.scratch import create_temp_dir
from cartlake.sources.batch_folders import read_batches
from cartlake.sources.lake import read_lake
from cartlake.sources.point_stores import SpeedStore
from cartlake.streaming import aggregates, delivery, shoppers
from cartlake.streaming.consumer import Consumer, run
from cartlake.streaming.live_view import LiveView


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new raw lake and return its rows, with items formatted as ``product:quantity,...``."""

    def format_item(item: Column) -> Column:
        return array_join(
            array(item.product_id, item.quantity).cast("array<string>"), ":", ""
        )

    lake_path = create_temp_dir(spark, "lake")
    run(delivery.ingest(_create_consumer(spark, data_dir), lake_path))
    formatted_df = read_lake(spark, lake_path).withColumn(
        "items", array_join(transform("items", format_item), ",")
    )
    return formatted_df.withColumnRenamed("items", "items_text")


def console_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first 20 events of each micro-batch and return them with their batch size."""
    transcript_path = create_temp_dir(spark, "tail")
    run(
        delivery.console_tail(
            _create_consumer(spark, data_dir), transcript_path=transcript_path
        )
    )
    transcript_df = read_batches(spark, transcript_path, delivery.TRANSCRIPT_SCHEMA)
    return transcript_df.withColumn("items", to_json("items"))


def speed_layer_points(
    spark: SparkSession, data_dir: str, clock: datetime = NOW
) -> DataFrame:
    """Run the speed layer against a new store and return the stored points."""
    store = SpeedStore(spark, create_temp_dir(spark, "speed-store"))
    run(*delivery.speed_layer(_create_consumer(spark, data_dir), store, clock))
    return store.points().select(
        lit(SALES_MEASUREMENT).alias("measurement"),
        *schemas.SPEED_POINT_KEY,
        *schemas.SPEED_FIELDS
    )


def stream_fanout(
    spark: SparkSession, data_dir: str, clock: datetime = NOW
) -> DataFrame:
    """Fan out to a point log and a debug sink, and return row counts and totals by sink and event type."""
    points_path = create_temp_dir(spark, "point-log")
    debug_path = create_temp_dir(spark, "debug-copy")
    run(
        *delivery.fan_out(
            _create_consumer(spark, data_dir), points_path, debug_path, clock
        )
    )

    def summarize_sink(sink: str, df: DataFrame) -> DataFrame:
        total = F.sum(col("total").cast(MONEY_SUM_TYPE)).cast("double")
        grouped = df.groupBy(lit(sink).alias("sink"), "event_type")
        return grouped.agg(count("*").alias("row_count"), total.alias("total_sum"))

    points = read_batches(spark, points_path, schemas.SPEED_POINT_SCHEMA)
    return summarize_sink("points", points).unionByName(
        summarize_sink("debug", read_lake(spark, debug_path))
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event ID and return the events with their source partition and offset."""
    path = create_temp_dir(spark, "first-copies")
    run(delivery.deduplicate(_create_consumer(spark, data_dir), path))
    deduplicated_df = read_batches(spark, path, delivery.EVENT_WITH_OFFSET_SCHEMA)
    return deduplicated_df.select(
        "id", *schemas.RECORD_KEY, "event_time", "event_type", "user_id", "total"
    )


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts, revenue and order counts."""
    return _refresh_and_read_view(spark, data_dir, aggregates.HourlyMetrics)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts and revenue, grouped by lateness."""
    return _refresh_and_read_view(spark, data_dir, aggregates.Lateness)


def stream_sliding_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and cart adds per product in one-hour windows that slide every 15 minutes."""
    return _refresh_and_read_view(spark, data_dir, aggregates.SlidingProductViews)


def stream_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users, most viewed products and best-selling products."""
    return _refresh_and_read_view(spark, data_dir, aggregates.TopLists)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions."""
    return _refresh_and_read_view(spark, data_dir, shoppers.Sessions)


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current contents of each open cart."""
    return _refresh_and_read_view(spark, data_dir, shoppers.OpenCarts)


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to the purchase that followed within an hour, if any."""
    return _refresh_and_read_view(spark, data_dir, shoppers.CartConversion)


def stream_new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly revenue between new and returning buyers, based on purchase history in the lake."""
    history = DataFolder(spark, data_dir).events()
    return _refresh_and_read_view(
        spark, data_dir, partial(shoppers.BuyerRevenue, history=history)
    )


def _create_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    topic = DataFolder(spark, data_dir).topic
    records = topic.read(spark)
    partition_count = choose_partition_count(records, pieces=len(records.inputFiles()))
    return Consumer(
        spark,
        topic,
        create_temp_dir(spark, "checkpoint"),
        state_partitions=partition_count,
    )


def _refresh_and_read_view(
    spark: SparkSession,
    data_dir: str,
    open_view: Callable[[SparkSession, str], LiveView],
) -> DataFrame:
    view = open_view(spark, create_temp_dir(spark, "live-view"))
    run(view.job(_create_consumer(spark, data_dir)))
    return view.read()
