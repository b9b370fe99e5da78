"""Approximate reports computed from the raw lake."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.jobs.hourly import read_user_sketches, store_user_sketches
from cartlake.metrics import estimates
from cartlake.plans.data_folder import DataFolder
from cartlake.scratch import create_temp_dir


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly user sketches and use them to estimate distinct visitors and buyers per hour, day and overall."""
    root = create_temp_dir(spark, "sketches")
    store_user_sketches(DataFolder(spark, data_dir).events(), root)
    return estimates.unique_users(read_user_sketches(spark, root))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per day and overall."""
    return estimates.order_value_quantiles(DataFolder(spark, data_dir).events())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that account for at least 0.1% of all traffic."""
    return estimates.heavy_hitters(DataFolder(spark, data_dir).events())
