"""Batch-layer metric views, each computed directly from the raw lake."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.metrics import views
from cartlake.metrics.tallies import Tallies
from cartlake.plans.data_folder import DataFolder


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by raw event type, without normalization."""
    return views.events_by_type(_tallies(spark, data_dir))


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, omitting days with no events."""
    return views.events_per_day(_tallies(spark, data_dir))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, omitting hours with no events."""
    return views.events_per_hour(_tallies(spark, data_dir))


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most viewed products."""
    return views.top_viewed_products(_tallies(spark, data_dir))


def top_viewed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly view counts for every product."""
    return views.top_viewed_per_hour(_tallies(spark, data_dir))


def top_products_by_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return views.top_products_by_qty(_tallies(spark, data_dir))


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count for each day with a purchase."""
    return views.revenue_per_day(_tallies(spark, data_dir))


def revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count for each hour with a purchase."""
    return views.revenue_per_hour(_tallies(spark, data_dir))


def aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time average order value."""
    return views.aov(_tallies(spark, data_dir))


def avg_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of line items per order."""
    return views.avg_items_per_order(_tallies(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by event count."""
    return views.top_users(_tallies(spark, data_dir))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart adds and purchases."""
    return views.funnel_counts(_tallies(spark, data_dir))


def funnel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rates between views, cart adds and purchases."""
    return views.funnel_ratios(_tallies(spark, data_dir))


def _tallies(spark: SparkSession, data_dir: str) -> Tallies:
    return Tallies(DataFolder(spark, data_dir).events())
