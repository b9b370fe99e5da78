"""Queries that merge the batch and speed layers: lake events before a cutover and topic events at or after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.metrics import layers
from cartlake.metrics.tallies import Tallies
from cartlake.metrics.top_lists import member_scores, top_lists
from cartlake.metrics.views import kpis
from cartlake.plans.data_folder import CUTOVER, DataFolder


def merged_hourly_metrics(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Return hourly event counts, order counts and revenue, with the source layer of each hour."""
    return layers.hourly_metrics(_read_merged_events(spark, data_dir, cutover))


def merged_events_by_type(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Count events per type without double-counting those present in both layers."""
    return layers.events_by_type(_read_merged_events(spark, data_dir, cutover))


def merged_kpis(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Return the funnel metrics, average order value and average order size in one row."""
    return kpis(Tallies(_read_merged_events(spark, data_dir, cutover)))


def merged_top_lists(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Return the top 20 users, most viewed products and best-selling products."""
    return top_lists(member_scores(_read_merged_events(spark, data_dir, cutover)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile event IDs per hour: those only in the lake, only in the topic, and in both."""
    data = DataFolder(spark, data_dir)
    return layers.reconcile_layers(data.events(), data.live_events())


def _read_merged_events(
    spark: SparkSession, data_dir: str, cutover: datetime
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return layers.merged_events(data.events(), data.live_events(), cutover)
