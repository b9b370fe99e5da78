"""Shopper reports computed from the raw lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import DAY
from cartlake.metrics import shoppers
from cartlake.plans.data_folder import CUTOVER, DataFolder


def user_last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event time and the last known value of each field."""
    return shoppers.last_known_values(DataFolder(spark, data_dir).events())


def users_ranked_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by activity and compute the cumulative share of traffic."""
    return shoppers.rank_users_by_activity(DataFolder(spark, data_dir).events())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and revenue per user session, splitting on inactivity gaps longer than 30 minutes."""
    return shoppers.user_sessions(DataFolder(spark, data_dir).events())


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel of users who viewed, added to cart and purchased, in that order."""
    return shoppers.ordered_funnel(DataFolder(spark, data_dir).events())


def purchase_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchased line item to the buyer's last view of that product in the preceding week."""
    return shoppers.view_attribution(DataFolder(spark, data_dir).events())


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing seven-day active users, along with new users and buyers."""
    return shoppers.active_users_daily(DataFolder(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue per cohort, grouping users by the week they were first seen."""
    return shoppers.cohort_retention(DataFolder(spark, data_dir).events())


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return shoppers.buyer_rfm_scores(DataFolder(spark, data_dir).events())


def abandoned_cart_lines(
    spark: SparkSession, data_dir: str, as_of: datetime = CUTOVER
) -> DataFrame:
    """Return line items that have been left in a cart for more than a day."""
    return shoppers.abandoned_cart_lines(
        DataFolder(spark, data_dir).events(), as_of - DAY
    )
