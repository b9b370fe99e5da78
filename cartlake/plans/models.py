"""Train and apply machine learning models on the raw lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal
from cartlake.models import demand, prices, propensity, recommendations, segments
from cartlake.plans.data_folder import TRAINING_END, DataFolder


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Recommend ten products per user, excluding those the user interacted with before the cutoff."""
    training_df = (
        DataFolder(spark, data_dir)
        .events()
        .filter(col("event_time") < timestamp_literal(cutoff))
    )
    return recommendations.recommend(training_df)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return each user's predicted purchase probability and actual outcome for the week starting at the cutoff."""
    return propensity.predict_purchase_propensity(
        DataFolder(spark, data_dir).events(), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by view, add-to-cart and purchase activity."""
    return segments.segment_users(DataFolder(spark, data_dir).events())


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return forecast and actual units sold per product for the week starting at the cutoff."""
    return demand.forecast_demand(DataFolder(spark, data_dir).events(), cutoff)


def unit_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's unit price from the totals of the orders that contain it."""
    return prices.estimate_unit_prices(DataFolder(spark, data_dir).events())
