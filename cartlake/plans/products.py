"""Product and revenue trend reports computed from the raw lake."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.metrics import products, trends
from cartlake.plans.data_folder import DataFolder


def product_revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold and allocated order revenue for each product."""
    return trends.product_revenue_per_day(DataFolder(spark, data_dir).events())


def revenue_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue for charts, gap-filled within each day, with running totals and the prior week's value."""
    return trends.revenue_trend_hourly(DataFolder(spark, data_dir).events())


def product_view_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's hourly views for anomalies, using its previous week as the baseline."""
    return trends.view_anomalies(DataFolder(spark, data_dir).events())


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the largest increase in views for each day."""
    return trends.trending_products(DataFolder(spark, data_dir).events())


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds, cart removals, purchases and conversion rates for each product."""
    return products.product_funnel(DataFolder(spark, data_dir).events())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return products.bought_together(DataFolder(spark, data_dir).events())


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three products as bundle candidates."""
    return products.find_frequent_itemsets(DataFolder(spark, data_dir).events())


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by frequent co-purchases."""
    return products.find_product_families(DataFolder(spark, data_dir).events())


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with high viewer overlap."""
    return products.find_similar_products(DataFolder(spark, data_dir).events())


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over shoppers' browsing paths."""
    return products.compute_product_page_rank(DataFolder(spark, data_dir).events())
