"""Sales reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.plans.lineage import Lineage
from martloom.reports import rollups, sales
from martloom.sources.raw import read_raw


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by day, week and month."""
    return rollups.revenue_over_time(read_raw(spark, data_dir, "raw_orders"))


def filtered_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 10, 1),
    end: date = date(2026, 3, 31),
    segment: str = "VIP",
    category: str | None = "Rainwear",
) -> DataFrame:
    """Return weekly revenue filtered by date range, customer segment and product category.

    Pass ``segment="All"`` or ``category=None`` to disable the corresponding filter.
    """
    read_table = Lineage(spark, data_dir).raw
    products = (
        read_table("raw_products").filter(col("category") == category)
        if category
        else None
    )
    orders = read_table("raw_orders")
    customers = read_table("raw_customers")
    return sales.weekly_revenue(orders, customers, start, end, segment, products)


def sales_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, segment and category for cross-filtering."""
    read_table = Lineage(spark, data_dir).raw
    return rollups.sales_cube(
        read_table("raw_orders"),
        read_table("raw_customers"),
        read_table("raw_products"),
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics for each ordered product, ranked by descending revenue."""
    return sales.product_performance(read_raw(spark, data_dir, "raw_orders"))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin earned per product, at list price and at actual sale prices."""
    lineage = Lineage(spark, data_dir)
    return sales.product_margins(lineage.stg_orders(), lineage.stg_products())


def lifetime_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative revenue by month."""
    return sales.lifetime_value_trend(read_raw(spark, data_dir, "raw_orders"))


def recent_activity(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest version of the ``count`` most recent orders."""
    read_table = Lineage(spark, data_dir).raw
    return sales.recent_activity(
        read_table("raw_orders"), read_table("raw_customers"), count
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with orders per day and over rolling 7- and 30-day windows."""
    return sales.active_customers(read_raw(spark, data_dir, "raw_orders"))


def reconcile_mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue included in and excluded from the customer mart, which drops unknown customers."""
    read_table = Lineage(spark, data_dir).raw
    return sales.reconcile_revenue(
        read_table("raw_orders"), read_table("raw_customers")
    )


def weather_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's daily revenue with temperature and precipitation."""
    return sales.weather_correlation(Lineage(spark, data_dir).weather_days())
