"""Customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.lineage import Lineage
from martloom.reports import customers
from martloom.session import materialize


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page KPIs: customers, orders and revenue."""
    return customers.overview_kpis(Lineage(spark, data_dir).customer_orders())


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales page KPIs: orders by status, revenue and completion rate."""
    return customers.sales_kpis(Lineage(spark, data_dir).customer_orders())


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per status, formatted for a stacked bar chart."""
    return customers.status_breakdown(Lineage(spark, data_dir).customer_orders())


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, revenue and average order count per segment."""
    return customers.segment_distribution(Lineage(spark, data_dir).customer_orders())


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer page KPIs for each segment filter option."""
    return customers.segment_kpis(Lineage(spark, data_dir).customer_orders())


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue per city, highest revenue first."""
    return customers.geo_distribution(Lineage(spark, data_dir).customer_orders())


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by revenue from completed orders."""
    return customers.top_customers(Lineage(spark, data_dir).customer_orders(), count)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying customer's revenue rank, order count rank and share of revenue."""
    return customers.revenue_ranking(Lineage(spark, data_dir).customer_orders())


def customer_table(
    spark: SparkSession, data_dir: str, segment: str = "Regular", search: str = ""
) -> DataFrame:
    """Return the customers in ``segment`` (or ``All``) that match ``search``, highest revenue first."""
    return customers.customer_table(
        Lineage(spark, data_dir).customer_orders(), segment, search
    )


def customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer mart, highest revenue first."""
    lineage = Lineage(spark, data_dir)
    # Run the join in its own stage, so that no task holds both the sorted orders and the customers.
    summary = lineage.orders_summary(one_shuffle=True).hint("rebalance", "customer_id")
    # A global sort reads its input twice, so materialize it to avoid running the join twice.
    return customers.customers_by_revenue(materialize(lineage.customer_orders(summary)))


def active_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue of each customer with at least one order."""
    return customers.active_customer_value(Lineage(spark, data_dir).customer_orders())


def approx_customer_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of paying customers' revenue per country."""
    return customers.customer_value_percentiles(
        Lineage(spark, data_dir).customer_orders()
    )
