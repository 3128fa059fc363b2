"""Plans that rebuild individual marts. Each plan returns the rows it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.models import commerce, transit
from martloom.models.suites import SUITES
from martloom.plans import staging
from martloom.plans.lineage import DEFAULT_RUN_TIME, Lineage
from martloom.reports import sales
from martloom.sources.warehouse import Warehouse
from martloom.workflows.outcomes import require_passed, run_checks


def build_orders_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild ``orders_summary``: order counts, revenue and dates per customer id."""
    summary = commerce.orders_summary(
        staging.stg_orders(spark, data_dir, run_time), run_time
    )
    return Warehouse(spark, warehouse_root).replace("orders_summary", summary)


def build_customer_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild ``customer_orders`` (order metrics and segment per customer) and its upstream summary."""
    orders = staging.stg_orders(spark, data_dir, run_time)
    customers = staging.stg_customers(spark, data_dir, run_time)
    with Warehouse(spark, warehouse_root).transaction() as transaction:
        summary = transaction.replace(
            "orders_summary", commerce.orders_summary(orders, run_time)
        )
        mart = commerce.customer_orders(customers, summary, run_time)
        return transaction.replace("customer_orders", mart)


def build_weather_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild ``weather_daily``: the latest forecast per location and date, categorized and scored."""
    staging.stg_weather_forecast(spark, data_dir, run_time)
    mart = Lineage(spark, data_dir, run_time).weather_daily()
    return Warehouse(spark, warehouse_root).replace("weather_daily", mart)


def build_transit_departures(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Rebuild the deduplicated ``transit_departures`` mart and publish it if its key checks pass."""
    staging.stg_transit_departures(spark, data_dir)
    table_name = "transit_departures"
    with Warehouse(spark, warehouse_root).transaction() as transaction:
        mart = transaction.replace(table_name, Lineage(spark, data_dir).departures())
        require_passed(run_checks(mart, table_name, SUITES[table_name]))
    return mart


def weather_orders(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Rebuild ``weather_orders``: daily sales per city joined with that day's weather."""
    lineage = Lineage(spark, data_dir)
    mart = sales.weather_orders(lineage.place_sales(), lineage.place_weather())
    return Warehouse(spark, warehouse_root).replace("weather_orders", mart)


def transit_weather(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Rebuild ``transit_weather``: each departure's delay joined with the daily weather at its site."""
    departures = Lineage(spark, data_dir).departures_with_weather()
    mart = departures.select(
        *transit.DEPARTURE_KEY,
        "site_id",
        "delay_minutes",
        "has_weather",
        *transit.SITE_WEATHER_COLUMNS,
    )
    return Warehouse(spark, warehouse_root).replace("transit_weather", mart)
