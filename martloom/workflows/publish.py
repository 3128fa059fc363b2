"""Publish marts as dashboard datasets and export them as Parquet for downstream tools."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from martloom.functions.bands import ON_TIME_MINUTES
from martloom.functions.numbers import MONEY_TYPE, total
from martloom.functions.temporal import minutes_between
from martloom.operators.nested import union_all
from martloom.reports import customers, rollups, sales, transit, weather
from martloom.session import map_concurrently
from martloom.sources.files import read_parquet
from martloom.sources.storage import DatasetSwap
from martloom.sources.warehouse import Snapshot, Warehouse

# Maps each dashboard dataset to its source mart and report function.
DASHBOARD: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "revenue_ranking": ("customer_orders", customers.revenue_ranking),
    "customer_table": ("customer_orders", customers.customer_table),
    "geo_distribution": ("customer_orders", customers.geo_distribution),
    "overview_kpis": ("customer_orders", customers.overview_kpis),
    "sales_kpis": ("customer_orders", customers.sales_kpis),
    "segment_kpis": ("customer_orders", customers.segment_kpis),
    "status_breakdown": ("customer_orders", customers.status_breakdown),
    "segment_distribution": ("customer_orders", customers.segment_distribution),
    "top_customers": ("customer_orders", customers.top_customers),
    "forecast_detail": ("weather_daily", weather.forecast_detail),
}


def publish_dashboard(warehouse: Warehouse) -> Snapshot:
    """Compute all dashboard datasets from one snapshot of the marts and publish them atomically."""
    with warehouse.transaction() as transaction:

        def write_dataset(dataset: str) -> None:
            mart_name, build_report = DASHBOARD[dataset]
            transaction.replace(dataset, build_report(transaction.read(mart_name)))

        map_concurrently(warehouse.spark, write_dataset, DASHBOARD)
    return transaction


def publish_datasets(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> Snapshot:
    """Compute the reports concurrently and publish them atomically."""
    with warehouse.transaction() as transaction:
        map_concurrently(
            warehouse.spark,
            lambda name: transaction.replace(name, reports[name]()),
            reports,
        )
    return transaction


def publish_transit_page(
    warehouse: Warehouse, departures: DataFrame, now: datetime
) -> DataFrame:
    """Publish the transit page's datasets from stored ``departures`` as of the local time ``now``.

    Returns each dataset's row count and the total and delayed counts of the departures it covers.
    """
    snapshot = publish_datasets(
        warehouse,
        {
            "departures_by_mode": partial(transit.departures_by_mode, departures),
            "delay_by_line": partial(transit.delay_by_line, departures),
            "line_frequency": partial(transit.line_frequency, departures),
            "next_departures": partial(transit.next_departures, departures, now),
        },
    )
    is_delayed = (
        minutes_between(col("scheduled"), col("departure_time")) > ON_TIME_MINUTES
    )
    departures_by_dataset = {
        "departures_by_mode": departures,
        "delay_by_line": departures,
        "line_frequency": departures.filter(col("line_id").isNotNull()),
        "next_departures": snapshot.read("next_departures").withColumn(
            "is_delayed", is_delayed
        ),
    }
    return union_all(
        df.agg(
            count("*").alias("departures"), count_if("is_delayed").alias("delayed")
        ).select(
            lit(name).alias("dataset"),
            snapshot.read(name).agg(count("*")).scalar().alias("row_count"),
            "*",
        )
        for name, df in departures_by_dataset.items()
    )


def publish_weather_page(
    warehouse: Warehouse, history: DataFrame, latest: DataFrame
) -> DataFrame:
    """Publish the weather page's datasets from two stored marts: ``history`` (all forecasts) and
    ``latest`` (the latest forecast per location). Returns the forecast table."""
    reports = {
        "current_conditions": partial(weather.current_conditions, latest),
        "forecast_outlook": partial(weather.outlook, latest),
        "weekend_comparison": partial(weather.weekend_comparison, history),
        "forecast_table": partial(
            weather.forecast_table, history, weather.outlook(latest)
        ),
    }
    return publish_datasets(warehouse, reports).read("forecast_table")


def publish_sales_page(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, mart: DataFrame
) -> DataFrame:
    """Publish the sales page's datasets from staged orders and products and the customer ``mart``.
    Returns the customer contributions table."""
    reports = {
        "revenue_over_time": partial(rollups.revenue_over_time, orders),
        "product_performance": partial(sales.product_performance, orders),
        "product_margins": partial(sales.product_margins, orders, products),
        "customer_contributions": partial(customers.customer_contributions, mart),
    }
    return publish_datasets(warehouse, reports).read("customer_contributions")


def count_rows(snapshot: Snapshot, tables: Iterable[str]) -> DataFrame:
    """Return the stored row count of each table."""
    return union_all(
        snapshot.read(table).agg(
            lit(table).alias("dataset"), count("*").alias("row_count")
        )
        for table in tables
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Write each table as Parquet to ``<root>/<name>`` and return DataFrames over the exported files.

    No directory is replaced until all tables have been written.
    """
    swap = DatasetSwap(spark, root)
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(swap.incoming_path(name)), tables
    )
    swap.publish(*tables)
    return {
        name: read_parquet(spark, swap.folder.path(name), df.schema.toDDL())
        for name, df in tables.items()
    }


def describe_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, date range and, for order marts, total revenue."""

    def summarize_mart(name: str, mart: DataFrame) -> DataFrame:
        if "forecast_date" in mart.columns:
            start_column = "forecast_date"
            end_column = "forecast_date"
            revenue = lit(None).cast(MONEY_TYPE)
        else:
            start_column = "first_order_date"
            end_column = "last_order_date"
            revenue = total("total_revenue")
        return mart.agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            F.min(start_column).alias("first_date"),
            F.max(end_column).alias("last_date"),
            revenue.alias("revenue"),
        )

    return union_all(summarize_mart(name, mart) for name, mart in marts.items())
