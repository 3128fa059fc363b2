"""Multi-model pipelines: the test-gated build, daily refresh, exports and dashboard datasets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.lineage import DEFAULT_RUN_TIME, Lineage
from martloom.session import map_concurrently, materialize, new_scratch_path
from martloom.sources.warehouse import Warehouse
from martloom.workflows import build, publish, refresh, transit


def build_with_test_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build and test the seven core models, skipping any model downstream of a failed test."""
    warehouse = Warehouse(spark, warehouse_root)
    steps = build.build_models(warehouse, Lineage(spark, data_dir).raw, run_time)
    return build.steps_to_dataframe(spark, steps).drop("detail")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Quarantine invalid orders, rebuild and test the marts, and publish them atomically."""
    warehouse = Warehouse(spark, warehouse_root)
    published = refresh.DailyRefresh(
        warehouse, Lineage(spark, data_dir).raw, run_time
    ).run()
    return refresh.describe_published_tables(published)


def transit_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Quarantine invalid lines and observations, rebuild and test the transit mart, and publish atomically."""
    warehouse = Warehouse(spark, warehouse_root)
    return transit.describe_transit(
        transit.refresh_transit(warehouse, Lineage(spark, data_dir).raw, run_time)
    )


def export_marts(
    spark: SparkSession,
    data_dir: str,
    export_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the three core marts as plain Parquet directories and return a summary of the output."""
    lineage = Lineage(spark, data_dir, run_time)
    summary = materialize(lineage.orders_summary())
    marts = {
        "orders_summary": summary,
        "customer_orders": lineage.customer_orders(summary),
        "weather_daily": lineage.weather_daily(),
    }
    output_root = export_root or new_scratch_path(spark, "export")
    return publish.describe_marts(publish.export_tables(spark, marts, output_root))


def publish_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the dashboard's two source marts, then publish all of its datasets atomically."""
    lineage = Lineage(spark, data_dir, run_time)
    warehouse = Warehouse(spark, warehouse_root)
    marts = {
        "customer_orders": lineage.customer_orders(),
        "weather_daily": lineage.weather_daily(),
    }
    with warehouse.transaction() as transaction:
        map_concurrently(
            spark, lambda name: transaction.replace(name, marts[name]), marts
        )
    return publish.count_rows(publish.publish_dashboard(warehouse), publish.DASHBOARD)


def publish_transit_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    now: datetime = datetime(2026, 3, 16, 8),
) -> DataFrame:
    """Atomically publish the transit page's datasets as of local time ``now`` and report their coverage."""
    departures = materialize(Lineage(spark, data_dir).departures())
    return publish.publish_transit_page(
        Warehouse(spark, warehouse_root), departures, now
    )


def publish_weather_data(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Atomically publish the weather page's datasets and return its labelled forecast table."""
    lineage = Lineage(spark, data_dir)
    marts = map_concurrently(
        spark, materialize, [lineage.weather_daily(), lineage.current_forecast()]
    )
    return publish.publish_weather_page(Warehouse(spark, warehouse_root), *marts)


def publish_sales_data(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Atomically publish the sales page's datasets and return its labelled customer contributions."""
    lineage = Lineage(spark, data_dir)
    models = lineage.stg_orders(), lineage.stg_products(), lineage.customer_orders()
    return publish.publish_sales_page(Warehouse(spark, warehouse_root), *models)
