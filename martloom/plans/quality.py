"""Data quality checks, failing-row reports and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martloom.models import commerce
from martloom.models.suites import TABLE_RELATIONSHIPS, SUITES
from martloom.operators.nested import union_all
from martloom.operators.profiling import profile_columns
from martloom.operators.quality import (
    AcceptedValues,
    MinRows,
    build_check_report,
    count_check_failures,
)
from martloom.plans.lineage import Lineage
from martloom.reports import findings
from martloom.sources.raw import RAW_SCHEMAS, read_raw


def check_orders_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suite on the staged orders and return each check's result."""
    return _build_suite_report(Lineage(spark, data_dir).stg_orders(), "stg_orders")


def check_weather_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suites on the staged forecast and weather mart and return each check's result."""
    lineage = Lineage(spark, data_dir)
    return _build_suite_report(
        lineage.stg_weather_forecast(), "stg_weather_forecast"
    ).unionByName(_build_suite_report(lineage.weather_daily(), "weather_daily"))


def check_transit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suite on the staged departures and return each check's result."""
    return _build_suite_report(
        Lineage(spark, data_dir).sightings(), "stg_transit_departures"
    )


def check_line_catalog_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suite on the operators' staged line catalogs and return each check's result."""
    return _build_suite_report(
        Lineage(spark, data_dir).stg_transit_lines(), "stg_transit_lines"
    )


def check_not_null_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with a null in a required column."""
    orders = read_raw(spark, data_dir, "raw_orders")
    return findings.find_missing_values(orders, commerce.REQUIRED_ORDER_COLUMNS)


def check_unique_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids, distinguishing exact duplicates from conflicting versions."""
    orders = read_raw(spark, data_dir, "raw_orders")
    return findings.find_duplicate_keys(
        orders, "order_id", commerce.ORDER_DETAIL_COLUMNS
    )


def check_accepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses that are not among the accepted values."""
    orders = read_raw(spark, data_dir, "raw_orders")
    return AcceptedValues("status", commerce.ORDER_STATUSES).violations(orders)


def check_weather_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range temperatures and negative precipitation values across all forecasts."""
    return findings.find_out_of_range_readings(
        read_raw(spark, data_dir, "forecast_envelopes")
    )


def check_row_counts(spark: SparkSession, data_dir: str, minimum: int = 1) -> DataFrame:
    """Check that each raw table has at least ``minimum`` rows, to catch empty loads."""
    return union_all(
        count_check_failures(
            read_raw(spark, data_dir, table), [MinRows(minimum=minimum)]
        ).select(
            lit(table).alias("table_name"),
            "row_count",
            (col("failures")[0] == 0).alias("passed"),
        )
        for table in RAW_SCHEMAS
    )


def check_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key between raw tables. These rows do not reach the marts."""
    read_table = Lineage(spark, data_dir).raw
    return union_all(
        findings.count_orphaned_records(
            read_table(child), read_table(parent), join_keys
        ).select(lit(child).alias("table_name"), lit(parent).alias("points_at"), "*")
        for child, parent, join_keys in TABLE_RELATIONSHIPS
    )


def rejected_orders_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders that the daily refresh quarantines, by load month and rejection reason."""
    orders = read_raw(spark, data_dir, "raw_orders")
    return findings.rejections_by_reason(commerce.validate_orders(orders))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the commerce tables: data type, nulls and approximate distinct count."""
    return union_all(
        profile_columns(read_raw(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("raw_orders", "raw_customers", "raw_products")
    )


def _build_suite_report(df: DataFrame, model: str) -> DataFrame:
    return build_check_report(df, model, SUITES[model])
