"""Staging models. Each is registered as a view of the same name and is not materialized."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.lineage import DEFAULT_RUN_TIME, Lineage
from martloom.sources.warehouse import register_view


def stg_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage all order rows with their line totals."""
    return register_view(Lineage(spark, data_dir, run_time).stg_orders(), "stg_orders")


def stg_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage all customers with a lowercased email and the account creation date."""
    return register_view(
        Lineage(spark, data_dir, run_time).stg_customers(), "stg_customers"
    )


def stg_products(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage all products with their margins."""
    return register_view(
        Lineage(spark, data_dir, run_time).stg_products(), "stg_products"
    )


def stg_weather_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage one row per forecast response and day, categorized by temperature and precipitation."""
    return register_view(
        Lineage(spark, data_dir, run_time).stg_weather_forecast(),
        "stg_weather_forecast",
    )


def stg_transit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each operator's current line catalog."""
    return register_view(
        Lineage(spark, data_dir).stg_transit_lines(), "stg_transit_lines"
    )


def stg_transit_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one row per departure board entry per poll, with its delay."""
    return register_view(
        Lineage(spark, data_dir).sightings().drop("direction_code"),
        "stg_transit_departures",
    )
