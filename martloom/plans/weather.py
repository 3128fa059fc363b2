"""Weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.lineage import Lineage
from martloom.reports import weather


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each location and local hour."""
    return Lineage(spark, data_dir).hourly_weather()


def weather_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly forecasts by location and day."""
    return weather.hourly_rollup(Lineage(spark, data_dir).hourly_weather())


def reconcile_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between each location's daily forecasts and its hourly aggregates."""
    lineage = Lineage(spark, data_dir)
    return weather.reconcile_daily_with_hourly(
        lineage.weather_daily(), lineage.hourly_weather()
    )


def feels_like_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum feels-like temperature per location and day."""
    return weather.feels_like_daily(Lineage(spark, data_dir).hourly_weather())


def forecast_outlook(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return the first ``days`` days of each location's current forecast."""
    return weather.outlook(Lineage(spark, data_dir).current_forecast(), days)


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each location's current forecast."""
    return weather.current_conditions(Lineage(spark, data_dir).current_forecast())


def forecast_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's full daily time series with display labels."""
    return weather.forecast_detail(Lineage(spark, data_dir).weather_daily())


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday weather per location."""
    return weather.weekend_comparison(Lineage(spark, data_dir).weather_daily())


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deviation of earlier forecasts from the final forecast, by lead time."""
    return weather.forecast_revisions(Lineage(spark, data_dir).daily_readings())


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days that were much warmer or colder than the preceding two weeks."""
    return weather.detect_temperature_anomalies(
        Lineage(spark, data_dir).weather_daily()
    )
