"""Weather models that explode each forecast's parallel arrays into one row per location and day or hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from martloom.functions import bands
from martloom.functions.temporal import calendar_columns, timestamp_ntz_literal
from martloom.functions.text import TIMESTAMP_MINUTE_PATTERN, parse_as
from martloom.functions.weather import comfort_score, mean_temperature
from martloom.operators.nested import (
    extract_nested,
    with_materialized_column,
    zip_unnest,
)
from martloom.operators.quality import all_not_null
from martloom.operators.skew import transform_with_skew_handling
from martloom.operators.versions import latest_per_key

LOCATION_KEY = ["latitude", "longitude"]
DAY_KEY = [*LOCATION_KEY, "forecast_date"]
HOUR_KEY = [*LOCATION_KEY, "forecast_time"]
FETCH_ORDER = ("extracted_at", "fetch_id")
READING_ORDER = (*FETCH_ORDER, "position")

ENVELOPE_FIELDS = {
    "fetch_id": "fetch_id",
    "extracted_at": "extracted_at",
    "latitude": "data.latitude",
    "longitude": "data.longitude",
    "timezone": "data.timezone",
    "elevation_m": "data.elevation",
}
DAILY_MEASURES = {
    "temperature_max_c": "data.daily.temperature_2m_max",
    "temperature_min_c": "data.daily.temperature_2m_min",
    "precipitation_mm": "data.daily.precipitation_sum",
    "wind_speed_max_kmh": "data.daily.wind_speed_10m_max",
}
HOURLY_MEASURES = {
    "temperature_c": "data.hourly.temperature_2m",
    "precipitation_mm": "data.hourly.precipitation",
    "wind_speed_kmh": "data.hourly.wind_speed_10m",
    "humidity_pct": "data.hourly.relative_humidity_2m",
}
HOURLY_LISTS = {"forecast_time": "data.hourly.time", **HOURLY_MEASURES}


def daily_readings(envelopes: DataFrame) -> DataFrame:
    """Explode each envelope's daily arrays into one row per position. Invalid dates become null."""
    array_paths = {"forecast_date": "data.daily.time", **DAILY_MEASURES}
    readings = zip_unnest(envelopes, ENVELOPE_FIELDS, array_paths)
    return with_materialized_column(
        readings, "forecast_date", parse_as(col("forecast_date"), "date")
    )


def get_latest_daily_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate overlapping forecasts, keeping the latest reading for each location and date."""
    return latest_per_key(
        readings.filter(all_not_null(DAY_KEY)), DAY_KEY, READING_ORDER
    )


def hourly_weather(envelopes: DataFrame) -> DataFrame:
    """Return the latest reading for each location and local hour covered by any forecast.

    Forecasts are repartitioned by location before exploding, which shuffles one row per forecast instead
    of hundreds of hourly rows. Only hot location keys are shuffled after exploding.
    """
    fields = {name: ENVELOPE_FIELDS[name] for name in (*LOCATION_KEY, *FETCH_ORDER)}
    series = extract_nested(envelopes, fields | HOURLY_LISTS).filter(
        all_not_null(LOCATION_KEY)
    )
    # Spark does not reuse a partitioning on double columns, so partition by an integer hash of the location.
    keyed_series = series.withColumn("point", xxhash64(*LOCATION_KEY))
    latest_readings = transform_with_skew_handling(
        keyed_series,
        ["point"],
        ordinary=lambda df: _get_latest_hourly_readings(df.repartition("point")),
        hot=_get_latest_hourly_readings,
    )
    return latest_readings.select(*HOUR_KEY, *HOURLY_MEASURES, "extracted_at")


def get_latest_daily_forecasts(envelopes: DataFrame, per: list[str]) -> DataFrame:
    """Return the latest envelope for each ``per`` key (endpoint or location), dropping the large hourly arrays."""
    fields = [
        f"data.{name}" for name in (*LOCATION_KEY, "timezone", "elevation", "daily")
    ]
    daily_envelopes = envelopes.select(
        *FETCH_ORDER,
        "endpoint",
        "data.latitude",
        "data.longitude",
        struct(*fields).alias("data"),
    )
    return latest_per_key(daily_envelopes.filter(all_not_null(per)), per, FETCH_ORDER)


def stage_forecast(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Stage daily readings, adding the mean temperature and the precipitation and temperature categories."""
    max_temp = col("temperature_max_c")
    min_temp = col("temperature_min_c")
    return readings.select(
        "forecast_date",
        *LOCATION_KEY,
        "timezone",
        "elevation_m",
        max_temp,
        min_temp,
        mean_temperature(max_temp, min_temp).alias("temperature_avg_c"),
        "precipitation_mm",
        "wind_speed_max_kmh",
        bands.precipitation_category(col("precipitation_mm")).alias(
            "precipitation_category"
        ),
        bands.temperature_category(max_temp).alias("temperature_category"),
        "extracted_at",
        timestamp_ntz_literal(run_time).alias("loaded_at"),
    )


def weather_daily(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Add the weather mart's temperature range, wind category, calendar columns and comfort score to staged rows."""
    precipitation = col("precipitation_mm")
    wind = col("wind_speed_max_kmh")
    return staged.select(
        "forecast_date",
        *LOCATION_KEY,
        "timezone",
        "elevation_m",
        "temperature_max_c",
        "temperature_min_c",
        "temperature_avg_c",
        (col("temperature_max_c") - col("temperature_min_c")).alias(
            "temperature_range_c"
        ),
        "temperature_category",
        precipitation,
        "precipitation_category",
        coalesce(precipitation > 0, lit(False)).alias("has_precipitation"),
        wind,
        bands.wind_category(wind).alias("wind_category"),
        *calendar_columns(col("forecast_date")),
        comfort_score(col("temperature_avg_c"), precipitation, wind).alias(
            "weather_comfort_score"
        ),
        "extracted_at",
        timestamp_ntz_literal(run_time).alias("updated_at"),
    )


def build_weather_mart(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Build the weather mart from overlapping forecasts, with one row per location and date."""
    return weather_daily(
        stage_forecast(get_latest_daily_readings(readings), run_time), run_time
    )


def place_weather(places: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Join places to their daily weather measures on latitude and longitude."""
    daily_measures = daily_weather.select(*DAY_KEY, *DAILY_MEASURES)
    return (
        places.select("place_id", *LOCATION_KEY)
        .join(daily_measures, LOCATION_KEY)
        .drop(*LOCATION_KEY)
    )


def _get_latest_hourly_readings(series: DataFrame) -> DataFrame:
    passthrough_columns = {
        name: name for name in series.columns if name not in HOURLY_LISTS
    }
    readings = zip_unnest(
        series, passthrough_columns, {name: name for name in HOURLY_LISTS}
    )
    forecast_time = parse_as(
        col("forecast_time"), "timestamp_ntz", TIMESTAMP_MINUTE_PATTERN
    )
    valid_readings = with_materialized_column(
        readings, "forecast_time", forecast_time
    ).dropna(subset="forecast_time")
    return latest_per_key(valid_readings, ["point", *HOUR_KEY], READING_ORDER)
