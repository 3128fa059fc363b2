"""Weather page tables and forecast analyses.

Window functions here run over one row per location and date, so partition size is bounded by the
number of dates, regardless of how often a location is fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    row_number,
    stddev_samp,
    struct,
    to_date,
    unix_date,
    when,
)

from martloom.functions import bands, labels
from martloom.functions.numbers import safe_divide
from martloom.functions.weather import feels_like
from martloom.models.suites import PLAUSIBLE_TEMPERATURES
from martloom.models.weather import DAILY_MEASURES, DAY_KEY, FETCH_ORDER, LOCATION_KEY
from martloom.operators.joins import lookup_join
from martloom.operators.quality import all_not_null
from martloom.operators.versions import first_per_key, latest_per_key, top_n_per_key
from martloom.session import materialize


def outlook(mart: DataFrame, days: int = 7) -> DataFrame:
    """Return the first ``days`` forecast days for each location in the weather mart."""
    return top_n_per_key(mart, LOCATION_KEY, ["forecast_date"], days, "day_no").select(
        *DAY_KEY,
        "day_no",
        "temperature_avg_c",
        "precipitation_mm",
        "weather_comfort_score",
    )


def current_conditions(mart: DataFrame) -> DataFrame:
    """Return each location's earliest day in the weather mart, for display on the weather cards."""
    return first_per_key(mart, LOCATION_KEY, ["forecast_date"]).select(
        *DAY_KEY,
        "temperature_avg_c",
        "temperature_category",
        "precipitation_mm",
        "precipitation_category",
        "wind_speed_max_kmh",
        "wind_category",
        "weather_comfort_score",
    )


def forecast_detail(mart: DataFrame) -> DataFrame:
    """Number each location's days by date and add display labels, comfort zones and precipitation intensity."""
    day_no = row_number().over(
        Window.partitionBy(*LOCATION_KEY).orderBy("forecast_date")
    )
    precipitation = col("precipitation_mm")
    comfort = col("weather_comfort_score")
    return mart.select(
        *DAY_KEY,
        day_no.cast("bigint").alias("day_no"),
        labels.format_date(col("forecast_date")).alias("date_label"),
        labels.format_yes_no(col("is_weekend")).alias("weekend_label"),
        col("temperature_min_c").alias("temp_min"),
        col("temperature_avg_c").alias("temp_avg"),
        col("temperature_max_c").alias("temp_max"),
        col("temperature_category").alias("temp_category"),
        precipitation.alias("precipitation"),
        col("precipitation_category").alias("precip_category"),
        bands.precipitation_intensity(precipitation).alias("precip_intensity"),
        col("wind_speed_max_kmh").alias("wind"),
        "wind_category",
        comfort.alias("comfort"),
        bands.comfort_zone(comfort).alias("comfort_zone"),
    )


def forecast_table(mart: DataFrame, first_days: DataFrame) -> DataFrame:
    """Format every day in the mart for display, adding the ``outlook`` day number for those in ``first_days``."""
    outlook_days = first_days.select(*DAY_KEY, col("day_no").alias("outlook_day"))
    return mart.join(outlook_days, DAY_KEY, "left").select(
        *DAY_KEY,
        "outlook_day",
        labels.format_number(col("temperature_avg_c"), 1).alias("temperature_label"),
        labels.format_number(col("precipitation_mm"), 1).alias("precipitation_label"),
        labels.format_number(col("wind_speed_max_kmh"), 1).alias("wind_label"),
        labels.format_number(col("weather_comfort_score"), 0).alias("comfort_label"),
    )


def weekend_comparison(mart: DataFrame) -> DataFrame:
    """Compare average weekend and weekday weather for each location."""
    return mart.groupBy(*LOCATION_KEY, "is_weekend").agg(
        F.count("*").alias("days"),
        count_if("has_precipitation").alias("wet_days"),
        avg("temperature_avg_c").alias("avg_temperature_c"),
        avg("precipitation_mm").alias("avg_precipitation_mm"),
        avg("wind_speed_max_kmh").alias("avg_wind_kmh"),
        avg("weather_comfort_score").alias("avg_comfort"),
    )


def hourly_rollup(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly weather by location and local date."""
    return hourly.groupBy(*LOCATION_KEY, _local_day()).agg(
        F.count("*").alias("hours"),
        F.max("temperature_c").alias("temperature_max_c"),
        F.min("temperature_c").alias("temperature_min_c"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
        F.max("wind_speed_kmh").alias("wind_speed_max_kmh"),
        avg("humidity_pct").alias("humidity_avg_pct"),
    )


def reconcile_daily_with_hourly(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute each location's mean absolute difference between daily measures and their 24-hour rollups."""
    complete_days = hourly_rollup(hourly).filter(col("hours") == 24)
    joined = daily.join(
        complete_days.select(*DAY_KEY, struct(*DAILY_MEASURES).alias("by_hour")),
        DAY_KEY,
    )
    return joined.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("days"),
        *[
            avg(F.abs(col(name) - col("by_hour")[name])).alias(f"{name}_gap")
            for name in DAILY_MEASURES
        ],
    )


def feels_like_daily(hourly: DataFrame) -> DataFrame:
    """Compute daily minimum and maximum apparent temperature from plausible, complete hourly readings."""
    temperature = col("temperature_c")
    apparent_temperature = feels_like(
        temperature, col("humidity_pct"), col("wind_speed_kmh")
    )
    is_complete = all_not_null(["humidity_pct", "wind_speed_kmh"])
    return (
        hourly.filter(temperature.between(*PLAUSIBLE_TEMPERATURES) & is_complete)
        .groupBy(*LOCATION_KEY, _local_day())
        .agg(
            F.count("*").alias("hours"),
            F.min(apparent_temperature).alias("feels_like_min_c"),
            F.max(apparent_temperature).alias("feels_like_max_c"),
        )
    )


def forecast_revisions(readings: DataFrame) -> DataFrame:
    """Measure the error of earlier forecasts against each day's final forecast, by lead time in days."""
    measures = ["temperature_max_c", "precipitation_mm"]
    valid_readings = readings.filter(all_not_null([*DAY_KEY, *measures]))
    deduplicated = latest_per_key(
        valid_readings, ["fetch_id", "forecast_date"], ["position"]
    )
    forecasts = materialize(deduplicated.select(*DAY_KEY, *FETCH_ORDER, *measures))
    final_forecasts = latest_per_key(forecasts, DAY_KEY, FETCH_ORDER).select(
        *DAY_KEY, struct("fetch_id", *measures).alias("final")
    )
    earlier_forecasts = lookup_join(
        forecasts, materialize(final_forecasts), DAY_KEY, "inner", salt_by=["fetch_id"]
    ).filter(col("fetch_id") != col("final.fetch_id"))
    temperature_error, precipitation_error = (
        col(name) - col("final")[name] for name in measures
    )
    is_wet_dry_mismatch = (col("precipitation_mm") > 0) != (
        col("final.precipitation_mm") > 0
    )
    lead_days = datediff("forecast_date", to_date("extracted_at")).cast("bigint")
    return earlier_forecasts.groupBy(lead_days.alias("lead_days")).agg(
        F.count("*").alias("comparisons"),
        avg(temperature_error).alias("temperature_bias"),
        avg(F.abs(temperature_error)).alias("temperature_mae"),
        avg(F.abs(precipitation_error)).alias("precipitation_mae"),
        count_if(is_wet_dry_mismatch).alias("wet_flips"),
    )


def detect_temperature_anomalies(
    daily: DataFrame,
    baseline_days: int = 14,
    min_samples: int = 7,
    z_threshold: float = 3,
) -> DataFrame:
    """Return days whose maximum temperature is more than ``z_threshold`` standard deviations from its mean
    over the preceding ``baseline_days``. A baseline needs at least ``min_samples`` readings, not all equal.
    """
    max_temp = col("temperature_max_c")
    date_window = Window.partitionBy(*LOCATION_KEY).orderBy(unix_date("forecast_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    count = F.count(max_temp).over(baseline_window)
    mean = avg(max_temp).over(baseline_window)
    has_valid_baseline = (count >= min_samples) & (
        F.min(max_temp).over(baseline_window) < F.max(max_temp).over(baseline_window)
    )
    z_score = safe_divide(max_temp - mean, stddev_samp(max_temp).over(baseline_window))
    scored = daily.select(
        *DAY_KEY,
        max_temp,
        count.alias("baseline_days"),
        mean.alias("baseline_mean"),
        when(has_valid_baseline, z_score).alias("z_score"),
    )
    return scored.filter(F.abs("z_score") > z_threshold)


def _local_day() -> Column:
    return to_date("forecast_time").alias("forecast_date")
