"""Metrics derived from temperature, precipitation, wind and humidity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp

from martloom.functions.numbers import round_half_away

# Comfort score baseline and weights per degree, millimetre and km/h.
COMFORT_BASE = 50
WARMTH_BONUS = 1.5
RAIN_PENALTY = 5
WIND_PENALTY = 0.3


def mean_temperature(max_temp: Column, min_temp: Column) -> Column:
    """Average the daily maximum and minimum temperatures, rounded to one decimal place."""
    return round_half_away((max_temp + min_temp) / 2, 1)


def comfort_score(
    mean_temp_c: Column, precipitation_mm: Column, wind_kmh: Column
) -> Column:
    """Compute the daily comfort score to one decimal place. Usually between 0 and 100, but not clamped."""
    temperature_score = COMFORT_BASE + mean_temp_c * WARMTH_BONUS
    return round_half_away(
        temperature_score - precipitation_mm * RAIN_PENALTY - wind_kmh * WIND_PENALTY, 1
    )


def feels_like(temperature_c: Column, humidity_pct: Column, wind_kmh: Column) -> Column:
    """Compute the apparent temperature in the shade, in degrees Celsius (Steadman, 1994)."""
    saturation_factor = exp(17.27 * temperature_c / (237.7 + temperature_c))
    vapour_pressure_hpa = humidity_pct / 100 * 6.105 * saturation_factor
    return temperature_c + 0.33 * vapour_pressure_hpa - 0.70 * wind_kmh / 3.6 - 4
