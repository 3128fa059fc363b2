"""Maintain the daily weather history from a stream of forecast responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from martloom.models.weather import (
    DAILY_MEASURES,
    DAY_KEY,
    LOCATION_KEY,
    READING_ORDER,
    daily_readings,
)
from martloom.operators.quality import all_not_null
from martloom.sources.keyed import KeyedTable
from martloom.sources.warehouse import Warehouse
from martloom.streaming.runner import POLL_SECONDS, Interval, start_stream

WEATHER_HISTORY = "weather_history"
READING_COLUMNS = [*DAILY_MEASURES, "fetch_id", "extracted_at", "position"]


def start_weather_history_stream(
    envelopes: DataFrame, warehouse: Warehouse, interval: Interval = POLL_SECONDS
) -> StreamingQuery:
    """Upsert the latest reading per location and date into ``weather_history``, along with the time
    that date was first forecast. A late-arriving older forecast never overwrites a newer reading.
    """
    history = KeyedTable(
        WEATHER_HISTORY, ["forecast_date", *LOCATION_KEY], _merge_latest_readings
    )
    readings = (
        daily_readings(envelopes)
        .filter(all_not_null(DAY_KEY))
        .select(
            *DAY_KEY, *READING_COLUMNS, col("extracted_at").alias("first_extracted_at")
        )
    )
    return start_stream(WEATHER_HISTORY, readings, warehouse, history.merge, interval)


def _merge_latest_readings(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct(*READING_ORDER, *DAILY_MEASURES))
    return (
        rows.groupBy(*DAY_KEY)
        .agg(
            latest_reading.alias("newest"),
            F.min("first_extracted_at").alias("first_extracted_at"),
        )
        .select(
            *DAY_KEY,
            *[f"newest.{name}" for name in READING_COLUMNS],
            "first_extracted_at",
        )
    )
