"""Lineage of the models built from the raw tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.models import commerce, transit, weather
from martloom.reports import sales
from martloom.sources.raw import read_raw

# Default run timestamp for output rows, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 4, 10, 6)


@dataclass(frozen=True)
class Lineage:
    """Exposes each model as a lazy DataFrame, so Spark can prune the columns a plan does not use."""

    spark: SparkSession
    data_dir: str
    run_time: datetime = DEFAULT_RUN_TIME
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def raw(self, table: str) -> DataFrame:
        """Return a raw table. Its files are listed only once, so all models read the same snapshot."""
        if table not in self._opened:
            self._opened[table] = read_raw(self.spark, self.data_dir, table)
        return self._opened[table]

    def stg_orders(self) -> DataFrame:
        return commerce.stage_orders(self.raw("raw_orders"), self.run_time)

    def stg_customers(self) -> DataFrame:
        return commerce.stage_customers(self.raw("raw_customers"), self.run_time)

    def stg_products(self) -> DataFrame:
        return commerce.stage_products(self.raw("raw_products"), self.run_time)

    def orders_summary(self, one_shuffle: bool = False) -> DataFrame:
        build_summary = (
            commerce.orders_summary_in_one_shuffle
            if one_shuffle
            else commerce.orders_summary
        )
        return build_summary(self.stg_orders(), self.run_time)

    def customer_orders(self, stored_summary: DataFrame | None = None) -> DataFrame:
        summary = self.orders_summary() if stored_summary is None else stored_summary
        return commerce.customer_orders(self.stg_customers(), summary, self.run_time)

    def daily_readings(self) -> DataFrame:
        return weather.daily_readings(self.raw("forecast_envelopes"))

    def stg_weather_forecast(self) -> DataFrame:
        return weather.stage_forecast(self.daily_readings(), self.run_time)

    def weather_daily(self) -> DataFrame:
        """Build the weather mart from all forecasts."""
        return weather.build_weather_mart(self.daily_readings(), self.run_time)

    def current_forecast(self) -> DataFrame:
        """Build the weather mart from only the latest forecast for each location."""
        latest_forecasts = weather.get_latest_daily_forecasts(
            self.raw("forecast_envelopes"), per=weather.LOCATION_KEY
        )
        return weather.build_weather_mart(
            weather.daily_readings(latest_forecasts), self.run_time
        )

    def hourly_weather(self) -> DataFrame:
        return weather.hourly_weather(self.raw("forecast_envelopes"))

    def place_weather(self) -> DataFrame:
        return weather.place_weather(self.raw("places"), self.weather_daily())

    def place_sales(self) -> DataFrame:
        return sales.place_sales(
            self.stg_orders(), self.stg_customers(), self.raw("places")
        )

    def weather_days(self) -> DataFrame:
        places = self.raw("places")
        return sales.weather_days(
            self.stg_orders(), self.stg_customers(), places, self.place_weather()
        )

    def stg_transit_lines(self) -> DataFrame:
        return transit.stage_lines(self.raw("api_responses"))

    def sightings(self) -> DataFrame:
        return transit.stage_observations(self.raw("departure_envelopes"))

    def departures(self) -> DataFrame:
        return transit.transit_departures(self.sightings())

    def departures_with_weather(self) -> DataFrame:
        sites = self.raw("transit_sites")
        return transit.with_weather(
            self.departures(), self.sightings(), sites, self.place_weather()
        )
