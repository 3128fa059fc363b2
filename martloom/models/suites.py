"""Data test suites for each model."""

from __future__ import annotations

from martloom.functions import bands
from martloom.models import commerce, transit, weather
from martloom.operators.quality import AcceptedValues, Check, InRange, NotNull, Unique

_WEATHER_DAY_CHECKS = (
    *[
        NotNull(name)
        for name in ("forecast_date", *weather.LOCATION_KEY, *weather.DAILY_MEASURES)
    ],
    Unique("forecast_date", key=tuple(weather.DAY_KEY)),
    AcceptedValues("temperature_category", bands.temperature_category.labels),
)

_TRANSPORT_MODE_CHECK = AcceptedValues("transport_mode", transit.TRANSPORT_MODES)
_LINE_CHECKS = (
    NotNull("line_id"),
    Unique("line_id", key=tuple(transit.LINE_KEY)),
    _TRANSPORT_MODE_CHECK,
)
_DEPARTURE_CHECKS = (
    *map(NotNull, transit.DEPARTURE_KEY),
    Unique("departure", key=tuple(transit.DEPARTURE_KEY)),
)

SUITES: dict[str, tuple[Check, ...]] = {
    "stg_orders": (
        *[NotNull(name) for name in commerce.REQUIRED_ORDER_COLUMNS],
        Unique("order_id"),
        AcceptedValues("status", commerce.ORDER_STATUSES),
    ),
    "stg_weather_forecast": (
        *_WEATHER_DAY_CHECKS,
        AcceptedValues("precipitation_category", bands.precipitation_category.labels),
    ),
    "weather_daily": (
        *_WEATHER_DAY_CHECKS,
        AcceptedValues("wind_category", bands.wind_category.labels),
    ),
    "stg_transit_lines": (
        *_LINE_CHECKS,
        NotNull("designation"),
        NotNull("transport_mode"),
    ),
    "lines_clean": _LINE_CHECKS,
    "stg_transit_departures": (
        *[NotNull(name) for name in (*transit.DEPARTURE_KEY, "line_id", "expected")],
        _TRANSPORT_MODE_CHECK,
        Unique("sighting", key=("fetch_id", *transit.DEPARTURE_KEY)),
    ),
    "transit_departures": _DEPARTURE_CHECKS,
    "departures_clean": (
        *_DEPARTURE_CHECKS,
        NotNull("line_id"),
        _TRANSPORT_MODE_CHECK,
        AcceptedValues("delay_category", bands.DELAY_BUCKETS.labels),
        AcceptedValues(
            "time_of_day", ("morning_rush", "midday", "evening_rush", "night")
        ),
    ),
}

# Foreign key relationships between raw tables: (child table, parent table, join keys).
TABLE_RELATIONSHIPS = (
    ("raw_orders", "raw_customers", ("customer_id",)),
    ("raw_orders", "raw_products", ("product_name",)),
    ("raw_customers", "places", ("city", "country")),
    ("transit_sites", "places", ("place_id",)),
    ("departure_envelopes", "transit_sites", ("site_id",)),
    ("api_responses", "api_sources", ("source",)),
)

# Plausible air temperature range, in degrees Celsius.
PLAUSIBLE_TEMPERATURES = (-50, 50)

# Range checks for the arrays in a forecast response, keyed by series.
FORECAST_RANGES: dict[str, tuple[InRange, ...]] = {
    "daily": (
        InRange("temperature_2m_max", *PLAUSIBLE_TEMPERATURES),
        InRange("temperature_2m_min", *PLAUSIBLE_TEMPERATURES),
        InRange("precipitation_sum", low=0),
    ),
    "hourly": (
        InRange("temperature_2m", *PLAUSIBLE_TEMPERATURES),
        InRange("precipitation", low=0),
    ),
}
