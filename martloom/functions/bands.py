"""Labelled buckets for numeric values: weather and delay categories, times of day and customer segments."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bucketizer:
    """Labels a value by the first matching threshold. Nulls and unmatched values get ``default``."""

    compare: Callable[[Column, float], Column]
    limits: dict[float, str]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self.limits.values(), self.default]))

    def __call__(self, value: Column) -> Column:
        (first_threshold, first_label), *remaining_buckets = self.limits.items()
        bucket = when(self.compare(value, first_threshold), first_label)
        for threshold, label in remaining_buckets:
            bucket = bucket.when(self.compare(value, threshold), label)
        return bucket.otherwise(self.default)


# Daily maximum temperature, in degrees Celsius.
temperature_category = Bucketizer(
    lt, {0: "freezing", 10: "cold", 20: "mild", 30: "warm"}, "hot"
)

# Daily precipitation, in millimetres: categories for the mart and coarser ones for the rain chart.
precipitation_category = Bucketizer(
    gt,
    {10: "heavy_precipitation", 2: "moderate_precipitation", 0: "light_precipitation"},
    "dry",
)
precipitation_intensity = Bucketizer(gt, {5: "high", 0: "low"}, "none")

# Daily maximum wind speed, in kilometres per hour.
wind_category = Bucketizer(
    lt, {5: "calm", 20: "light", 40: "moderate", 60: "strong"}, "very_strong"
)

# Weather comfort score.
comfort_zone = Bucketizer(ge, {70: "Good", 30: "Moderate"}, "Poor")

# Hour of the day, in local time.
time_of_day = Bucketizer(
    lt, {6: "night", 9: "morning_rush", 15: "midday", 19: "evening_rush"}, "night"
)

# Inclusive upper bounds, in minutes, for the on-time and slight-delay categories.
ON_TIME_MINUTES = 2
SLIGHT_DELAY_MINUTES = 5
DELAY_BUCKETS = Bucketizer(
    le,
    {ON_TIME_MINUTES: "on_time", SLIGHT_DELAY_MINUTES: "slight_delay"},
    "significant_delay",
)

# Customer segments, from least to most active.
SEGMENTS = ("No Orders", "New", "Regular", "VIP")


def delay_category(minutes: Column) -> Column:
    """Return the delay category, or null if the delay is unknown."""
    return when(minutes.isNotNull(), DELAY_BUCKETS(minutes))


def customer_segment(order_count: Column) -> Column:
    """Map a distinct order count to a segment. A null count means the customer has no order rows.

    Pass the count before filling nulls: 0 means every order row lacks an id, and falls through to VIP.
    """
    return (
        when(order_count.isNull(), "No Orders")
        .when(order_count == 1, "New")
        .when(order_count.between(2, 5), "Regular")
        .otherwise("VIP")
    )
