"""Public transport models that transform polled departure boards into one row per departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, isnull, lit, to_date, when

from martloom.functions import bands
from martloom.functions.temporal import minutes_between
from martloom.models.content import get_current_records
from martloom.operators.joins import lookup_join, lookup_join_by_row_count
from martloom.operators.nested import zip_unnest
from martloom.operators.quality import all_not_null
from martloom.operators.skew import reduce_by_key
from martloom.operators.versions import flag_first_per_key, latest_per_key
from martloom.session import materialize

# The transport modes that operators report.
TRANSPORT_MODES = ("METRO", "BUS", "TRAIN", "TRAM", "FERRY")

LINE_KEY = ["source", "line_id"]
DEPARTURE_KEY = ["journey_id", "stop_point_id", "scheduled"]
POLL_ORDER = ("extracted_at", "fetch_id")
OBSERVATION_ORDER = (*POLL_ORDER, "position")
SITE_WEATHER_COLUMNS = ("temperature_max_c", "precipitation_mm", "wind_speed_max_kmh")

LINE_SCHEMA = (
    "id bigint, designation string, transport_mode string, group_of_lines string"
)
OBSERVATION_FIELDS = {
    "journey_id": "journey.id",
    "stop_point_id": "stop_point.id",
    "stop_name": "stop_point.name",
    "line_id": "line.id",
    "line_designation": "line.designation",
    "transport_mode": "line.transport_mode",
    "direction_code": "direction_code",
    "destination": "destination",
    "state": "state",
    "scheduled": "scheduled",
    "expected": "expected",
}


def stage_lines(responses: DataFrame) -> DataFrame:
    """Stage each operator's current line catalog, categorizing unrecognized modes as ``OTHER``."""
    mode = col("record.transport_mode")
    return get_current_records(responses, "lines", LINE_SCHEMA).select(
        "source",
        "position",
        col("record.id").alias("line_id"),
        "record.designation",
        mode,
        "record.group_of_lines",
        when(mode.isin(*TRANSPORT_MODES), mode)
        .otherwise("OTHER")
        .alias("mode_category"),
    )


def delay_minutes() -> Column:
    """Return expected minus scheduled time in minutes: negative if early, null if either is null."""
    return minutes_between(col("scheduled"), col("expected"))


def stage_observations(polls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode polls into one row per departure board entry, with its delay and any ``passthrough_columns``."""
    poll_columns = {
        name: name
        for name in ("fetch_id", "site_id", "extracted_at", *passthrough_columns)
    }
    array_paths = {
        name: f"data.departures.{path}" for name, path in OBSERVATION_FIELDS.items()
    }
    return zip_unnest(polls, poll_columns, array_paths, length_of="journey_id").select(
        "fetch_id",
        "position",
        "site_id",
        "extracted_at",
        *OBSERVATION_FIELDS,
        delay_minutes().alias("delay_minutes"),
        *passthrough_columns,
    )


def last_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest observation of each departure, keyed by journey, stop point and scheduled time."""
    return latest_per_key(
        sightings.filter(all_not_null(DEPARTURE_KEY)), DEPARTURE_KEY, OBSERVATION_ORDER
    )


def transit_departures(sightings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the transit mart from each departure's latest observation, categorized by delay and time of day.

    Boards compress so well that one file split holds millions of observations, so rows are counted first to size the tasks.
    """
    delay = col("delay_minutes")
    detail_columns = [name for name in OBSERVATION_FIELDS if name not in DEPARTURE_KEY]
    return reduce_by_key(sightings, DEPARTURE_KEY, last_sightings).select(
        *DEPARTURE_KEY,
        "site_id",
        *detail_columns,
        delay,
        coalesce(delay > bands.ON_TIME_MINUTES, lit(False)).alias("is_delayed"),
        bands.delay_category(delay).alias("delay_category"),
        bands.time_of_day(hour("scheduled")).alias("time_of_day"),
        *passthrough_columns,
    )


def with_weather(
    departures: DataFrame,
    sightings: DataFrame,
    sites: DataFrame,
    place_weather: DataFrame,
) -> DataFrame:
    """Enrich departures with the weather for their site and scheduled date, plus a ``has_weather`` flag.

    Hot keys are detected from the underlying ``sightings``, which only requires scanning a few columns.
    """
    site_weather = lookup_join(sites, place_weather, ["place_id"], "inner").select(
        "site_id",
        col("forecast_date").alias("_day"),
        lit(True).alias("has_weather"),
        *SITE_WEATHER_COLUMNS,
    )
    dated_departures, dated_observations = (
        df.withColumn("_day", to_date("scheduled")) for df in (departures, sightings)
    )
    joined = lookup_join_by_row_count(
        dated_departures,
        site_weather,
        ["site_id", "_day"],
        salt_by=DEPARTURE_KEY,
        hot=dated_observations,
    )
    return joined.withColumn("has_weather", col("has_weather").isNotNull()).drop("_day")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each staged line, or null for the first valid row per operator and line id."""
    sort_keys = [col("reason").isNotNull(), "position"]
    flagged = flag_first_per_key(
        materialize(lines.withColumn("reason", _rejection_reason("line_id"))),
        LINE_KEY,
        sort_keys,
        "_wins",
    )
    return flagged.withColumn(
        "reason", coalesce("reason", when(~col("_wins"), "repeated_id"))
    ).drop("_wins")


def validate_observations(sightings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for a missing departure key, missing line id or unknown mode; null otherwise."""
    return sightings.withColumn("reason", _rejection_reason(*DEPARTURE_KEY, "line_id"))


def _rejection_reason(*required_columns: str) -> Column:
    return coalesce(
        *[when(isnull(name), f"missing_{name}") for name in required_columns],
        when(~col("transport_mode").isin(*TRANSPORT_MODES), "unknown_mode"),
    )
