"""Traffic, punctuality and network analyses over the transit mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    floor,
    lit,
    when,
)

from martloom.functions import bands
from martloom.functions.numbers import safe_divide, total
from martloom.functions.temporal import timestamp_ntz_literal, minutes_between
from martloom.operators import graph
from martloom.operators.joins import lookup_join
from martloom.operators.quality import all_not_null
from martloom.operators.quantiles import estimate_percentiles, median_of_histogram
from martloom.operators.sequences import (
    get_chunk_id,
    with_global_row_number,
    with_previous_row_chunked,
    with_previous_row,
    with_running_total,
)
from martloom.operators.versions import first_per_key, top_n_per_key
from martloom.session import checkpoint, materialize

# Departure boards look this many minutes ahead, so longer gaps cannot be measured reliably.
BOARD_HORIZON_MINUTES = 60


def departures_by_mode(departures: DataFrame) -> DataFrame:
    """Count departures, lines and sites per transport mode, with each mode's share of all departures."""
    line_site_counts = departures.groupBy(
        "transport_mode", "line_id", "site_id"
    ).count()
    mode_counts = checkpoint(
        line_site_counts.groupBy("transport_mode").agg(
            F.sum("count").alias("departures"),
            count_distinct("line_id").alias("line_count"),
            count_distinct("site_id").alias("site_count"),
        )
    )
    total_departures = mode_counts.agg(F.sum("departures")).scalar()
    return mode_counts.withColumn(
        "share", safe_divide(col("departures"), total_departures)
    )


def catalog_coverage(departures: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify every observed or cataloged line as ``matched``, ``not_in_catalog`` or ``never_seen``.

    ``catalog_mode`` comes from the line's first catalog entry. Departures with a different mode are
    counted in ``other_mode_departures``.
    """
    has_line_id = col("line_id").isNotNull()
    count = col("count")
    observed_lines = (
        departures.filter(has_line_id).groupBy("line_id", "transport_mode").count()
    )
    catalog_lines = first_per_key(
        lines.filter(has_line_id), ["line_id"], ["source", "position"]
    ).select("line_id", "source", col("transport_mode").alias("catalog_mode"))
    is_mode_mismatch = col("transport_mode") != col("catalog_mode")
    status = (
        when(F.count("source") == 0, "not_in_catalog")
        .when(F.count(count) == 0, "never_seen")
        .otherwise("matched")
    )
    return (
        observed_lines.join(catalog_lines, "line_id", "full")
        .groupBy("line_id", "catalog_mode")
        .agg(
            total(count).alias("departures"),
            total(when(is_mode_mismatch, count)).alias("other_mode_departures"),
            status.alias("status"),
        )
    )


def delay_by_line(departures: DataFrame) -> DataFrame:
    """Compute departure counts and the mean, exact median and maximum delay per line.

    The median is computed from a histogram of departure counts per delay, so no task has to hold
    all of a line's departures.
    """
    delay = col("delay_minutes")
    count = col("count")
    measured_count = when(delay.isNotNull(), count).otherwise(0)
    histogram = departures.groupBy("line_id", delay).count()
    delay_bucket = floor(delay * 10)
    cumulative = with_running_total(
        histogram, ["line_id"], "delay_minutes", delay_bucket, measured_count
    )
    return cumulative.groupBy("line_id").agg(
        F.sum(count).alias("departures"),
        F.sum(measured_count).alias("measured"),
        F.sum(when(delay > bands.ON_TIME_MINUTES, count).otherwise(0)).alias("delayed"),
        safe_divide(F.sum(delay * count), F.sum(measured_count)).alias(
            "avg_delay_minutes"
        ),
        median_of_histogram(delay).alias("median_delay_minutes"),
        F.max(delay).alias("max_delay_minutes"),
    )


def delay_by_time_of_day(departures: DataFrame) -> DataFrame:
    """Summarize traffic and punctuality per site and time of day (rush hours, midday and night)."""
    return departures.groupBy("site_id", "time_of_day").agg(
        F.count("*").alias("departures"),
        *[
            count_if(col("delay_category") == name).alias(name)
            for name in bands.DELAY_BUCKETS.labels
        ],
        avg("delay_minutes").alias("avg_delay_minutes"),
    )


def delay_by_weather(departures_with_weather: DataFrame) -> DataFrame:
    """Summarize delays per transport mode and precipitation category."""
    category = bands.precipitation_category(col("precipitation_mm"))
    return (
        _filter_known_delays(departures_with_weather)
        .filter("has_weather")
        .groupBy("transport_mode", category.alias("precipitation_category"))
        .agg(
            F.count("*").alias("departures"),
            count_if("is_delayed").alias("delayed"),
            avg("delay_minutes").alias("avg_delay_minutes"),
        )
    )


def delay_percentiles(departures: DataFrame) -> DataFrame:
    """Estimate the median and tail delay percentiles per transport mode and hour of day."""
    hour = F.hour("scheduled").cast("bigint").alias("scheduled_hour")
    return estimate_percentiles(
        _filter_known_delays(departures),
        ["transport_mode", hour],
        "delay_minutes",
        "departures",
    )


def next_departures(departures: DataFrame, now: datetime, count: int = 5) -> DataFrame:
    """Return the next ``count`` departures per stop point at or after the local time ``now``."""
    departure_time = col("departure_time")
    upcoming = departures.withColumn(
        "departure_time", coalesce("expected", "scheduled")
    ).filter(departure_time >= timestamp_ntz_literal(now))
    order_cols = ["departure_time", "scheduled", "journey_id"]
    return top_n_per_key(
        upcoming, ["stop_point_id"], order_cols, count, "position"
    ).select(
        "stop_point_id",
        "position",
        "journey_id",
        "scheduled",
        departure_time,
        minutes_between(timestamp_ntz_literal(now), departure_time).alias(
            "minutes_until"
        ),
        "line_designation",
        "destination",
        "state",
    )


def line_frequency(departures: DataFrame) -> DataFrame:
    """Compute departure counts and headways per line, stop point and direction."""
    service_key = ["line_id", "stop_point_id", "direction_code"]
    schedule = departures.filter(col("line_id").isNotNull()).select(
        *service_key, "scheduled", "journey_id"
    )
    lagged = with_previous_row(
        schedule, service_key, ["scheduled", "journey_id"], ["scheduled"]
    )
    gap_minutes = _minutes_since_previous("scheduled")
    headway = when(gap_minutes <= BOARD_HORIZON_MINUTES, gap_minutes)
    return lagged.groupBy(*service_key).agg(
        F.count("*").alias("departures"),
        F.count(headway).alias("gaps"),
        avg(headway).alias("avg_gap_minutes"),
        F.max(headway).alias("max_gap_minutes"),
    )


def disruption_episodes(departures: DataFrame, min_departures: int = 3) -> DataFrame:
    """Find runs of at least ``min_departures`` consecutive significantly delayed departures per line.

    A run ends at a departure without significant delay or at a gap beyond the board horizon. This is
    a gaps-and-islands approach: departures are numbered before filtering to the delayed ones, so a
    skipped row number marks an intervening departure without significant delay.
    """
    line_key = ["line_id"]
    order_cols = ["scheduled", "journey_id", "stop_point_id"]
    valid_departures = departures.filter(all_not_null(["line_id", "delay_minutes"]))
    numbered = with_global_row_number(
        valid_departures.select(*line_key, *order_cols, "delay_minutes"),
        [*line_key, *order_cols],
        "number",
    )
    delayed = numbered.filter(col("delay_minutes") > bands.SLIGHT_DELAY_MINUTES)
    continues_run = _minutes_since_previous("scheduled") <= BOARD_HORIZON_MINUTES
    with_start_flags = with_previous_row_chunked(
        delayed, line_key, "number", ["scheduled"]
    ).withColumn("starts", when(continues_run, 0).otherwise(1))
    chunk_id = get_chunk_id(col("number"))
    runs = with_running_total(
        with_start_flags, line_key, "number", chunk_id, col("starts")
    )
    episodes = checkpoint(
        runs.groupBy(*line_key, col("running_total").alias("run"))
        .agg(
            F.min("number").alias("number"),
            F.min("scheduled").alias("started_at"),
            F.max("scheduled").alias("ended_at"),
            F.count("*").alias("departures"),
            count_distinct("stop_point_id").alias("stop_points"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
        .filter(col("departures") >= min_departures)
    )
    return with_running_total(episodes, line_key, "number", chunk_id, lit(1)).select(
        *line_key,
        col("running_total").alias("episode_no"),
        "started_at",
        "ended_at",
        "departures",
        "stop_points",
        "max_delay_minutes",
    )


def travel_times(departures: DataFrame) -> DataFrame:
    """Compute the average scheduled and expected travel time, and the maximum added delay, for each
    pair of consecutive sites on a journey."""
    lag_cols = ["site_id", "scheduled", "expected"]
    stops = _filter_known_delays(departures).select(
        "journey_id", "stop_point_id", *lag_cols
    )
    legs = with_previous_row(
        stops, ["journey_id"], ["scheduled", "stop_point_id"], lag_cols
    ).filter(col("previous.site_id") != col("site_id"))
    scheduled_minutes = _minutes_since_previous("scheduled")
    expected_minutes = _minutes_since_previous("expected")
    return legs.groupBy(
        col("previous.site_id").alias("from_site_id"),
        col("site_id").alias("to_site_id"),
    ).agg(
        F.count("*").alias("legs"),
        avg(scheduled_minutes).alias("avg_scheduled_minutes"),
        avg(expected_minutes).alias("avg_expected_minutes"),
        F.max(expected_minutes - scheduled_minutes).alias("max_added_delay_minutes"),
    )


def find_connected_networks(sightings: DataFrame, sites: DataFrame) -> DataFrame:
    """Group sites into connected components via shared lines, using the smallest site id as ``network_id``."""
    components = graph.connected_components(
        _get_site_line_memberships(sightings, sites)
    )
    site_components = sites.join(
        components.withColumnRenamed("node", "site_id"), "site_id", "left"
    ).select("site_id", coalesce("component", "site_id").alias("component"))
    component_sizes = site_components.groupBy("component").agg(
        F.min("site_id").alias("network_id"), F.count("*").alias("network_sites")
    )
    return lookup_join(
        site_components, materialize(component_sizes), ["component"], "inner"
    ).drop("component")


def hub_distances(
    polls: DataFrame, sightings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the minimum number of rides from the most polled site to each site, or null if unreachable."""
    most_polled_site = (
        polls.groupBy("site_id")
        .agg(count_distinct("fetch_id").alias("polls"))
        .join(sites.select("site_id"), "site_id", "right")
        .orderBy(desc_nulls_last("polls"), "site_id")
        .first()
    )
    hub_id = lit(most_polled_site["site_id"] if most_polled_site else None).cast(
        "bigint"
    )
    start_nodes = sites.filter(col("site_id") == hub_id).select(
        col("site_id").alias("node")
    )
    rides = graph.hop_counts(
        _get_site_line_memberships(sightings, sites), start_nodes
    ).toDF("site_id", "rides")
    return sites.join(rides, "site_id", "left").select(
        "site_id", hub_id.alias("hub_site_id"), "rides"
    )


def _get_site_line_memberships(sightings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct (site, line) pairs observed at known sites, as graph memberships."""
    site_lines = (
        sightings.filter(col("line_id").isNotNull())
        .select("site_id", "line_id")
        .distinct()
    )
    known_site_lines = lookup_join(
        site_lines, sites.select("site_id"), ["site_id"], "semi"
    )
    return materialize(known_site_lines.toDF("node", "group"))


def _filter_known_delays(departures: DataFrame) -> DataFrame:
    return departures.filter(col("delay_minutes").isNotNull())


def _minutes_since_previous(time_col: str) -> Column:
    return minutes_between(col("previous")[time_col], col(time_col))
