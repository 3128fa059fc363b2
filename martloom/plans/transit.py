"""Public transit reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.plans.lineage import Lineage
from martloom.reports import transit


def departures_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, lines and sites per transport mode."""
    return transit.departures_by_mode(Lineage(spark, data_dir).departures())


def line_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lines observed on departure boards with the operators' catalogs."""
    lineage = Lineage(spark, data_dir)
    return transit.catalog_coverage(lineage.departures(), lineage.stg_transit_lines())


def delay_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum delay per line."""
    return transit.delay_by_line(Lineage(spark, data_dir).departures())


def delay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure volume and punctuality per site for peak and off-peak hours."""
    return transit.delay_by_time_of_day(Lineage(spark, data_dir).departures())


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by transport mode and precipitation category."""
    return transit.delay_by_weather(Lineage(spark, data_dir).departures_with_weather())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of delay per transport mode and hour."""
    return transit.delay_percentiles(Lineage(spark, data_dir).departures())


def next_departures(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 3, 16, 8),
    count: int = 5,
) -> DataFrame:
    """Return the next ``count`` departures per stop point as of local time ``now``."""
    return transit.next_departures(Lineage(spark, data_dir).departures(), now, count)


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure frequency per line and stop point."""
    return transit.line_frequency(Lineage(spark, data_dir).departures())


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive, significantly delayed departures on each line."""
    return transit.disruption_episodes(Lineage(spark, data_dir).departures())


def site_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between sites and the delay accumulated en route."""
    return transit.travel_times(Lineage(spark, data_dir).departures())


def transit_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of sites linked by transit lines."""
    lineage = Lineage(spark, data_dir)
    return transit.find_connected_networks(
        lineage.sightings(), lineage.raw("transit_sites")
    )


def transit_hub_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's distance, in rides, from the hub (the most frequently polled site)."""
    lineage = Lineage(spark, data_dir)
    polls = lineage.raw("departure_envelopes")
    sites = lineage.raw("transit_sites")
    return transit.hub_distances(polls, lineage.sightings(), sites)
