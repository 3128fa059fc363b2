"""Build, test and publish the transit tables from the raw feeds.

All tables are written and tested in a single transaction, so a failed or interrupted run
leaves the published tables unchanged and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from martloom.models import transit, weather
from martloom.models.suites import SUITES
from martloom.operators.joins import lookup_join
from martloom.operators.nested import union_all
from martloom.sources.warehouse import Snapshot, Transaction, Warehouse
from martloom.workflows.outcomes import (
    STEP_ERRORS,
    ChecksFailed,
    Step,
    format_error,
    log_steps,
    require_passed,
    run_checks,
)

JOB = "transit_refresh"
MART_TABLE = "transit_departures"
LINES = "lines_clean"
REJECTED_LINES = "lines_rejected"
REJECTED_SIGHTINGS = "sightings_rejected"

RawTableReader = Callable[[str], DataFrame]


def refresh_transit(
    warehouse: Warehouse, raw: RawTableReader, run_time: datetime
) -> Snapshot:
    """Quarantine invalid lines and observations, rebuild the weather-enriched mart, run checks and publish
    all four tables atomically. Each stage's outcome is written to the job log. Raises ``ChecksFailed``
    without publishing if a check fails."""
    steps = []
    try:
        with warehouse.transaction() as transaction:
            for stage, run_stage in STAGES.items():
                run_stage(transaction, raw, run_time)
                steps.append(Step(stage))
            stage = "publish"
            log_steps(transaction, JOB, run_time, [*steps, Step(stage)])
    except (ChecksFailed, *STEP_ERRORS) as error:
        with warehouse.transaction() as transaction:
            log_steps(
                transaction,
                JOB,
                run_time,
                [*steps, Step(stage, "failed", detail=format_error(error))],
            )
        raise
    return transaction


def describe_transit(snapshot: Snapshot) -> DataFrame:
    """Return each table's row count, plus the mart's delayed, catalog-matched and weather-matched counts."""
    flags = {
        "delayed": "is_delayed",
        "in_catalog": "in_catalog",
        "with_weather": "has_weather",
    }
    mart_metrics = [count_if(flag).alias(name) for name, flag in flags.items()]
    return union_all(
        snapshot.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            *(mart_metrics if table == MART_TABLE else []),
        )
        for table in (MART_TABLE, LINES, REJECTED_LINES, REJECTED_SIGHTINGS)
    )


def _validate_lines(
    transaction: Transaction, raw: RawTableReader, run_time: datetime
) -> None:
    lines_df = transit.stage_lines(raw("api_responses"))
    transaction.route(
        transit.validate_lines(lines_df),
        when(col("reason").isNull(), LINES).otherwise(REJECTED_LINES),
        {LINES: lines_df.columns, REJECTED_LINES: [*lines_df.columns, "reason"]},
    )


def _build_mart(
    transaction: Transaction, raw: RawTableReader, run_time: datetime
) -> None:
    observations_df = transit.validate_observations(
        transit.stage_observations(raw("departure_envelopes"), "source")
    )
    transaction.replace(
        REJECTED_SIGHTINGS, observations_df.filter(col("reason").isNotNull())
    )
    valid_df = observations_df.filter(col("reason").isNull())
    catalog_df = transaction.read(LINES).select(
        *transit.LINE_KEY, lit(True).alias("in_catalog")
    )
    departures_df = transit.transit_departures(valid_df, "source")
    joined_df = lookup_join(
        departures_df,
        catalog_df,
        transit.LINE_KEY,
        salt_by=transit.DEPARTURE_KEY,
        hot=valid_df,
    )
    daily_weather_df = weather.build_weather_mart(
        weather.daily_readings(raw("forecast_envelopes")), run_time
    )
    mart_df = transit.with_weather(
        joined_df,
        valid_df,
        raw("transit_sites"),
        weather.place_weather(raw("places"), daily_weather_df),
    )
    in_catalog = col("in_catalog").isNotNull().alias("in_catalog")
    transaction.replace(
        MART_TABLE,
        mart_df.select(
            *departures_df.columns,
            in_catalog,
            "has_weather",
            *transit.SITE_WEATHER_COLUMNS,
        ),
    )


def _run_quality_checks(
    transaction: Transaction, raw: RawTableReader, run_time: datetime
) -> None:
    require_passed(
        run_checks(transaction.read(LINES), LINES, SUITES["lines_clean"]),
        run_checks(
            transaction.read(MART_TABLE), MART_TABLE, SUITES["departures_clean"]
        ),
    )


STAGES = {
    "screen lines": _validate_lines,
    "build departures": _build_mart,
    "test": _run_quality_checks,
}
