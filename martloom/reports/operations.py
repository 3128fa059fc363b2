"""Operational health reports for the loaders and extractors."""

from __future__ import annotations

from datetime import datetime
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date, when

from martloom.functions.numbers import total, zero_fill
from martloom.functions.temporal import timestamp_ntz_literal, minutes_between
from martloom.operators.nested import union_all
from martloom.operators.sequences import count_trailing_events, with_previous_row
from martloom.sources import rest
from martloom.sources.deliveries import MIN_ROW_COUNT


def load_volume_changes(
    loads: DataFrame, min_rows: int = MIN_ROW_COUNT, factor: int = 2
) -> DataFrame:
    """Return loads with anomalous row counts, flagged as ``below_minimum``, or as a ``drop`` or ``jump``
    by more than ``factor`` relative to the same table's previous load."""
    order_cols = ["loaded_at", "file_name", "row_count"]
    row_count = col("row_count")
    previous_count = col("previous.row_count")
    flag = (
        when(row_count < min_rows, "below_minimum")
        .when(row_count * factor < previous_count, "drop")
        .when((previous_count > 0) & (row_count > previous_count * factor), "jump")
    )
    return (
        with_previous_row(
            loads.select("table_name", *order_cols),
            ["table_name"],
            order_cols,
            ["row_count"],
        )
        .select(
            "table_name",
            *order_cols,
            previous_count.alias("previous_rows"),
            flag.alias("flag"),
        )
        .filter(col("flag").isNotNull())
    )


def run_health(loads: DataFrame, events: DataFrame) -> DataFrame:
    """Count logged loads, empty loads, errors, builds and failed builds per day."""
    log_entries = union_all(
        [loads.select(col("loaded_at").alias("logged_at"), "row_count"), events]
    )
    return log_entries.groupBy(to_date("logged_at").alias("run_date")).agg(
        count("row_count").alias("loads"),
        count_if(col("row_count") == 0).alias("empty_loads"),
        count_if(col("message").startswith("ERROR ")).alias("errors"),
        count("failed_models").alias("builds"),
        count_if(col("failed_models") > 0).alias("failed_builds"),
    )


def response_times(responses: DataFrame) -> DataFrame:
    """Summarize calls, timeouts, throttled calls and response latency per endpoint."""
    status = col("http_status")
    latency_ms = when(status.isNotNull(), col("elapsed_ms"))
    calls = responses.select(
        "fetch_id", *rest.ENDPOINT_KEY, status, "elapsed_ms"
    ).distinct()
    return calls.groupBy(*rest.ENDPOINT_KEY).agg(
        count("*").alias("calls"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias("throttled"),
        avg(latency_ms).alias("avg_elapsed_ms"),
        F.max(latency_ms).alias("max_elapsed_ms"),
    )


def rate_limit_audit(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each rate-limited source's total calls, peak calls in any 60-second window, and the
    number of calls made while over the limit."""
    calls = responses.select("fetch_id", "source", "fetched_at").distinct()
    request_rate = col("trailing_events")
    calls_by_rate = (
        count_trailing_events(calls, ["source"], "fetched_at", 60)
        .groupBy("source", request_rate)
        .agg(F.sum("events").alias("calls"))
    )
    rate_limit = col("requests_per_minute")
    return (
        sources.filter(rate_limit.isNotNull())
        .join(calls_by_rate, "source", "left")
        .groupBy("source", rate_limit)
        .agg(
            total("calls").alias("calls"),
            zero_fill(F.max(request_rate)).alias("peak_per_minute"),
            total(when(request_rate > rate_limit, col("calls"))).alias(
                "calls_over_limit"
            ),
        )
    )


def endpoint_freshness(
    sources: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Return each enabled endpoint's last attempt, last success and hours since that success.

    A failed call leaves the previous envelope in place, so a broken endpoint is easily overlooked.
    ``state`` is ``never_called``, ``never_succeeded``, ``failing`` or ``current``.
    """
    fetched_at = col("fetched_at")
    last_attempt = col("last_attempt_at")
    last_success = col("last_success_at")
    history = responses.groupBy(*rest.ENDPOINT_KEY).agg(
        F.max(fetched_at).alias("last_attempt_at"),
        F.max(when(rest.response_outcome() == "ok", fetched_at)).alias(
            "last_success_at"
        ),
    )
    state = (
        when(last_attempt.isNull(), "never_called")
        .when(last_success.isNull(), "never_succeeded")
        .when(last_success < last_attempt, "failing")
        .otherwise("current")
    )
    endpoints = rest.select_requests(sources).select(*rest.ENDPOINT_KEY).distinct()
    return endpoints.join(history, rest.ENDPOINT_KEY, "left").withColumns(
        {
            "age_hours": minutes_between(last_success, timestamp_ntz_literal(now)) / 60,
            "state": state,
        }
    )
