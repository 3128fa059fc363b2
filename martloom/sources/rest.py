"""REST extraction as tables: the registry gives requests, a transport answers them, and good
answers are wrapped in envelopes that say where and when they came from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    grouping_id,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from martloom.functions import json_text
from martloom.functions.numbers import total
from martloom.functions.temporal import format_utc_instant
from martloom.operators.versions import latest_per_key

# Takes requests and gives each of them back with ``fetched_at``, ``http_status`` and ``body``.
Transport = Callable[[DataFrame], DataFrame]

SUPPORTED_METHODS = ("GET", "POST")
RESPONSE_ORDER = ("fetched_at", "fetch_id")
ENDPOINT_KEY = ["source", "endpoint"]
ENVELOPES_TABLE = "api_envelopes"

# For each kind of authentication: the header that carries the secret, and the text before it.
AUTH_HEADERS = {"bearer": ("Authorization", "Bearer "), "api_key": ("X-API-Key", "")}


def is_enabled() -> Column:
    """Whether a registry row is switched on; a missing setting means that it is not."""
    return col("enabled").eqNullSafe(True)


def select_requests(
    sources: DataFrame, api: str | Column | None = None, endpoint: str | None = None
) -> DataFrame:
    """One request per endpoint of every enabled API, or of the one named ``api``, enabled or not.

    ``endpoint`` narrows them to one endpoint name. A request names its secret but never holds it.
    """
    chosen = sources.filter(is_enabled() if api is None else col("source") == api)
    entry = col("entry")
    entries = chosen.select(
        "*", posexplode("endpoints").alias("position", "entry")
    ).filter(entry.isNotNull())
    if endpoint is not None:
        entries = entries.filter(entry["name"] == endpoint)
    auth = coalesce(
        *[
            when(col("auth_type") == kind, lit(list(how)))
            for kind, how in AUTH_HEADERS.items()
        ]
    )
    return entries.select(
        "source",
        entry["name"].alias("endpoint"),
        concat("base_url", entry["path"]).alias("url"),
        coalesce(entry["method"], lit("GET")).alias("method"),
        entry["params"].alias("params"),
        auth[0].alias("auth_header"),
        auth[1].alias("auth_prefix"),
        "auth_env_var",
        "requests_per_minute",
        "position",
        entry["output_file"].alias("output_file"),
    )


def recorded_transport(responses: DataFrame) -> Transport:
    """A transport that answers each request with the last recorded response of its endpoint."""
    latest = latest_per_key(responses, ENDPOINT_KEY, RESPONSE_ORDER)
    answers = latest.select(*ENDPOINT_KEY, "fetched_at", "http_status", "body")
    return lambda requests: requests.join(answers, ENDPOINT_KEY, "left")


def response_outcome() -> Column:
    """``no_response``, ``http_error``, ``bad_json`` or ``ok``, from ``http_status`` and ``body``."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status.between(400, 599), "http_error")
        .when(json_text.is_json(col("body")), "ok")
        .otherwise("bad_json")
    )


def call_endpoints(requests: DataFrame, transport: Transport) -> DataFrame:
    """Each request with its answer and ``outcome``. One with a ``bad_method`` is never sent.

    Every action on the result sends the requests again, so store it before using it.
    """
    supported = col("method").isin(*SUPPORTED_METHODS)
    answered = transport(requests.filter(supported)).withColumn(
        "outcome", response_outcome()
    )
    refused = requests.filter(~supported).withColumn("outcome", lit("bad_method"))
    return answered.unionByName(refused, allowMissingColumns=True).select(
        *ENDPOINT_KEY,
        "url",
        "method",
        "position",
        "output_file",
        "outcome",
        "fetched_at",
        "http_status",
        "body",
    )


def wrap_responses(successes: DataFrame, *keep: str) -> DataFrame:
    """The envelope of each successful response: its provenance, and its body as ``data``."""
    return successes.select(
        *keep,
        format_utc_instant(col("fetched_at")).alias("extracted_at"),
        *ENDPOINT_KEY,
        "url",
        json_text.record_count(col("body")).alias("record_count"),
        col("body").alias("data"),
    )


def serialize_envelopes(envelopes: DataFrame, *beside: str) -> DataFrame:
    """Envelopes as JSON lines in the column ``value``, with ``data`` nested and not quoted, after the
    columns to keep ``beside`` them."""
    fields = struct(
        *[name for name in envelopes.columns if name not in ("data", "output_file")]
    )
    return envelopes.select(
        *beside, json_text.nest_json(fields, "data", col("data")).alias("value")
    )


def summarize_attempts(responses: DataFrame) -> DataFrame:
    """Succeeded and failed attempts at three levels: per day and ``source``, per daily ``run``, and
    in ``total``. Copies of an attempt count once, and no body is shuffled."""
    attempts = responses.select(
        "fetch_id",
        to_date("fetched_at").alias("run_date"),
        "source",
        (response_outcome() == "ok").alias("ok"),
    ).distinct()
    level = element_at(
        lit(["source", "run", "", "total"]), grouping_id().cast("int") + 1
    )
    levels = attempts.rollup("run_date", "source").agg(
        level.alias("level"),
        count_if("ok").alias("succeeded"),
        count_if(~col("ok")).alias("failed"),
    )
    # A rollup of no rows has no total.
    empty_total = responses.sparkSession.range(1).select(lit("total").alias("level"))
    return (
        levels.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", "run_date", "source")
        .agg(total("succeeded").alias("succeeded"), total("failed").alias("failed"))
    )
