"""Call the registered APIs and land their responses as JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from martloom.functions import json_text
from martloom.functions.temporal import parse_utc_instant
from martloom.operators.versions import first_per_key
from martloom.session import materialize
from martloom.sources import rest
from martloom.sources.listing import read_texts, write_texts
from martloom.sources.warehouse import Warehouse
from martloom.workflows.outcomes import log_job_totals

CALLS_TABLE = "api_calls"
ARCHIVE_TABLE = "api_envelope_archive"
LANDED_TABLE = "landed_envelopes"
LANDING_RUN_KEY = "landed_envelopes.run"

# Matches an empty, "." or ".." segment, which could allow path traversal or two paths to the same file.
UNSAFE_PATH_SEGMENT_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


def extract_apis(
    warehouse: Warehouse,
    sources: DataFrame,
    transport: rest.Transport,
    api: str | None = None,
    endpoint: str | None = None,
) -> DataFrame:
    """Call each selected endpoint once and return one outcome row per call.

    Successful responses are upserted by endpoint into ``api_envelopes`` as JSON lines. All other
    endpoints keep their previous envelope. Responses are persisted before they are read, so
    actions on the result do not resend requests.
    """
    is_success = col("outcome") == "ok"
    requests_df = rest.select_requests(sources, api, endpoint)
    with warehouse.transaction() as transaction:
        calls_df = transaction.replace(
            CALLS_TABLE, rest.call_endpoints(requests_df, transport)
        )
        json_lines_df = rest.serialize_envelopes(
            rest.wrap_responses(calls_df.filter(is_success)), *rest.ENDPOINT_KEY
        )
        transaction.upsert(rest.ENVELOPES_TABLE, json_lines_df, rest.ENDPOINT_KEY)
    log_job_totals("extract", calls_df, is_success)
    return calls_df.select(
        *rest.ENDPOINT_KEY,
        "url",
        "method",
        "outcome",
        when(is_success, col("fetched_at")).alias("extracted_at"),
        when(is_success, json_text.record_count(col("body"))).alias("record_count"),
    )


def land_envelopes(
    warehouse: Warehouse,
    sources: DataFrame,
    transport: rest.Transport,
    root: str,
    api: str | None = None,
    endpoint: str | None = None,
) -> DataFrame:
    """Run ``extract_apis``, then write each envelope from the executors to its endpoint's
    ``output_file`` under ``root``. Returns each call's ``outcome``, which may also be ``bad_output_file`` or
    ``write_failed``. Any failure leaves the existing file unchanged.

    If endpoints share an output file, the last one by ``source``, then ``position``, takes precedence.
    The written files are read back and upserted into ``landed_envelopes``.
    """
    extract_apis(warehouse, sources, transport, api, endpoint)
    path = col("output_file")
    outcome = col("outcome")
    calls_df = warehouse.read(CALLS_TABLE).withColumn(
        "outcome",
        when(outcome != "ok", outcome)
        .when(isnull("url"), "no_response")
        .when(~path.rlike(UNSAFE_PATH_SEGMENT_PATTERN), outcome)
        .otherwise("bad_output_file"),
    )
    deduplicated_df = first_per_key(
        calls_df.filter(outcome == "ok"),
        ["output_file"],
        [desc("source"), desc("position")],
    )
    envelopes_df = rest.serialize_envelopes(
        rest.wrap_responses(deduplicated_df, "output_file"), "output_file"
    )
    write_results_df = write_texts(envelopes_df, root, path, col("value")).drop("value")
    with warehouse.transaction() as transaction:
        run_number = transaction.marks[LANDING_RUN_KEY] = (
            transaction.marks.get(LANDING_RUN_KEY, 0) + 1
        )
        files_df = read_texts(write_results_df.filter(isnull("error")), root, path)
        transaction.upsert(
            LANDED_TABLE, _parse_landed_envelopes(files_df, run_number), ["output_file"]
        )
    write_failed = (outcome == "ok") & isnotnull("error")
    results_df = calls_df.join(write_results_df, "output_file", "left").select(
        *rest.ENDPOINT_KEY,
        path,
        when(write_failed, "write_failed").otherwise(outcome).alias("outcome"),
    )
    log_job_totals("land", results_df, outcome == "ok")
    return results_df


def archive_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Archive and return successful responses as JSON envelopes, deduplicated by ``fetch_id``."""
    successful_df = responses.filter(rest.response_outcome() == "ok")
    deduplicated_df = first_per_key(successful_df, ["fetch_id"], ["fetched_at"])
    envelopes_df = materialize(rest.wrap_responses(deduplicated_df, "fetch_id"))
    with warehouse.transaction() as transaction:
        transaction.replace(
            ARCHIVE_TABLE, rest.serialize_envelopes(envelopes_df), "text"
        )
    return envelopes_df


def _parse_landed_envelopes(files: DataFrame, run_number: int) -> DataFrame:
    """Parse envelope metadata, keeping ``data`` as raw text to preserve numeric precision and duplicate keys."""
    metadata_json = concat(substring_index("content", ',"data":', 1), lit("}"))
    metadata_schema = "source string, endpoint string, url string, extracted_at string, record_count bigint"
    return (
        files.withColumn("fields", json_text.read_json(metadata_json, metadata_schema))
        .select(
            "output_file",
            lit(run_number).cast("bigint").alias("run_no"),
            "fields.*",
            regexp_extract("content", r'(?s),"data":(.*)\}\z', 1).alias("data"),
        )
        .withColumn("extracted_at", parse_utc_instant(col("extracted_at")))
    )
