"""Plans that extract from the registered APIs, and flatten and audit their responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martloom.models import content
from martloom.operators.nested import union_all
from martloom.plans.lineage import DEFAULT_RUN_TIME
from martloom.reports import content as content_reports
from martloom.reports import operations
from martloom.sources import rest
from martloom.sources.raw import read_raw
from martloom.sources.warehouse import Warehouse
from martloom.workflows import extract


def select_endpoints(
    spark: SparkSession, data_dir: str, endpoint: str = "posts", api: str | None = None
) -> DataFrame:
    """List the requests that a run would send for all enabled APIs, for one endpoint, and for one API.

    ``api`` defaults to the first disabled API, since a disabled API runs only when selected by name.
    """
    sources = read_raw(spark, data_dir, "api_sources")
    first_disabled = sources.filter(~rest.is_enabled()).agg(F.min("source")).scalar()
    selections = {
        "all": rest.select_requests(sources),
        "by_endpoint": rest.select_requests(sources, endpoint=endpoint),
        "by_api": rest.select_requests(
            sources, api=first_disabled if api is None else api
        ),
    }
    output_columns = ["source", "endpoint", "url", "method", "auth_header"]
    return union_all(
        requests.select(lit(name).alias("selection"), *output_columns)
        for name, requests in selections.items()
    )


def extract_api_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    api: str | None = None,
    endpoint: str | None = None,
    transport: rest.Transport | None = None,
) -> DataFrame:
    """Call the enabled endpoints and write one envelope per successful response.

    Recorded responses are replayed unless a ``transport`` such as ``http_transport()`` is provided.
    """
    transport = transport or rest.recorded_transport(
        read_raw(spark, data_dir, "api_responses")
    )
    sources = read_raw(spark, data_dir, "api_sources")
    return extract.extract_apis(
        Warehouse(spark, warehouse_root), sources, transport, api, endpoint
    )


def wrap_envelopes(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Archive every successful response as a JSON envelope with source metadata."""
    responses = read_raw(spark, data_dir, "api_responses")
    return extract.archive_responses(Warehouse(spark, warehouse_root), responses)


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed calls per day and source, with totals."""
    return rest.summarize_attempts(read_raw(spark, data_dir, "api_responses"))


def api_rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source's recorded calls against its per-minute rate limit."""
    sources = read_raw(spark, data_dir, "api_sources")
    return operations.rate_limit_audit(
        sources, read_raw(spark, data_dir, "api_responses")
    )


def api_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's latency and how often it times out or throttles requests."""
    return operations.response_times(read_raw(spark, data_dir, "api_responses"))


def endpoint_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the age of each enabled endpoint's last successful response, and whether it has failed since."""
    sources = read_raw(spark, data_dir, "api_sources")
    responses = read_raw(spark, data_dir, "api_responses")
    return operations.endpoint_freshness(sources, responses, run_time)


def unwrap_api_posts(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Overwrite ``raw_api_posts`` with one row per post in each source's current response."""
    posts = content.posts(read_raw(spark, data_dir, "api_responses"))
    return Warehouse(spark, warehouse_root).replace("raw_api_posts", posts)


def unwrap_api_users(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Overwrite ``raw_api_users`` with one flattened row per user in each source's current response."""
    users = content.users(read_raw(spark, data_dir, "api_responses"))
    return Warehouse(spark, warehouse_root).replace("raw_api_users", users)


def posts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts per source and author, including authors with no matching user record."""
    responses = read_raw(spark, data_dir, "api_responses")
    return content_reports.posts_per_author(
        content.posts(responses), content.users(responses)
    )
