"""Declared schemas and readers for the raw tables.

Each table is stored in a data folder as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martloom.sources.storage import escape_glob

ORDER_FIELDS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "date",
    "product_name": "string",
    "quantity": "bigint",
    "unit_price": "decimal(18,2)",
    "status": "string",
}
CUSTOMER_FIELDS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "email": "string",
    "city": "string",
    "country": "string",
    "created_at": "timestamp_ntz",
}
PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "double",
    "cost_price": "double",
    "supplier": "string",
}
ORDER_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    for fields in (ORDER_FIELDS, CUSTOMER_FIELDS, PRODUCT_FIELDS)
)

_PROVENANCE_SCHEMA = "extracted_at timestamp_ntz, source string, endpoint string, url string, record_count bigint"

FORECAST_PAYLOAD = """struct<
    latitude: double, longitude: double, generationtime_ms: double, utc_offset_seconds: bigint,
    timezone: string, timezone_abbreviation: string, elevation: double,
    hourly_units: struct<
        time: string, temperature_2m: string, precipitation: string, wind_speed_10m: string,
        relative_humidity_2m: string>,
    hourly: struct<
        time: array<string>, temperature_2m: array<double>, precipitation: array<double>,
        wind_speed_10m: array<double>, relative_humidity_2m: array<bigint>>,
    daily_units: struct<
        time: string, temperature_2m_max: string, temperature_2m_min: string,
        precipitation_sum: string, wind_speed_10m_max: string>,
    daily: struct<
        time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>,
        precipitation_sum: array<double>, wind_speed_10m_max: array<double>>>"""

DEPARTURES_PAYLOAD = """struct<departures: array<struct<
    direction: string, direction_code: bigint, via: string, destination: string, state: string,
    scheduled: timestamp_ntz, expected: timestamp_ntz, display: string,
    journey: struct<id: bigint, state: string>,
    stop_point: struct<id: bigint, name: string, designation: string>,
    line: struct<
        id: bigint, designation: string, transport_mode: string, group_of_lines: string>>>>"""

RAW_SCHEMAS = {
    "raw_orders": f"{ORDER_SCHEMA}, ingested_at timestamp_ntz",
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_products": PRODUCT_SCHEMA,
    "places": "place_id bigint, city string, country string, latitude double, longitude double",
    "forecast_envelopes": f"fetch_id bigint, {_PROVENANCE_SCHEMA}, data {FORECAST_PAYLOAD}",
    "transit_sites": "site_id bigint, site_name string, place_id bigint",
    "departure_envelopes": (
        f"fetch_id bigint, site_id bigint, {_PROVENANCE_SCHEMA}, data {DEPARTURES_PAYLOAD}"
    ),
    "api_sources": """
        source string, enabled boolean, base_url string, auth_type string, auth_env_var string,
        requests_per_minute bigint,
        endpoints array<struct<
            name: string, path: string, method: string,
            params: array<struct<key: string, value: string>>, output_file: string>>""",
    "api_responses": """
        fetch_id bigint, source string, endpoint string, url string, fetched_at timestamp_ntz,
        http_status bigint, elapsed_ms bigint, body string""",
    "landing_files": """
        file_id bigint, folder string, file_name string, landed_at timestamp_ntz, content string""",
    "storage_objects": """
        name string, store string, container string, size bigint, modified timestamp_ntz""",
    "run_log": "line_id bigint, log_name string, line string",
}

MAX_FILES_FOR_PRUNING = 5_000


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, so no data is scanned until a query runs."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(
        f"{escape_glob(data_dir)}/{table}.parquet"
    )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that picks up every file regardless of modification time.

    By default, Spark silently skips files more than a week older than the newest file it has seen,
    which would drop backfilled or restored files.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly arriving files."""
    reader = file_stream_reader(spark, RAW_SCHEMAS[table], files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}")


def source_file(df: DataFrame) -> Column | None:
    """Return the source file name column, or None unless ``df`` is a file scan with only filters and projections."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    # After a join or deduplication, a row's source file can differ between evaluations.
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        return df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return None


def prune_files(df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Restrict a filtered scan to the files with matching rows, if there are at most ``MAX_FILES_FOR_PRUNING``.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so every pass over the latest loads
    would scan the full history. Finding the matching files first reads only the filter column. Callers that
    already have the distinct ``source_file`` values can pass them as the single-column DataFrame ``files``.
    """
    file_name = source_file(df)
    if file_name is None:
        return df
    files = df.select(file_name).distinct() if files is None else files
    matching_names = [row[0] for row in files.take(MAX_FILES_FOR_PRUNING + 1)]
    return (
        df.filter(file_name.isin(matching_names))
        if len(matching_names) <= MAX_FILES_FOR_PRUNING
        else df
    )
