"""Content API models that parse JSON array responses into one typed row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from martloom.functions import json_text
from martloom.functions.text import parse_as
from martloom.operators.nested import with_materialized_column
from martloom.operators.versions import latest_per_key
from martloom.sources.rest import RESPONSE_ORDER

POST_SCHEMA = "id bigint, userId bigint, title string, body string"
USER_SCHEMA = """
    id bigint, name string, username string, email string,
    address struct<city: string, zipcode: string, geo: struct<lat: string, lng: string>>,
    company struct<name: string>"""


def get_current_records(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Explode each source's latest valid response from ``endpoint`` into ``record`` structs.

    A valid response has a status below 400 and a single JSON array as its body. It supersedes all earlier
    ones, even if empty. Elements are parsed individually, so a malformed one does not affect the others.
    """
    body = col("body")
    successful = responses.filter(
        (col("endpoint") == endpoint) & (col("http_status") < 400)
    )
    latest = latest_per_key(
        successful.filter(json_text.is_json_array(body)), ["source"], RESPONSE_ORDER
    )
    elements = latest.select(
        "source", "fetched_at", posexplode(json_text.json_elements(body))
    )
    return with_materialized_column(
        elements, "record", json_text.read_json(col("col"), schema)
    ).select(
        "source",
        (col("pos") + 1).cast("bigint").alias("position"),
        "record",
        "fetched_at",
    )


def posts(responses: DataFrame) -> DataFrame:
    """Return one row per post in each source's latest valid response."""
    return get_current_records(responses, "posts", POST_SCHEMA).select(
        "source",
        "position",
        col("record.id").alias("post_id"),
        col("record.userId").alias("user_id"),
        "record.title",
        "record.body",
        "fetched_at",
    )


def users(responses: DataFrame) -> DataFrame:
    """Return one flattened row per user in each source's latest valid response."""
    return get_current_records(responses, "users", USER_SCHEMA).select(
        "source",
        "position",
        col("record.id").alias("user_id"),
        "record.name",
        "record.username",
        "record.email",
        "record.address.city",
        "record.address.zipcode",
        parse_as(col("record.address.geo.lat"), "double").alias("latitude"),
        parse_as(col("record.address.geo.lng"), "double").alias("longitude"),
        col("record.company.name").alias("company_name"),
    )
