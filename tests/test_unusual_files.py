"""Tests that valid edge-case input files are parsed without losing records or fields. All data is synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest
from martloom.session import create_small_dataframe
from martloom.sources import json_schemas
from tests.awkward_tables import make_delivery
from tests.support import assert_rows_equal, create_raw_df

DEEPLY_NESTED_JSON = "[" * 1_100 + "]" * 1_100
HEADER = "order_id,customer_id,order_date,quantity,unit_price,status\n"


def make_order_delivery(
    file_id: int,
    records: str | None,
    folder: str = "a",
    day: int = 1,
    header: str = HEADER,
) -> tuple:
    return make_delivery(
        file_id,
        "orders.csv",
        records and header + records,
        f"2026-03-{day:02}T08:00",
        folder,
    )


def test_preserves_fields_of_documents_rejected_by_variant_parser(spark):
    payloads = [
        '{"a": 1, "a": 2, "b": [3, 4.5]}',
        f'{{"long": "{"x" * 20_000_001}"}}',
        f'{{"deep": {DEEPLY_NESTED_JSON}, "c": true}}',
    ]
    files_df = create_raw_df(
        spark,
        "landing_files",
        [make_delivery(n, "a.json", payload) for n, payload in enumerate(payloads)],
    )
    documents_df = json_schemas.combine_json_documents(
        files_df, create_raw_df(spark, "api_responses", [])
    )
    schema_rows = (
        json_schemas.infer_schemas(documents_df).orderBy("document_id").collect()
    )
    assert [row.document_schema for row in schema_rows[:2]] == [
        "STRUCT<a: BIGINT, b: ARRAY<DOUBLE>>",
        "STRUCT<long: STRING>",
    ]
    assert schema_rows[2].document_schema.startswith(
        "STRUCT<c: BOOLEAN, deep: ARRAY<ARRAY<"
    )

    parsed_df = json_schemas.parse_with_inferred_schema(
        create_small_dataframe(spark, zip(payloads[:2]), "v string"), "v"
    )
    assert_rows_equal(
        parsed_df.selectExpr("v.a", "v.b[1]", "length(v.long)"),
        [(2, 4.5, None), (None, None, 20_000_001)],
    )
