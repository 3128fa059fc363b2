"""Test file ingestion against hand-computed results and Python's csv and json modules."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, from_json, to_json

from martloom.plans import deliveries as plans
from martloom.session import create_small_dataframe
from martloom.sources import json_schemas
from martloom.sources.raw import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, read_raw
from martloom.workflows.deliveries import load_deliveries
from tests.awkward_tables import make_delivery
from tests.support import (
    assert_rows_equal,
    create_raw_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

NOW = datetime(2026, 4, 1, 6)
NULL_FIELDS = (None,) * 7


def test_each_file_gets_first_matching_outcome(spark, awkward_dir):
    actual = {
        row[0]: row[1:]
        for row in plans.ingest_delivered_files(spark, awkward_dir).collect()
    }
    expected = {
        "unsupported": [14, 15],
        "missing": [13, 29],
        "malformed": [7, 9, 18, 19, 25],
        "empty": [3, 11, 12, 20, 21],
    }
    for outcome, file_ids in expected.items():
        assert (
            sorted(key for key, row in actual.items() if row[1:] == (outcome, None))
            == file_ids
        )
    assert actual[7][0] == "raw_web_orders_eu.v2"
    assert [actual[key][2] for key in (1, 2, 16, 17, 22, 30)] == [1, 2, 2, 3, 1, 426]


def test_order_records_are_cast_or_quarantined(spark, awkward_dir, warehouse):
    valid = [
        (
            1,
            1,
            2,
            date(2026, 3, 1),
            'Pot, "XL"\n\nred',
            3,
            Decimal("4.50"),
            "completed",
        ),
        (2, 7, *NULL_FIELDS[1:]),
        (2, -8, *NULL_FIELDS[2:], " x "),
        (5, 9, *NULL_FIELDS[1:]),
        (7, 3, *NULL_FIELDS[2:], "ok"),
        (8, *NULL_FIELDS),
        (9, 1, *NULL_FIELDS[2:], '12" wide'),
        (9, 2, *NULL_FIELDS[2:], "ab"),
        (9, 3, *NULL_FIELDS[2:], "fine"),
    ]
    quarantined = [(file_id, *NULL_FIELDS, "bad_value") for file_id in (4, 6, 8)]
    quarantined += [(file_id, *NULL_FIELDS, "malformed") for file_id in (7, 7, 7)]
    records = plans.load_order_files(spark, awkward_dir, warehouse.folder.root)
    assert_rows_equal(records, [*[(*row, None) for row in valid], *quarantined])
    assert_rows_equal(warehouse.read("delivered_orders"), valid)
    assert_rows_equal(warehouse.read("delivered_orders_quarantine"), quarantined)


def test_column_profiles_infer_narrowest_type(spark, awkward_dir):
    profiles = plans.profile_csv_columns(spark, awkward_dir).filter(
        "file_id IN (2, 7, 10, 11, 12)"
    )
    assert collect_sorted_rows(profiles) == [
        (2, 1, "status", "string", 2, 1),
        (2, 2, "order_id", "bigint", 2, 0),
        (2, 3, "gift", "boolean", 2, 0),
        (10, 1, "n", "double", 2, 0),
        (10, 2, "blank", "string", 2, 2),
        (10, 3, "", "string", 2, 2),
        (10, 4, "d", "string", 2, 1),
    ]


def test_schema_drift_skips_deliveries_without_records(spark, awkward_dir, as_if_large):
    changes = collect_sorted_rows(plans.check_schema_drift(spark, awkward_dir))
    assert {(row[0], row[2]) for row in changes} == {(1, 5), (2, 1), (4, 2)}
    assert [row[1:] for row in changes if row[0] == 4] == [
        ("gift", 2, "removed", "boolean", None),
        ("order_id", 2, "retyped", "bigint", "double"),
        ("status", 2, "removed", "string", None),
    ]


def test_envelope_files_are_stored_with_payload(spark, awkward_dir, warehouse):
    assert collect_sorted_rows(
        plans.ingest_json_envelopes(spark, awkward_dir, warehouse.folder.root)
    ) == [
        (21, False, *NULL_FIELDS),
        (22, True, datetime(2026, 3, 8, 2, 30, 0, 500000), "s", "e", "u", 2, 2, True),
        (23, True, None, "s", "e", "u", 2, 1, False),
        (24, True, None, "s", "e", "u", None, 0, False),
        (25, False, *NULL_FIELDS),
        (26, True, *NULL_FIELDS[2:], 1, False),
        (27, False, *NULL_FIELDS),
        (29, False, *NULL_FIELDS),
    ]
    assert collect_sorted_rows(
        warehouse.read("raw_envelopes"), "file_id", "payload"
    ) == [
        (22, '[{"id":1},null]'),
        (23, '"[1, 2]"'),
        (24, "[]"),
        (26, None),
    ]


def test_only_newer_valid_delivery_overwrites_stored_rows(spark, warehouse):
    def load(*files):
        load_deliveries(warehouse, create_raw_df(spark, "landing_files", files), NOW)
        return collect_sorted_rows(
            warehouse.read("delivered_rows"), "folder", "position", "record"
        )

    first = make_delivery(1, "a.csv", "x,y\n1,\n2,b\n", landed="2026-03-02")
    other = make_delivery(2, "a.json", '[{"x": 9}]', folder="other")
    stored = [
        ("other", 1, '{"x":9}'),
        ("shop", 1, '{"x":"1","y":null}'),
        ("shop", 2, '{"x":"2","y":"b"}'),
    ]
    assert load(first, other) == stored
    truncated = make_delivery(3, "a.csv", 'x\n"1', landed="2026-03-03")
    late_arriving = make_delivery(4, "a.csv", "x\n0\n", landed="2026-03-01")
    assert load(first, truncated, late_arriving) == stored
    newer = make_delivery(5, "A.json", '{"x": 3}', landed="2026-03-04")
    assert load(newer) == [stored[0], ("shop", 1, '{"x": 3}')]
    assert collect_sorted_rows(warehouse.read("delivery_audit"), "file_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_plans_handle_empty_input(spark, empty_dir):
    for plan in (
        plans.ingest_delivered_files,
        plans.load_order_files,
        plans.ingest_json_envelopes,
        plans.check_schema_drift,
        plans.infer_json_schemas,
    ):
        assert plan(spark, empty_dir).collect() == []


def test_inferred_schemas_are_valid_ddl(spark, awkward_dir):
    schemas = plans.infer_json_schemas(spark, awkward_dir).filter("origin = 'file'")
    actual = dict(schemas.select("document_id", "document_schema").collect())
    assert actual[16] == "ARRAY<STRUCT<a: DOUBLE, `b c`: STRUCT<`OBJECT<`: STRING>>>"
    assert (actual[17], actual[18], actual[19]) == ("ARRAY<VARIANT>", "BIGINT", None)


def test_dataset_schema_parses_all_documents_without_data_loss(spark, sample_dir):
    users = plans.infer_json_schemas(spark, sample_dir).filter(
        "dataset = 'users' AND readable"
    )
    source, schema, _ = (
        users.groupBy("source", "dataset_schema").count().sort(desc("count")).first()
    )
    assert "geo: STRUCT<lat: STRING, lng: STRING>" in schema
    responses = read_raw(spark, sample_dir, "api_responses").join(
        users.filter(col("source") == source).select(
            col("document_id").alias("fetch_id")
        ),
        "fetch_id",
    )
    for body, parsed in responses.select(
        "body", to_json(from_json("body", schema))
    ).collect():
        assert json.loads(parsed) == json.loads(body, object_hook=_drop_null_fields)


def test_json_column_is_parsed_with_inferred_schema(spark):
    rows = [(1, '{"n": 1}'), (2, '{"n": 2.5, "tags": ["x"]}'), (3, "{cut")]
    parsed = json_schemas.parse_with_inferred_schema(
        create_small_dataframe(spark, rows, "id int, v string"), "v"
    )
    assert collect_sorted_rows(parsed, "id", "v.n", "v.tags") == [
        (1, 1.0, None),
        (2, 2.5, ["x"]),
        (3, None, None),
    ]


def test_sample_profiles_and_schema_drift_match_csv_module(spark, sample_dir):
    profiles, changes, previous_by_path = [], [], {}
    for file_id, path, records in _read_csv_deliveries(sample_dir):
        if not records or any(
            row is None or len(row) != len(records[0]) for row in records
        ):
            continue
        types = {}
        for position, (name, *values) in enumerate(zip(*records), start=1):
            types.setdefault(name, _infer_type(values))
            profiles.append(
                (
                    file_id,
                    position,
                    name,
                    _infer_type(values),
                    len(values),
                    values.count(""),
                )
            )
        if len(records) > 1:
            old_id, old_types = previous_by_path.get(path, (None, types))
            for name in old_types.keys() | types.keys():
                if old_types.get(name) != types.get(name):
                    change = (
                        "added"
                        if name not in old_types
                        else "retyped" if name in types else "removed"
                    )
                    changes.append(
                        (
                            file_id,
                            name,
                            old_id,
                            change,
                            old_types.get(name),
                            types.get(name),
                        )
                    )
            previous_by_path[path] = file_id, types
    assert_rows_equal(plans.profile_csv_columns(spark, sample_dir), profiles)
    assert_rows_equal(plans.check_schema_drift(spark, sample_dir), changes)


@pytest.mark.parametrize(
    ("plan", "fields", "required"),
    [
        (plans.load_order_files, ORDER_FIELDS, "order_id"),
        (plans.load_customer_files, CUSTOMER_FIELDS, "customer_name"),
        (plans.load_product_files, PRODUCT_FIELDS, "product_id"),
    ],
)
def test_sample_records_match_csv_module(spark, sample_dir, plan, fields, required):
    expected = []
    for file_id, _, records in _read_csv_deliveries(sample_dir):
        header = records[0] if records else None
        for record in records[1:] if header and required in header else []:
            if record is None or len(record) != len(header):
                expected.append((file_id, *[None] * len(fields), "malformed"))
                continue
            raw_values = [
                record[header.index(name)] if name in header else "" for name in fields
            ]
            values = list(map(_try_cast, raw_values, fields.values()))
            cast_failed = any(
                text and value is None for text, value in zip(raw_values, values)
            )
            expected.append((file_id, *values, "bad_value" if cast_failed else None))
    assert expected
    assert_rows_equal(plan(spark, sample_dir), expected)


def test_sample_row_counts_match_csv_and_json_modules(spark, sample_dir):
    counts = {
        file_id: len(records) - 1
        for file_id, _, records in _read_csv_deliveries(sample_dir)
        if records
        and all(row is not None and len(row) == len(records[0]) for row in records)
    }
    json_files_sql = (
        "SELECT file_id, content FROM landing_files WHERE file_name ILIKE '%.json'"
    )
    for file_id, content in fetch_sql_rows(sample_dir, json_files_sql):
        document = _try_parse_json(content)
        lines = [
            _try_parse_json(line) for line in re.split(r"\r?\n", content or "") if line
        ]
        if isinstance(document, list | dict):
            counts[file_id] = len(document) if isinstance(document, list) else 1
        elif all(isinstance(line, dict) for line in lines):
            counts[file_id] = len(lines)
    loaded = plans.ingest_delivered_files(spark, sample_dir).filter(
        "outcome = 'loaded'"
    )
    assert_rows_equal(
        loaded.select("file_id", "row_count"),
        [item for item in counts.items() if item[1]],
    )


def test_sample_envelopes_match_json_module(spark, sample_dir):
    expected = []
    envelope_files_sql = (
        "SELECT file_id, content FROM landing_files WHERE file_name GLOB 'api_*.json'"
    )
    for file_id, content in fetch_sql_rows(sample_dir, envelope_files_sql):
        envelope = _try_parse_json(content)
        if not isinstance(envelope, dict):
            expected.append((file_id, False, *NULL_FIELDS))
            continue
        actual_count = (
            len(envelope["data"]) if isinstance(envelope.get("data"), list) else 1
        )
        metadata = [
            envelope.get(name) for name in ("source", "endpoint", "url", "record_count")
        ]
        extracted_at = _try_convert(
            datetime.fromisoformat, str(envelope.get("extracted_at"))[:-1]
        )
        expected.append(
            (
                file_id,
                True,
                extracted_at,
                *metadata,
                actual_count,
                metadata[-1] == actual_count,
            )
        )
    assert_rows_equal(plans.ingest_json_envelopes(spark, sample_dir), expected)


def _read_csv_deliveries(data_dir):
    """Yield (file_id, path, records) per CSV file in arrival order. On a parse error, records ends with None."""
    statement = """
        SELECT file_id, folder || '/' || file_name, content FROM landing_files
        WHERE file_name ILIKE '%.csv' AND content IS NOT NULL ORDER BY landed_at, file_id"""
    for file_id, path, content in fetch_sql_rows(data_dir, statement):
        records = []
        try:
            records.extend(
                csv.reader(io.StringIO(content.removeprefix("\N{BOM}")), strict=True)
            )
        except csv.Error:
            records.append(None)
        yield file_id, path, [record for record in records if record != []]


def _try_convert(convert, text, pattern=r"(?s).*"):
    try:
        return convert(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def _try_parse_json(text):
    return _try_convert(json.loads, text or "")


def _try_cast(text, data_type):
    convert, pattern = {
        "string": (str, r"(?s).+"),
        "boolean": (str, r"(?i)true|false"),
        "bigint": (int, r"-?\d{1,18}"),
        "double": (float, r"-?\d+(\.\d+)?"),
        "decimal(18,2)": (Decimal, r"-?\d+(\.\d\d?)?"),
        "date": (date.fromisoformat, r"\d{4}-\d\d-\d\d"),
        "timestamp_ntz": (
            datetime.fromisoformat,
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?",
        ),
    }[data_type]
    return _try_convert(convert, text, pattern)


def _infer_type(values):
    non_empty = [value for value in values if value]
    for data_type in ("boolean", "bigint", "double", "date"):
        if non_empty and all(
            _try_cast(value, data_type) is not None for value in non_empty
        ):
            return data_type
    return "string"


def _drop_null_fields(fields):
    return {name: value for name, value in fields.items() if value is not None}
