"""Test ingestion of files, seeds, database tables and logs."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from martloom.session import create_small_dataframe
from martloom.sources.files import (
    Dataset,
    find_datasets,
    find_seeds,
    read_dataset,
    write_dataset,
)
from tests.awkward_tables import TABLES
from tests.support import assert_rows_equal, collect_sorted_rows

NOW = datetime(2026, 4, 1, 6)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_write_read_round_trip_preserves_strings(spark, tmp_path, suffix):
    rows = [
        (1, ' a, "b"\nc '),
        (1, ' a, "b"\nc '),
        (2**40, "größe\\"),
        (None, None),
        (3, "#x"),
    ]
    path = str(tmp_path / f"notes [1].{suffix}")
    write_dataset(create_small_dataframe(spark, rows, "id bigint, note string"), path)
    assert_rows_equal(read_dataset(spark, path), rows)


def test_csv_types_are_inferred_and_options_honoured(spark, landing):
    (landing / "a.CSV").write_text(
        "id;net.price;day;seen;ok;zip;note\n"
        "1;2.5;2026-01-31;2026-03-08 02:30:00;TRUE;007;\n"
        "2;3;;2026-03-09;false;12;\n"
    )
    df = read_dataset(spark, str(landing / "a.CSV"), options={"delimiter": ";"})
    expected_types = [
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    assert df.first() == (
        1,
        2.5,
        date(2026, 1, 31),
        datetime(2026, 3, 8, 2, 30),
        True,
        "007",
        None,
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('\n{"a": 1}\n{"a": 2}\n', [1, 2]),
        (json.dumps({"a": 1}, indent=2), [1]),
        (json.dumps([{"a": 1}, {"a": 2}], indent=2), [1, 2]),
        (json.dumps([{"a": 1}, {"a": 2}]), [1, 2]),
        ("\N{BOM}" + json.dumps({"a": 1}, indent=2), [1]),
    ],
)
@pytest.mark.parametrize("name", ["a.json", "a [2].json"])
def test_json_layout_is_detected(spark, landing, name, content, expected):
    (landing / name).write_bytes(content.encode())
    assert [
        row[0] for row in collect_sorted_rows(read_dataset(spark, str(landing / name)))
    ] == expected


def test_concatenated_multiline_json_raises_instead_of_truncating(spark, landing):
    (landing / "a.json").write_text(json.dumps({"a": 1}, indent=2) * 2)
    with pytest.raises(ValueError, match="Neither JSON lines"):
        read_dataset(spark, str(landing / "a.json"))


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_csv_delimiter_detection_handles_bom_and_quoted_fields(
    spark, landing, delimiter
):
    content = '\N{BOM}id~"a,b;c|d"\r\n1~"x,y"\r\n'.replace("~", delimiter)
    (landing / "a.csv").write_bytes(content.encode())
    assert read_dataset(spark, str(landing / "a.csv")).first().asDict() == {
        "id": 1,
        "a,b;c|d": "x,y",
    }


def test_seed_table_name_matches_file_name(spark, landing):
    (landing / "rates.csv").write_text("rate\n1\n")
    assert [seed.table_name for seed in find_seeds(spark, str(landing))] == ["rates"]


@pytest.mark.parametrize(
    ("content", "columns"),
    [
        ("id,w|h|d\n1,2|3|4\n", ["id", "w|h|d"]),
        ("id;net, eur\n1;2\n2;3,5\n", ["id", "net, eur"]),
    ],
)
def test_csv_delimiter_detection_requires_consistent_columns_and_prefers_comma(
    spark, landing, content, columns
):
    (landing / "a.csv").write_text(content)
    assert read_dataset(spark, str(landing / "a.csv")).columns == columns


def test_csv_without_multiline_fields_is_split_across_partitions(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (landing / "a.csv").write_text("id,note\n" + '1,"a, b"\n' * 2_000)
    df = read_dataset(session, str(landing / "a.csv"), "id bigint, note string")
    assert (
        df.rdd.getNumPartitions() > 1
        and collect_sorted_rows(df) == [(1, "a, b")] * 2_000
    )


def test_json_layout_is_detected_per_file_in_directory(spark, landing):
    (landing / "a.json").mkdir()
    (landing / "a.json" / "lines 1%.json").write_text('{"a": 1}\n{"a": 2}\n')
    (landing / "a.json" / "indented.json").write_text(
        json.dumps({"a": 2.5, "b": "x"}, indent=2)
    )
    assert collect_sorted_rows(
        read_dataset(spark, str(landing / "a.json")), "a", "b"
    ) == [(1, None), (2, None), (2.5, "x")]
