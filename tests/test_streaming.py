"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import random
import shutil
import time
from pathlib import Path

import pytest
from martloom.plans.sql import load_statement
from martloom.sources.raw import RAW_SCHEMAS
from martloom.streaming.files import watch_folder
from tests.awkward_tables import ORDERS, TABLES
from tests.support import assert_rows_equal, collect_sorted_rows, write_rows

SECONDS_PER_YEAR = 365 * 86_400


def test_each_new_file_is_ingested_and_audited_once(warehouse, tmp_path):
    landing = tmp_path / "landing"

    def ingest_new_files():
        schema = RAW_SCHEMAS["raw_orders"]
        watch_folder(
            warehouse,
            str(landing),
            "orders",
            schema,
            policy="auto_ingest",
            interval=None,
            files_per_batch=1,
        )

    write_rows(landing / "first [1] 5%.parquet", "raw_orders", ORDERS[:25])
    ingest_new_files()
    write_rows(landing / "shop" / "late.parquet", "raw_orders", ORDERS[25:])
    os.utime(landing / "shop" / "late.parquet", (0, 86_400))
    write_rows(landing / "no rows.parquet", "raw_orders", [])
    ingest_new_files()
    write_rows(landing / "shop" / "_hidden + late.parquet", "raw_orders", ORDERS[:2])
    write_rows(landing / "_temporary" / "_unfinished.parquet", "raw_orders", ORDERS)
    (landing / "no bytes.parquet").touch()
    ingest_new_files()
    ingest_new_files()

    assert_rows_equal(warehouse.read("orders"), ORDERS + ORDERS[:2])
    assert collect_sorted_rows(
        warehouse.read("ingest_audit"), "file_name", "row_count"
    ) == [
        ("_hidden + late.parquet", 2),
        ("first [1] 5%.parquet", 25),
        ("late.parquet", len(ORDERS) - 25),
        ("no bytes.parquet", 0),
        ("no rows.parquet", 0),
    ]


def wait_for_table(warehouse, table_name: str) -> None:
    deadline = time.monotonic() + 60
    while table_name not in warehouse.snapshot():
        assert time.monotonic() < deadline, f"{table_name} never appeared"
        time.sleep(0.1)


def test_notify_policy_only_logs_files_and_ignore_policy_is_noop(warehouse, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("id\n1\n")
    watch_args = (warehouse, str(landing), "ids", "id bigint", "*.csv")
    assert watch_folder(*watch_args, policy="ignore") is None
    assert not warehouse.snapshot().tables

    query = watch_folder(*watch_args, policy="notify", interval=0.2)
    try:
        wait_for_table(warehouse, "file_notices")
        (landing / "_b.csv").write_text("id\n22\n")
        wait_for_table(warehouse, "ids.notify.overlooked")
    finally:
        query.stop()
    assert warehouse.snapshot().tables.keys() == {
        "file_notices",
        "ids.notify.overlooked",
    }
    assert collect_sorted_rows(warehouse.read("file_notices"), "path", "size") == [
        (f"file:{landing}/_b.csv", 6),
        (f"file:{landing}/a.csv", 5),
    ]
