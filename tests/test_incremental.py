"""Test that incremental loads produce the same tables as a full refresh."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, to_date

from martloom.plans.sql import load_statement
from martloom.sources.raw import read_raw, prune_files, source_file
from martloom.sources.warehouse import Transaction
from martloom.workflows.incremental import refresh_summary, upsert_orders
from tests.awkward_tables import LARGE_INT, make_order
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    capture_executed_plans,
    create_raw_df,
    collect_sorted_rows,
    write_rows,
)

FULL_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (updated_at) FROM ({load_statement('build_orders_summary')})"
)


def stop_before_commit(*_):
    raise InterruptedError


def test_upsert_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, warehouse, monkeypatch
):
    orders = read_raw(spark, awkward_dir, "raw_orders")
    is_newer = to_date("ingested_at") > "2026-03-02"
    committed_rows = collect_sorted_rows(
        upsert_orders(warehouse, orders.filter(is_newer))
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "applied_to", stop_before_commit)
        upsert_orders(warehouse, orders.filter(~is_newer))
    assert collect_sorted_rows(warehouse.read("current_orders")) == committed_rows

    for _ in range(2):
        current_orders = upsert_orders(warehouse, orders.filter(~is_newer))
        assert_matches_sql(
            current_orders, load_statement("current_orders"), awkward_dir
        )
        assert collect_sorted_rows(
            warehouse.read("orders_without_id"), "customer_id", "copies"
        ) == [(4, 2)]


def test_upsert_scans_source_once_each_for_count_lookup_and_write(
    spark, awkward_dir, warehouse
):
    orders = read_raw(spark, awkward_dir, "raw_orders")
    for expected_scans in (2, 3):
        plans = capture_executed_plans(spark, lambda: upsert_orders(warehouse, orders))
        assert (
            sum(bool(re.search(r"Location: .*raw_orders", plan)) for plan, _ in plans)
            == expected_scans
        )


@pytest.mark.parametrize("from_files", [True, False])
def test_upsert_preserves_nulls_counts_duplicates_and_accepts_empty_batches(
    spark, warehouse, tmp_path, as_if_large, monkeypatch, from_files
):
    monkeypatch.setattr("martloom.operators.skew.ROWS_PER_TASK", 2)
    nulls = dict.fromkeys(
        ["customer_id", "day", "product", "quantity", "price", "status"]
    )
    original = make_order(1)
    null_update = make_order(1, **nulls, loaded="2026-03-03T00:00")
    loads = [
        [original, make_order(None), make_order(None, **nulls)],
        [original, null_update, make_order(-LARGE_INT)],
        [make_order(None)],
    ]
    for index, rows in enumerate(loads):
        write_rows(
            tmp_path / "raw_orders.parquet" / f"{index}.parquet", "raw_orders", rows
        )
    in_memory_orders = create_raw_df(
        spark, "raw_orders", [row for rows in loads for row in rows]
    )
    orders = (
        read_raw(spark, str(tmp_path), "raw_orders") if from_files else in_memory_orders
    )

    for batch_filter in (
        "order_id = 0",
        "order_id IS NULL",
        "day(ingested_at) = 3",
        "true",
        "false",
    ):
        current_orders = upsert_orders(warehouse, orders.filter(batch_filter))
    assert_rows_equal(
        current_orders,
        [(*null_update, original[-1]), (*make_order(-LARGE_INT), original[-1])],
    )
    assert_rows_equal(
        warehouse.read("orders_without_id"),
        [(*make_order(None), 2), (*make_order(None, **nulls), 1)],
    )


def test_source_file_is_none_after_deduplication(spark, awkward_dir):
    orders = read_raw(spark, awkward_dir, "raw_orders")
    assert source_file(orders.filter("quantity > 0").drop("status")) is not None
    assert source_file(orders.dropDuplicates()) is None


def test_incremental_summary_does_not_double_count(spark, awkward_dir, warehouse):
    orders = read_raw(spark, awkward_dir, "raw_orders")
    refresh_summary(warehouse, orders, before=datetime(2026, 3, 1))
    summary = refresh_summary(warehouse, orders)
    assert_matches_sql(summary.drop("change"), FULL_SUMMARY_SQL, awkward_dir)
    changes = dict(collect_sorted_rows(summary, "customer_id", "change"))
    assert [changes[key] for key in (1, 6, None, LARGE_INT)] == [
        "inserted",
        "updated",
        "updated",
        "unchanged",
    ]

    rerun_summary = refresh_summary(warehouse, orders)
    assert collect_sorted_rows(rerun_summary) == collect_sorted_rows(
        summary.withColumn("change", lit("unchanged"))
    )


def test_prune_files_skips_files_without_new_rows(spark, tmp_path):
    old_path, new_path = (
        tmp_path / "raw_orders.parquet" / name
        for name in ("old.parquet", "new [1] 5%ä.parquet")
    )
    write_rows(old_path, "raw_orders", [make_order(1, loaded="2026-03-01T00:00")])
    write_rows(new_path, "raw_orders", [make_order(2, loaded="2026-03-02T00:00")])
    pruned = prune_files(
        read_raw(spark, str(tmp_path), "raw_orders").filter("day(ingested_at) = 2")
    )
    old_path.write_bytes(b"")
    assert collect_sorted_rows(pruned) == [make_order(2, loaded="2026-03-02T00:00")]
    assert prune_files(spark.range(3)).count() == 3


def test_full_refresh_drops_rows_deleted_from_source(spark, awkward_dir, warehouse):
    orders = read_raw(spark, awkward_dir, "raw_orders")
    assert refresh_summary(warehouse, orders, before=datetime(2000, 1, 1)).count() == 0
    refresh_summary(warehouse, orders)
    rebuilt = refresh_summary(
        warehouse, orders.filter("customer_id = 3"), full_refresh=True
    )
    assert collect_sorted_rows(rebuilt, "customer_id", "total_orders", "change") == [
        (3, 5, "inserted")
    ]
