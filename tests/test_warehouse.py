"""Tests that warehouse table writes are atomic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martloom.session import create_small_dataframe
from martloom.sources.storage import DatasetSwap
from martloom.sources.warehouse import Warehouse, WriteConflict
from tests.support import failing_rows, collect_sorted_rows


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_failed_write_rolls_back_entire_transaction(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    with pytest.raises(Exception, match="lost"), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        transaction.marks["progress"] = 1
        transaction.replace("b", failing_rows(spark.range(5)))
    snapshot = warehouse.snapshot()
    assert (ids(snapshot.read("a")), "b" in snapshot, snapshot.marks) == (
        [0, 1],
        False,
        {},
    )


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        assert ids(transaction.replace("a", spark.range(2))) == [0, 1]
        assert ids(warehouse.read("a")) == [0]
    assert ids(initial_snapshot.read("a")) == [0]
    assert ids(Warehouse(spark, warehouse.folder.root).read("a")) == [0, 1]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        warehouse.replace("b", spark.range(2))
    with pytest.raises(
        WriteConflict, match="b"
    ), warehouse.transaction() as transaction:
        transaction.append("b", spark.range(1))
        warehouse.replace("b", spark.range(3))
    assert (ids(warehouse.read("a")), ids(warehouse.read("b"))) == ([0], [0, 1, 2])


def test_append_does_not_conflict_with_concurrent_append_or_compaction(
    spark, warehouse
):
    with warehouse.transaction() as transaction:
        transaction.append("log", spark.range(0, 1))
        warehouse.append("log", spark.range(1, 2))
    with warehouse.transaction() as transaction:
        transaction.compact("log")
        warehouse.append("log", spark.range(2, 3))
    assert ids(warehouse.read("log")) == [0, 1, 2]
    assert len(warehouse.snapshot().tables["log"].folders) == 2


def test_concurrent_compactions_do_not_duplicate_rows(spark, warehouse):
    warehouse.append("log", spark.range(2))
    with pytest.raises(
        WriteConflict
    ), warehouse.transaction() as outer_txn, warehouse.transaction() as inner_txn:
        outer_txn.compact("log")
        inner_txn.compact("log")
    assert ids(warehouse.read("log")) == [0, 1]


def test_transaction_starts_from_latest_commit(warehouse):
    for commit_number in range(1, 12):
        with warehouse.transaction() as transaction:
            assert transaction.marks.get("n", 0) == commit_number - 1
            transaction.marks["n"] = commit_number


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("log", spark.range(1))
    warehouse.append("log", spark.range(2))
    with pytest.raises(ValueError, match="holds"):
        warehouse.append("log", spark.range(1).toDF("other"))
    assert ids(warehouse.read("log")) == [0, 0, 1]


def test_special_characters_in_table_names_do_not_allow_path_traversal(spark, tmp_path):
    root = tmp_path / "odd [root] {1} 100%"
    warehouse = Warehouse(spark, str(root))
    for name in ("../raw_ä *.v2", "..", "_hidden"):
        warehouse.replace(name, spark.range(2))
        assert ids(warehouse.read(name)) == [0, 1]
    assert all(
        path.is_relative_to(root / "tables") for path in tmp_path.rglob("*.parquet")
    )


def sum_by_id(df):
    return df.groupBy("id").agg(F.sum("n").alias("n")).filter("n != 0")


def count_rows_on_disk(warehouse) -> int:
    files = Path(urlsplit(warehouse.folder.root).path).rglob("*.parquet")
    return sum(parquet.read_metadata(path).num_rows for path in files)


def test_upsert_replaces_all_rows_per_key_and_full_compaction_drops_stale_rows(
    spark, warehouse
):
    def create_shop_df(*rows):
        return create_small_dataframe(spark, rows, "shop string, id bigint")

    with warehouse.transaction() as transaction:
        transaction.upsert(
            "t", create_shop_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)), ["shop"]
        )
        transaction.upsert(
            "t",
            create_shop_df(("a", 5)),
            ["shop"],
            cleared=create_shop_df(("a", 0), ("b", 0)),
        )
        count_before_compaction = count_rows_on_disk(warehouse)
        transaction.compact("t")
    assert (ids(warehouse.read("t")), count_rows_on_disk(warehouse)) == (
        [4, 5],
        count_before_compaction + 2,
    )


def test_swap_interrupted_between_moves_is_completed_by_next_swap(
    spark, tmp_path, monkeypatch
):
    swap = DatasetSwap(spark, str(tmp_path))
    for name in ("a.csv", "b.csv"):
        swap.folder.create_text(name, "old")
        swap.folder.create_text(f"{swap.incoming}/{name}", "new")
    original_move = swap.folder.move

    def move_with_simulated_crash(source, target):
        if not Path(tmp_path, "b.csv").exists():
            raise SystemExit
        original_move(source, target)

    monkeypatch.setattr(swap.folder, "move", move_with_simulated_crash)
    with pytest.raises(SystemExit):
        swap.publish("a.csv", "b.csv")
    DatasetSwap(spark, str(tmp_path))
    assert [Path(tmp_path, name).read_text() for name in ("a.csv", "b.csv")] == [
        "new",
        "new",
    ]


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    for num_rows in (4, 1):
        with warehouse.transaction() as transaction:
            transaction.replace("whole", spark.range(num_rows))
            transaction.route(
                spark.range(num_rows),
                expr("if(id % 2 = 0, 'parted', 'odd')"),
                {"parted": ["id"]},
            )
            transaction.replace("dropped", spark.range(num_rows))
            transaction.drop("dropped")
    unused_prefixes = tuple(
        f"{path}/" for path in warehouse.snapshot().unused_folders()
    )
    written_files = [
        f"file:{path}"
        for path in Path(urlsplit(warehouse.folder.root).path).rglob("*.parquet")
    ]
    active_files = [
        urlsplit(path).path
        for name in ("whole", "parted")
        for path in warehouse.read(name).inputFiles()
    ]
    assert {
        urlsplit(path).path
        for path in written_files
        if not path.startswith(unused_prefixes)
    } == set(active_files)


def test_failed_swap_rolls_back_all_datasets(spark, tmp_path):
    swap = DatasetSwap(spark, str(tmp_path))
    swap.folder.create_text(f"{swap.incoming}/a.csv", "new")
    for name in ("a.csv", "b.csv"):
        Path(tmp_path, name).write_text("old")
    with pytest.raises(Exception, match="b.csv"):
        swap.publish("a.csv", "b.csv")
    assert [Path(tmp_path, name).read_text() for name in ("a.csv", "b.csv")] == [
        "old",
        "old",
    ]
