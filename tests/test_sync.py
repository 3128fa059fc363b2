"""Tests for file listing and dataset copying."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from martloom.reports.storage import build_data_file_manifest
from martloom.sources.listing import list_files
from martloom.workflows import sync
from tests.support import collect_sorted_rows


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_published_files(root: str) -> dict[str, bytes]:
    paths = {
        str(path.relative_to(root)): path
        for path in Path(root).rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in paths.items()
        if not name.startswith("_")
    }


def test_manifest_includes_empty_hidden_and_special_character_files(spark, tmp_path):
    files = {
        "top.json": b"{}",
        "shop/empty.csv": b"",
        "shop/_draft [1] 100%.csv": b"x" * 1280,
        "_old/a:b/.deep.parquet": b"x",
        "shop/UPPER.CSV": b"x",
        "shop/notes.txt": b"x",
    }
    root = write_files(tmp_path / "my store %20", files)
    os.utime(Path(root, "top.json"), (0, 86_400))
    manifest_df = build_data_file_manifest(list_files(spark, root))
    assert collect_sorted_rows(manifest_df.drop("modified")) == [
        ("", "top.json", 2, "2 bytes"),
        ("_old/a:b", ".deep.parquet", 1, "1 bytes"),
        ("shop", "_draft [1] 100%.csv", 1280, "1.2 KB"),
        ("shop", "empty.csv", 0, "0 bytes"),
    ]
    assert collect_sorted_rows(manifest_df, "modified")[0] == (datetime(1970, 1, 2),)


def test_copy_preserves_bytes_and_respects_suffix_and_overwrite_options(
    spark, tmp_path
):
    files = {
        "a.csv": b'x\r\n"1\n2"',
        "b.parquet/day=1/part-0": b"new",
        "c.json": b"",
        "n.txt": b"no",
    }
    source = write_files(tmp_path / "source", files)
    target = write_files(
        tmp_path / "target", {"b.parquet/stale": b"old", "own.csv": b"mine"}
    )

    def copy(**options):
        return dict(
            collect_sorted_rows(
                sync.copy_datasets(spark, source, target, **options),
                "dataset",
                "action",
            )
        )

    assert copy(suffixes=[".csv"]) == {"a.csv": "copied"}
    assert copy(overwrite=False) == {
        "a.csv": "skipped",
        "b.parquet": "skipped",
        "c.json": "copied",
    }
    assert read_published_files(target)["b.parquet/stale"] == b"old"
    assert set(copy().values()) == {"copied"}
    copied_files = {name: content for name, content in files.items() if name != "n.txt"}
    assert read_published_files(target) == {**copied_files, "own.csv": b"mine"}
    assert read_published_files(source) == files


def test_failed_copy_preserves_existing_dataset_and_does_not_affect_others(
    spark, tmp_path, monkeypatch
):
    source = write_files(
        tmp_path / "source", {"a.csv/1": b"new", "a.csv/2": b"new", "b.csv": b"new"}
    )
    target = write_files(tmp_path / "target", {"a.csv/1": b"old", "b.csv": b"old"})
    original_copy_files = sync.copy_files

    def delete_source_file_then_copy(*args):
        Path(source, "a.csv/2").unlink(missing_ok=True)
        return original_copy_files(*args)

    monkeypatch.setattr(sync, "copy_files", delete_source_file_then_copy)
    results_df = sync.copy_datasets(spark, source, target)
    assert collect_sorted_rows(results_df, "dataset", "action") == [
        ("a.csv", "failed"),
        ("b.csv", "copied"),
    ]
    assert read_published_files(target) == {"a.csv/1": b"old", "b.csv": b"new"}


def test_copy_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="same"):
        sync.copy_datasets(spark, str(tmp_path), f"file://{tmp_path}/")


def test_copy_replaces_directory_with_file_and_vice_versa(spark, tmp_path):
    files = {"a.csv": b"new", "b.csv/1": b"new", "c.csv/1": b"new"}
    target = write_files(tmp_path / "target", {"a.csv/1": b"old", "b.csv": b"old"})
    results_df = sync.copy_datasets(
        spark, write_files(tmp_path / "source", files), target
    )
    assert (
        read_published_files(target),
        collect_sorted_rows(results_df, "action"),
    ) == (files, [("copied",)] * 3)
