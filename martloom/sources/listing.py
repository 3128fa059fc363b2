"""List, copy, write and read files on the executors.

Spark's file index routes every entry through the driver and hides empty files and names that
start with ``_`` or ``.``. This module lists each folder in a task using PyArrow file systems.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import timezone

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.operators.nested import union_all
from martloom.session import (
    checkpoint,
    create_small_dataframe,
    materialize,
    new_scratch_path,
    register_pickle_by_value,
)
from martloom.sources.storage import Folder

ENTRY_SCHEMA = "folder string, file_name string, is_folder boolean, size bigint, modified timestamp_ntz"
COPY_BUFFER_BYTES = 8 << 20
FILES_PER_BATCH = 64
ENTRIES_PER_BATCH = 10_000

# Spark's readers skip files and folders whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

# A (file system, root path) pair.
Store = tuple[arrow_fs.FileSystem, str]


def list_files(spark: SparkSession, root: str, skip: Column | None = None) -> DataFrame:
    """Recursively list the files under ``root`` without opening them. Returns ``folder`` (relative,
    empty for the root itself), ``file_name``, ``size`` and ``modified``.

    Traversal is breadth-first. Entries matching ``skip`` are excluded, and matching
    folders (``is_folder``) are not traversed.
    """
    register_pickle_by_value(__name__)
    location = Folder(spark, root)
    if not location.exists():
        raise FileNotFoundError(location.root)
    uri = location.uri
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                file_infos = filesystem.get_file_info(
                    arrow_fs.FileSelector(posixpath.join(base_path, folder))
                )
                for start in range(0, len(file_infos), ENTRIES_PER_BATCH):
                    chunk = file_infos[start : start + ENTRIES_PER_BATCH]
                    yield pa.RecordBatch.from_pylist(
                        [_file_info_to_entry(folder, info) for info in chunk], schema
                    )

    entries_by_depth = []
    folders = create_small_dataframe(spark, [("",)], "folder string")
    pending_count = 1
    while pending_count:
        repartitioned_df = folders.repartition(
            min(pending_count, _get_default_parallelism(spark))
        )
        entries = repartitioned_df.mapInArrow(list_folders, ENTRY_SCHEMA)
        entries_by_depth.append(
            checkpoint(entries if skip is None else entries.where(~skip))
        )
        folders = (
            entries_by_depth[-1]
            .where("is_folder")
            .select(relative_path().alias("folder"))
        )
        pending_count = folders.count()
    return union_all(entries_by_depth).where(~col("is_folder")).drop("is_folder")


def relative_path() -> Column:
    """Return a listed entry's path relative to the root."""
    return concat_ws("/", nullif(col("folder"), lit("")), "file_name")


def copy_files(
    files: DataFrame, source_root: str, target_root: str, target: Column | None = None
) -> DataFrame:
    """Copy files byte for byte to ``target`` (by default, the same relative paths) under ``target_root``.

    Returns ``files`` with an ``error`` column that is null on success. The copy runs eagerly.
    Task retries are safe because they overwrite the same files.
    """
    paths = [relative_path(), relative_path() if target is None else target]
    return _for_each_file(files, [source_root, target_root], paths, _copy_file, "error")


def copy_to_visible_paths(files: DataFrame, root: str) -> DataFrame:
    """Copy files to the shared folder under non-hidden names and add each new path as ``copy``."""
    folder = Folder(files.sparkSession, new_scratch_path(files.sparkSession, "files"))
    hashed_name = concat_ws(
        ".", md5(relative_path()), substring_index("file_name", ".", -1)
    )
    copy_results = copy_files(files, root, folder.root, hashed_name)
    if failure := copy_results.where(col("error").isNotNull()).first():
        raise OSError(failure.error)
    return copy_results.drop("error").withColumn(
        "copy", concat(lit(folder.path("")), hashed_name)
    )


def write_texts(df: DataFrame, root: str, path: Column, text: Column) -> DataFrame:
    """Write each row's ``text`` to ``path`` under ``root``, overwriting it. Adds ``error`` as in ``copy_files``."""
    return _for_each_file(df, [root], [path, text], _write_text, "error")


def read_texts(df: DataFrame, root: str, path: Column) -> DataFrame:
    """Read the file at each row's ``path`` under ``root`` into a ``content`` column."""
    return _for_each_file(df, [root], [path], _read_text, "content")


def _for_each_file(
    df: DataFrame,
    roots: Sequence[str],
    values: Sequence[Column],
    action: Callable[..., str | None],
    output_column: str,
) -> DataFrame:
    """Run ``action(*stores, *values)`` for each row on the executors and add the result as ``output_column``."""
    register_pickle_by_value(__name__)
    uris = [Folder(df.sparkSession, root).uri for root in roots]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = list(map(arrow_fs.FileSystem.from_uri, uris))
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                chunk = batch.slice(start, FILES_PER_BATCH)
                results = [
                    action(*stores, *args) for args in chunk["_values"].to_pylist()
                ]
                yield chunk.drop_columns("_values").append_column(
                    output_column, pa.array(results, pa.string())
                )

    repartitioned_df = df.repartition(
        _get_default_parallelism(df.sparkSession)
    ).withColumn("_values", array(*values))
    return materialize(
        repartitioned_df.mapInArrow(
            process_batches, f"{df.schema.toDDL()}, {output_column} string"
        )
    )


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _file_info_to_entry(folder: str, info: arrow_fs.FileInfo) -> dict:
    return {
        "folder": folder,
        "file_name": info.base_name,
        "is_folder": info.type == arrow_fs.FileType.Directory,
        "size": info.size,
        "modified": info.mtime
        and info.mtime.astimezone(timezone.utc).replace(tzinfo=None),
    }


def _copy_file(
    source: Store, target: Store, source_path: str, target_path: str
) -> str | None:
    def read_chunks() -> Iterator[bytes]:
        with source[0].open_input_stream(
            posixpath.join(source[1], source_path), None
        ) as reader:
            while chunk := reader.read(COPY_BUFFER_BYTES):
                yield chunk

    return _write_atomically(target, target_path, read_chunks())


def _write_text(target: Store, path: str, text: str) -> str | None:
    return _write_atomically(target, path, [text.encode()])


def _read_text(source: Store, path: str) -> str:
    with source[0].open_input_stream(posixpath.join(source[1], path), None) as reader:
        return reader.read().decode()


def _write_atomically(target: Store, path: str, chunks: Iterable[bytes]) -> str | None:
    """Write a temporary file and rename it so readers never see a partial write. Return the error message, if any."""
    filesystem = target[0]
    destination = posixpath.join(target[1], path)
    folder = posixpath.dirname(destination)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    try:
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, None) as writer:
            for chunk in chunks:
                writer.write(chunk)
        filesystem.move(temp_path, destination)
    except (OSError, ValueError) as error:
        with suppress(OSError, ValueError):
            filesystem.delete_file(temp_path)
        return str(error)
    return None
