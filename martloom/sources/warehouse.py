"""Warehouse tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed run
destroys the table. Here every write goes to a new folder, and a versioned JSON commit file records
which folders make up each table::

    <root>/tables/<table>/<write id>/part-*.parquet
    <root>/_commits/0000000007.json

Readers use the latest version. One commit can update several tables together, along with job
progress markers (``marks``). Files are never modified or deleted. Only one application should
write to a warehouse at a time; any number may read.

Keyed tables use merge-on-read: an upsert adds a folder containing only the new rows, and readers filter
out the superseded ones. Write cost therefore scales with the size of the change, not of the table.
A writer that knows which keys already exist can list them separately, so readers anti-join on only those.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martloom.session import new_scratch_path
from martloom.sources.storage import Folder, escape_glob

PARTITION_COLUMN = "warehouse_part"

# Metadata columns of keyed tables: the write sequence number and the tombstone flag.
WRITE = "warehouse_write"
CLEARS = "warehouse_clears"

# Compaction of a table's recent folders is due once its folder count exceeds this threshold.
MAX_FOLDERS = 16


class WriteConflict(RuntimeError):
    """Another writer changed a table or progress marker after this transaction started."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema as JSON, data folders by partition or by write, and the file format.

    ``grows`` means the table was last written by an append and supports concurrent appends.
    ``replaced`` maps a write to the folder listing all the keys it replaces, if it has such a list.
    """

    schema: str
    folders: dict[str, str]
    format: str = "parquet"
    grows: bool = False
    keys: list[str] = field(default_factory=list)
    writes: int = 0
    replaced: dict[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class Snapshot:
    """The tables and progress markers as of one commit, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        tables: Mapping[str, StoredTable],
        marks: Mapping[str, int | float | str],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = dict(tables)
        self.marks = dict(marks)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if name not in self:
            raise KeyError(f"No table {name!r} in {self.folder.root}")
        table = self.tables[name]
        return self._current_rows(
            table, table.folders if partitions is None else partitions
        ).drop(WRITE, CLEARS)

    def _current_rows(
        self, table: StoredTable, parts: Iterable[str], clearing: bool = False
    ) -> DataFrame:
        """Read ``parts`` (given oldest first) and drop superseded rows. Keep tombstones if ``clearing`` is set."""
        parts = list(parts)
        schema = (
            table.struct.add(WRITE, "long").add(CLEARS, "boolean")
            if table.keys
            else table.struct
        )

        def load(folders: Iterable[str]) -> DataFrame:
            return self.spark.read.load(
                [escape_glob(self.folder.path(path)) for path in folders],
                table.format,
                schema,
            )

        tombstone_folders = [
            table.replaced[part]
            for part in parts
            if clearing and part in table.replaced
        ]
        df = load([table.folders[part] for part in parts] + tombstone_folders)
        if not table.keys:
            return df
        if parts[1:]:
            key = F.struct(*table.keys)
            updates = load(
                table.replaced.get(part, table.folders[part]) for part in parts[1:]
            )
            latest_writes = updates.groupBy(key.alias("_key")).agg(
                F.max(WRITE).alias("_write")
            )
            df = df.join(
                latest_writes,
                (key == col("_key")) & (col(WRITE) < col("_write")),
                "anti",
            )
        return df if clearing else df.filter(col(CLEARS).isNull())

    def unused_folders(self) -> Iterator[str]:
        """Yield paths this snapshot does not reference: replaced data and failed or in-progress writes."""
        referenced = {
            folder
            for table in self.tables.values()
            for folder in table.folders.values()
        }
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }
        for parent in sorted({"tables", *ancestors} - {"."}):
            for folder in (f"{parent}/{name}" for name in self.folder.names(parent)):
                if folder not in referenced and folder not in ancestors:
                    yield self.folder.path(folder)


class Transaction(Snapshot):
    """A set of writes, visible immediately within the transaction and to other readers after commit."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.spark, base.folder, base.tables, base.marks)
        self._base = base

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        target = self._new_target(name)
        df.write.format(file_format).save(self.folder.path(target))
        self.tables[name] = StoredTable(df.schema.json(), {target: target}, file_format)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the newly stored rows."""
        table = self._table_for(name, df)
        target = self._new_target(name)
        df.write.format(table.format).save(self.folder.path(target))
        self.tables[name] = replace(
            table, folders={**table.folders, target: target}, grows=True
        )
        return self.read(name, [target])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        cleared: DataFrame | None = None,
        other_keys_are_new: bool = False,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with matching ``keys``, and return the newly stored rows.
        Existing rows for the keys in ``cleared`` are also deleted, whether or not ``df`` replaces them.

        Set ``other_keys_are_new`` only if every key in ``df`` is either in ``cleared`` or new to the table. Reads then
        avoid a shuffle as long as the cleared keys can be broadcast, regardless of how many keys were inserted.
        """
        table = self._table_for(name, df)
        target = self._new_target(name)
        if table.folders and table.keys != list(keys):
            raise ValueError(
                f"Table {name!r} has the keys {table.keys}, not {list(keys)}"
            )
        sequence_number = lit(table.writes).cast("bigint")
        replaced = dict(table.replaced)
        outputs = {target: df}
        if cleared is not None and table.folders:
            tombstones = cleared.select(*keys, lit(True).alias(CLEARS))
            if other_keys_are_new:
                # The underscore prefix makes Spark skip the key list when reading the parent folder.
                replaced[target] = f"{target}/_replaced/keys"
                outputs[replaced[target]] = tombstones
            else:
                outputs[target] = df.unionByName(tombstones, allowMissingColumns=True)
        for folder, output_df in outputs.items():
            output_df.withColumn(WRITE, sequence_number).write.parquet(
                self.folder.path(folder)
            )
        folders = {**table.folders, target: target}
        self.tables[name] = replace(
            table,
            folders=folders,
            keys=list(keys),
            writes=table.writes + 1,
            replaced=replaced,
        )
        upserted_df = self.read(name, [target])
        self.compact(name, if_due=True)
        return upserted_df

    def compact(self, name: str, if_due: bool = False) -> None:
        """Compact a table's small appends or upserts into one folder of well-sized files.

        With ``if_due``, compact only above ``MAX_FOLDERS`` folders, and skip the oldest ones while each is larger
        than all later ones combined. A row is then rewritten only when the data around it has doubled.
        """
        table = self.tables[name]
        if not (table.grows or table.keys):
            raise ValueError(f"Table {name!r} is not made of appends or upserts")
        parts, num_skipped = list(table.folders), 0
        if if_due:
            if len(parts) <= MAX_FOLDERS:
                return
            sizes = [self.folder.size(table.folders[part]) for part in parts]
            while num_skipped < len(parts) - 2 and sizes[num_skipped] > sum(
                sizes[num_skipped + 1 :]
            ):
                num_skipped += 1
        target = self._new_target(name)
        df = self._current_rows(
            table, parts[num_skipped:], clearing=num_skipped > 0
        ).hint("rebalance")
        output_df = df.sortWithinPartitions(*table.keys) if table.keys else df
        output_df.write.format(table.format).save(self.folder.path(target))
        retained_folders = {part: table.folders[part] for part in parts[:num_skipped]}
        replaced = {
            part: folder
            for part, folder in table.replaced.items()
            if part in retained_folders
        }
        self.tables[name] = replace(
            table, folders={**retained_folders, target: target}, replaced=replaced
        )

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass. ``target_table`` gives each row's destination, and
        ``columns_by_table`` lists each table's columns."""
        partitions = self._write_partitioned(
            "-".join(columns_by_table), df.withColumn(PARTITION_COLUMN, target_table)
        )
        for name, columns in columns_by_table.items():
            folders = {name: partitions[name]} if name in partitions else {}
            self.tables[name] = StoredTable(df.select(*columns).schema.json(), folders)

    def rename(self, old: str, new: str) -> None:
        """Rename table ``old`` to ``new`` without moving data, replacing any existing table of that name."""
        self.tables[new] = self.tables.pop(old)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self.tables.pop(name, None)

    def applied_to(self, latest: Snapshot) -> Snapshot:
        """Return a snapshot with this transaction's changes rebased onto ``latest``."""
        tables = _rebase_changes(
            self._base.tables, self.tables, latest.tables, _merge_appends
        )
        marks = _rebase_changes(self._base.marks, self.marks, latest.marks)
        return Snapshot(self.spark, self.folder, tables, marks)

    def _table_for(self, name: str, df: DataFrame) -> StoredTable:
        if name not in self:
            return StoredTable(df.schema.json(), {})
        stored_schema = self.tables[name].struct.simpleString()
        if df.schema.simpleString() != stored_schema:
            raise ValueError(
                f"Table {name!r} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        return self.tables[name]

    def _new_target(self, name: str) -> str:
        return f"tables/{re.sub(r'[^A-Za-z0-9_-]', '_', name)[:100]}/{uuid.uuid4().hex}"

    def _write_partitioned(self, name: str, df: DataFrame) -> dict[str, str]:
        target = self._new_target(name)
        df.write.partitionBy(PARTITION_COLUMN).parquet(self.folder.path(target))
        return {
            entry.removeprefix(f"{PARTITION_COLUMN}="): f"{target}/{entry}"
            for entry in self.folder.names(target)
            if entry.startswith(f"{PARTITION_COLUMN}=")
        }


class Warehouse:
    """The tables stored under ``root``, which defaults to a new folder in the session's shared scratch directory."""

    # Class-level lock, since multiple instances may point to the same root.
    _committing = threading.Lock()

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from the same snapshot for a consistent view."""
        return self._load(self._latest_version())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits. Nothing is committed if it raises."""
        transaction = Transaction(self.snapshot())
        yield transaction
        with self._committing:
            version = self._latest_version()
            latest = self._load(version)
            merged = transaction.applied_to(latest)
            if (merged.tables, merged.marks) != (latest.tables, latest.marks):
                tables = {name: asdict(table) for name, table in merged.tables.items()}
                state = json.dumps({"tables": tables, "marks": merged.marks})
                self.folder.create_text(_commit_file_path(version + 1), state)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its stored rows."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to one table and return the newly stored rows."""
        with self.transaction() as transaction:
            return transaction.append(name, df)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _load(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, self.folder, {}, {})
        state = json.loads(self.folder.read_text(_commit_file_path(version)))
        tables = {name: StoredTable(**table) for name, table in state["tables"].items()}
        return Snapshot(self.spark, self.folder, tables, state["marks"])


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, without materializing it, and return it."""
    df.createOrReplaceTempView(name)
    return df


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _rebase_changes(
    base: Mapping,
    ours: Mapping,
    latest: Mapping,
    resolve_conflict: Callable | None = None,
) -> dict:
    """Apply the changes between ``base`` and ``ours`` to a copy of ``latest`` (a three-way merge).

    Raise ``WriteConflict`` if both sides changed an entry, unless ``resolve_conflict`` can merge the changes.
    """
    merged = dict(latest)
    for key in base.keys() | ours.keys():
        base_value = base.get(key)
        new_value = ours.get(key)
        latest_value = latest.get(key)
        if new_value == base_value:
            continue
        if latest_value != base_value:
            new_value = (
                resolve_conflict(base_value, new_value, latest_value)
                if resolve_conflict
                else None
            )
            if new_value is None:
                raise WriteConflict(f"Changed by another writer: {key}")
        merged[key] = new_value
    return {key: value for key, value in merged.items() if value is not None}


def _merge_appends(
    old: StoredTable | None, ours: StoredTable | None, theirs: StoredTable | None
) -> StoredTable | None:
    """Merge concurrent appends to a table. Return None if either write is not an append or the schemas differ."""
    if not (ours and theirs and ours.grows and theirs.grows):
        return None
    if ours.struct.simpleString() != theirs.struct.simpleString():
        return None
    return replace(
        ours,
        folders=_rebase_changes(
            old.folders if old else {}, ours.folders, theirs.folders
        ),
    )
