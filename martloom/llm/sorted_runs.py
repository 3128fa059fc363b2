"""An append-only set of hashes, stored as LSM-style levels of sorted Parquet runs.

Each batch adds a run at level 0. Once a level has ``fanout`` runs, they are compacted into one run at the
next level, so both the number of active runs and the write amplification are logarithmic.

All runs use the same bucketing and sort order, so Spark can sort-merge join a batch against them without
shuffling the stored hashes. The active runs are determined by the batch count alone, and a run is committed
once its directory has a completion marker. Source runs are not deleted after compaction.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martloom.llm.documents import temp_column_name
from martloom.operators.nested import union_all
from martloom.sources.storage import Folder

RUN_SCHEMA = "hash binary, owner bigint"
LAYOUT_FILE = "layout.json"
COMPLETION_MARKER = "_complete"


class SortedRuns:
    """Sorted runs stored under ``root``. ``buckets`` and ``fanout`` are fixed on first use of the directory;
    ``buckets`` defaults to the number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, root)
        if not self._folder.exists(LAYOUT_FILE):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.create_text(
                LAYOUT_FILE, json.dumps({"buckets": buckets, "fanout": fanout})
            )
        layout = json.loads(self._folder.read_text(LAYOUT_FILE))
        self._buckets = layout["buckets"]
        self._fanout = layout["fanout"]

    def add(self, batch_id: int, hashes: DataFrame) -> DataFrame:
        """Store and return the batch's ``(hash, owner)`` rows whose hash is not in any earlier batch.

        Batch ids must be consecutive from 0. Re-adding a batch is idempotent and returns the same rows.
        """
        return self._open(
            self.once(
                f"level-0/{batch_id}",
                lambda path: self._write(self.unseen(batch_id, hashes), path),
            )
        )

    def unseen(self, batch_id: int, hashes: DataFrame) -> DataFrame:
        """Sort-merge anti-join ``hashes`` against all runs before ``batch_id``, largest first."""
        unmatched_df = hashes.repartition(self._buckets, "hash")
        for level, run_id in self.current_runs(batch_id):
            unmatched_df = unmatched_df.join(
                self._run(level, run_id).hint("merge"), "hash", "anti"
            )
        return unmatched_df

    def current_runs(self, num_batches: int) -> list[tuple[int, int]]:
        """Return each active run's ``(level, run_id)``, derived from ``num_batches`` in base ``fanout``."""
        runs, level = [], 0
        while num_batches:
            runs[:0] = [
                (level, run_id)
                for run_id in range(
                    num_batches - num_batches % self._fanout, num_batches
                )
            ]
            num_batches, level = num_batches // self._fanout, level + 1
        return runs

    def once(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the committed directory for ``name``, calling ``write_fn`` to create one if none exists."""
        for attempt in self._folder.names(name):
            if self._folder.exists(f"{name}/{attempt}/{COMPLETION_MARKER}"):
                return self._folder.path(f"{name}/{attempt}")
        attempt_dir = f"{name}/attempt{temp_column_name()}"
        write_fn(self._folder.path(attempt_dir))
        self._folder.create_text(f"{attempt_dir}/{COMPLETION_MARKER}", "")
        return self._folder.path(attempt_dir)

    def _run(self, level: int, run_id: int) -> DataFrame:
        """Load a run. Runs above level 0 are compacted from the level below on first access."""

        def compact(path: str) -> None:
            if level == 0:
                raise ValueError(f"Batch {run_id} has not been added")
            source_runs = [
                self._run(level - 1, run_id * self._fanout + i)
                for i in range(self._fanout)
            ]
            self._write(union_all(source_runs).repartition(self._buckets, "hash"), path)

        return self._open(self.once(f"level-{level}/{run_id}", compact))

    def _write(self, df: DataFrame, path: str) -> None:
        with self._table_name() as table:
            writer = df.write.format("parquet").option("path", path)
            writer.bucketBy(self._buckets, "hash").sortBy("hash").saveAsTable(table)

    def _open(self, path: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit. Spark reads bucketing metadata only
        from its catalog. The table is external, so dropping it keeps the files."""
        table = f"sorted_run{temp_column_name()}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
