"""Lightweight metadata operations on any file system Spark supports: local, HDFS or an object store.

This module never deletes data. Cleanup of replaced files is left to the store's retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

SWAP_JOURNAL = "_incoming/swap.json"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder, given as a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root_path = self._new_path(str(root))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._fs.makeQualified(root_path)
        self.root: str = qualified_path.toString()
        # URI for Arrow file systems, which support the s3 scheme but not s3a.
        self.uri: str = re.sub(r"\As3a:", "s3:", qualified_path.toUri().toASCIIString())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def _at(self, name: str):
        return self._new_path(self.path(name))


class DatasetSwap:
    """Replaces datasets that other tools read at a fixed path, such as ``<root>/orders.csv``.

    Each dataset is fully staged under ``_incoming`` before it is moved into place, so a failed write never
    affects the existing version. Replaced versions are archived under ``_previous``. A swap is journaled
    before its first move. If the process is killed midway, the next instance on this root completes the swap.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = Folder(spark, root)
        if self.folder.exists(SWAP_JOURNAL):
            self._finish(**json.loads(self.folder.read_text(SWAP_JOURNAL)))
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self.incoming = f"_incoming/{run_id}"
        self._previous = f"_previous/{run_id}"

    def incoming_path(self, dataset: str) -> str:
        """Return the staging path for the new version of a dataset."""
        return self.folder.path(f"{self.incoming}/{dataset}")

    def publish(self, *datasets: str) -> None:
        """Move the staged datasets into place, rolling all of them back if any move fails."""
        journal_entry = {
            "incoming": self.incoming,
            "previous": self._previous,
            "datasets": datasets,
        }
        self.folder.create_text(SWAP_JOURNAL, json.dumps(journal_entry))
        self._swap(**journal_entry)

    def _finish(self, incoming: str, previous: str, datasets: Sequence[str]) -> None:
        self._swap(
            incoming,
            previous,
            [name for name in datasets if self.folder.exists(f"{incoming}/{name}")],
        )

    def _swap(self, incoming: str, previous: str, datasets: Sequence[str]) -> None:
        archive_journal = partial(
            self.folder.move, SWAP_JOURNAL, f"{previous}/_swap-{uuid.uuid4().hex}.json"
        )
        with ExitStack() as rollback:
            rollback.callback(archive_journal)

            def move_with_rollback(source: str, target: str) -> None:
                self.folder.move(source, target)
                rollback.callback(self.folder.move, target, source)

            for name in datasets:
                if self.folder.exists(name):
                    move_with_rollback(name, f"{previous}/{name}")
                move_with_rollback(f"{incoming}/{name}", name)
            rollback.pop_all()
        archive_journal()
