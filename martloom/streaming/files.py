"""Watch a landing folder for new files."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, substring_index, url_decode
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.numbers import zero_fill
from martloom.functions.temporal import timestamp_ntz_literal, utc_now
from martloom.functions.text import matches
from martloom.operators.nested import union_all
from martloom.sources.files import STRICT_READ_OPTIONS, get_suffix
from martloom.sources.listing import (
    HIDDEN_PREFIXES,
    list_files,
    relative_path,
    copy_to_visible_paths,
)
from martloom.sources.raw import file_stream_reader
from martloom.sources.registry import POLICIES
from martloom.sources.storage import Folder, escape_glob
from martloom.sources.warehouse import Transaction, Warehouse
from martloom.streaming.runner import POLL_SECONDS, Interval, start_stream
from martloom.workflows.ingest import AUDIT_TABLE

NOTICES_TABLE = "file_notices"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    table: str,
    schema: str,
    pattern: str = "*.parquet",
    policy: str = "notify",
    interval: Interval = POLL_SECONDS,
    files_per_batch: int = 1_000,
) -> StreamingQuery | None:
    """Process each new file under ``folder`` that matches ``pattern`` exactly once, across restarts.

    ``auto_ingest`` reads the file with ``schema``, appends its rows to ``table`` and writes an
    audit record. ``notify`` only records it in ``file_notices``, without opening it. ``ignore`` starts
    no stream. Progress is tracked per policy, so files seen by ``notify`` can still be ingested later. Files
    must be fully written when they appear under a matching name. An unreadable file fails the stream
    without data loss: fix the file in place and restart.
    """
    if policy not in POLICIES or get_suffix(pattern) not in STRICT_READ_OPTIONS:
        raise ValueError(f"Unknown policy {policy!r} or file type {pattern!r}")
    if policy == "ignore":
        return None
    spark = warehouse.spark
    suffix = get_suffix(pattern)
    name = f"{table}.{policy}"

    def notify(transaction: Transaction, files: DataFrame) -> None:
        seen_at = timestamp_ntz_literal(utc_now()).alias("seen_at")
        transaction.append(NOTICES_TABLE, files.select(seen_at, "path", "size"))

    def ingest(transaction: Transaction, files: DataFrame) -> None:
        # Safe to collect: a batch contains at most `files_per_batch` paths.
        paths = [
            escape_glob(row[0])
            for row in files.filter("size > 0").select("copy").collect()
        ]
        df = spark.read.load(
            paths, suffix.lstrip("."), schema, **STRICT_READ_OPTIONS[suffix]
        )
        transaction.append(table, df)
        read_path = url_decode(
            replace("_metadata.file_path", lit("+"), lit("%2B"))
        ).alias("copy")
        audit = files.join(df.groupBy(read_path).count(), "copy", "left").select(
            timestamp_ntz_literal(utc_now()).alias("loaded_at"),
            substring_index("path", "/", -1).alias("file_name"),
            lit(table).alias("table_name"),
            zero_fill("count").alias("row_count"),
        )
        transaction.append(AUDIT_TABLE, audit.coalesce(1))

    handler = ingest if policy == "auto_ingest" else notify

    def process_skipped_files(transaction: Transaction) -> None:
        for files in _iter_skipped_file_batches(
            transaction, f"{name}.overlooked", folder, pattern, files_per_batch
        ):
            handler(
                transaction,
                copy_to_visible_paths(files, folder) if handler is ingest else files,
            )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        files = batch.filter(col("path").isNotNull())
        if (
            table if handler is ingest else NOTICES_TABLE
        ) not in transaction or not files.isEmpty():
            handler(transaction, files)
        process_skipped_files(transaction)

    # Stream the file listing instead of the contents so that files with no rows are audited too.
    file_stream = (
        file_stream_reader(spark, LISTING_SCHEMA, files_per_batch)
        .load(
            escape_glob(folder),
            "binaryFile",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
        .select("path", col("path").alias("copy"), col("length").alias("size"))
    )
    # The rate source triggers a micro-batch, and thus a scan for skipped files, even when Spark sees no new files.
    heartbeat_stream = spark.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    query = start_stream(
        name,
        union_all([file_stream, heartbeat_stream]),
        warehouse,
        process_batch,
        interval,
    )
    if interval is None:
        with warehouse.transaction() as transaction:
            process_skipped_files(transaction)
    return query


def _iter_skipped_file_batches(
    transaction: Transaction,
    seen_table: str,
    folder: str,
    pattern: str,
    files_per_batch: int,
) -> Iterator[DataFrame]:
    """Yield batches of new matching files that Spark's file source skips: empty files and hidden files.
    Each batch is recorded in ``seen_table``. Hidden folders are excluded because writers use them for staging.
    """
    landing_folder = Folder(transaction.spark, folder)
    file_name = col("file_name")
    hidden_regex = f"(^|/)[{''.join(HIDDEN_PREFIXES)}]"
    files = (
        list_files(
            transaction.spark,
            folder,
            skip=col("is_folder") & file_name.rlike(hidden_regex),
        )
        .filter(
            matches(file_name, fnmatch.translate(pattern))
            & (file_name.rlike(hidden_regex) | (col("size") == 0))
        )
        .withColumn("path", concat(lit(landing_folder.path("")), relative_path()))
    )
    while True:
        new_files = (
            files.join(transaction.read(seen_table), "path", "anti")
            if seen_table in transaction
            else files
        )
        if new_files.isEmpty():
            return
        yield transaction.append(
            seen_table, new_files.select(*files.columns).limit(files_per_batch)
        )
