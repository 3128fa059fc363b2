"""Compare and merge object listings from a local and a cloud store.

A listing has ``store``, ``container``, ``name``, ``size`` and ``modified`` columns and may contain
duplicates. The stores are compared by grouping on the object name, which also deduplicates the rows
in a single shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    when,
)

from martloom.functions.labels import size_label
from martloom.functions.numbers import total
from martloom.functions.text import ends_with_any, has_suffix
from martloom.operators.nested import union_all
from martloom.sources.files import DATA_SUFFIXES

OBJECT_KEY = ["container", "name"]
LOG_SUFFIX = ".log"


def build_data_file_manifest(files: DataFrame) -> DataFrame:
    """Filter ``list_files`` output to CSV, Parquet and JSON files and add human-readable sizes."""
    return files.filter(ends_with_any(col("file_name"), DATA_SUFFIXES)).select(
        "folder",
        "file_name",
        "size",
        size_label(col("size")).alias("size_label"),
        "modified",
    )


def summarize_inventory(listing: DataFrame) -> DataFrame:
    """Summarize objects, empty objects, bytes and last modified time per store, container and file type."""
    file_type = coalesce(
        *[
            when(has_suffix(col("name"), suffix), suffix.lstrip("."))
            for suffix in (*DATA_SUFFIXES, LOG_SUFFIX)
        ],
        lit("other"),
    )
    return (
        listing.dropDuplicates(["store", *OBJECT_KEY])
        .groupBy("store", "container", file_type.alias("file_type"))
        .agg(
            count("*").alias("objects"),
            count_if(col("size") == 0).alias("empty_objects"),
            total("size").alias("total_bytes"),
            F.max("modified").alias("last_modified"),
        )
    )


def sync_status(listing: DataFrame) -> DataFrame:
    """Classify the local data files and cloud objects in ``raw`` as present in both stores
    (``in_sync``) or in only one (``local_only``, ``cloud_only``)."""
    in_scope = _in_store("cloud") | ends_with_any(col("name"), DATA_SUFFIXES)
    in_local = bool_or(_in_store("local"))
    in_cloud = bool_or(_in_store("cloud"))
    status = (
        when(in_local & in_cloud, "in_sync")
        .when(in_local, "local_only")
        .otherwise("cloud_only")
    )
    raw_objects = listing.filter((col("container") == "raw") & in_scope)
    return raw_objects.groupBy("name").agg(status.alias("status"))


def reconcile_stores(
    listing: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return per-store sizes and a reconciliation status for every listed or ``expected`` (container, name)."""
    in_local = bool_or(_in_store("local"))
    in_cloud = bool_or(_in_store("cloud"))
    local_size = _size_in_store("local")
    cloud_size = _size_in_store("cloud")
    status = (
        when(local_size == cloud_size, "MATCH")
        .when(local_size != cloud_size, "DIFFER")
        .when(in_local & in_cloud, "UNKNOWN")
        .when(in_local, "LOCAL ONLY")
        .when(in_cloud, "CLOUD ONLY")
        .otherwise("NOT FOUND")
    )
    objects = (
        listing
        if expected is None
        else union_all([listing, expected.select(*OBJECT_KEY)])
    )
    return objects.groupBy(*OBJECT_KEY).agg(
        local_size.alias("local_size"),
        cloud_size.alias("cloud_size"),
        status.alias("status"),
    )


def manifest_after_upload(listing: DataFrame, run_time: datetime) -> DataFrame:
    """Return the cloud manifest after a full upload, marking objects ``created``, ``overwritten`` or ``kept``.

    The upload covers local data files in ``raw``, everything in ``warehouse``, and the logs. Log names
    are suffixed with the run time to avoid overwriting earlier archives.
    """
    name = col("name")
    container = col("container")
    is_log = (container == "logs") & name.endswith(LOG_SUFFIX)
    is_data = (container == "raw") & ends_with_any(name, DATA_SUFFIXES)
    stem = name.substr(lit(1), length(name) - len(LOG_SUFFIX))
    archive_name = concat(stem, lit(f"_{run_time:%Y%m%d_%H%M%S}{LOG_SUFFIX}"))
    is_uploaded = bool_or(_in_store("local"))
    in_cloud = bool_or(_in_store("cloud"))
    return (
        listing.filter(
            _in_store("cloud") | is_data | is_log | (container == "warehouse")
        )
        .groupBy(
            container,
            when(_in_store("local") & is_log, archive_name)
            .otherwise(name)
            .alias("name"),
        )
        .agg(
            when(is_uploaded, _size_in_store("local"))
            .otherwise(_size_in_store("cloud"))
            .alias("size"),
            when(~is_uploaded, "kept")
            .when(in_cloud, "overwritten")
            .otherwise("created")
            .alias("action"),
        )
    )


def _in_store(store: str) -> Column:
    return col("store") == store


def _size_in_store(store: str) -> Column:
    return F.max(when(_in_store(store), col("size")))
