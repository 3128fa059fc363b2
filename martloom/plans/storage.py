"""Object storage inventory and load auditing."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from martloom.plans.lineage import DEFAULT_RUN_TIME
from martloom.reports import operations, storage
from martloom.session import checkpoint
from martloom.sources.logs import parse_event_logs, parse_load_logs
from martloom.sources.raw import read_raw
from martloom.sources.warehouse import Warehouse
from martloom.workflows.ingest import import_load_logs

logger = logging.getLogger(__name__)


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object counts and total bytes per store, container and file type."""
    return storage.summarize_inventory(read_raw(spark, data_dir, "storage_objects"))


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file is in the local store, cloud store or both, and log the counts."""
    status_df = checkpoint(
        storage.sync_status(read_raw(spark, data_dir, "storage_objects"))
    )
    logger.info("sync status: %s", dict(status_df.groupBy("status").count().collect()))
    return status_df


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare object sizes between the two stores and report delivered files missing from both."""
    delivered_files = read_raw(spark, data_dir, "landing_files").select(
        lit("raw").alias("container"),
        concat_ws("/", "folder", "file_name").alias("name"),
    )
    return storage.reconcile_stores(
        read_raw(spark, data_dir, "storage_objects"), delivered_files
    )


def merge_upload_manifest(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite ``cloud_manifest`` with the cloud store's contents after a full upload."""
    merged_manifest = storage.manifest_after_upload(
        read_raw(spark, data_dir, "storage_objects"), run_time
    )
    return Warehouse(spark, warehouse_root).replace("cloud_manifest", merged_manifest)


def ingest_audit_table(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Parse load records from the loaders' text logs and insert new ones into the audit table."""
    return import_load_logs(
        Warehouse(spark, warehouse_root), read_raw(spark, data_dir, "run_log")
    )


def load_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loads that were empty, or much smaller or larger than the previous load."""
    return operations.load_volume_changes(
        parse_load_logs(read_raw(spark, data_dir, "run_log"))
    )


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged loads, errors and builds by day."""
    log_lines = read_raw(spark, data_dir, "run_log")
    return operations.run_health(
        parse_load_logs(log_lines), parse_event_logs(log_lines)
    )
