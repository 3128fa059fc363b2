"""Load delivered text files into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from martloom.functions.temporal import timestamp_ntz_literal
from martloom.operators.joins import lookup_join
from martloom.operators.nested import union_all
from martloom.operators.versions import latest_per_key
from martloom.session import materialize
from martloom.sources import deliveries
from martloom.sources.warehouse import Warehouse
from martloom.workflows.outcomes import log_job_totals

ROWS_TABLE = "delivered_rows"
AUDIT_TABLE = "delivery_audit"
TARGET_KEY = ["folder", "table_name"]


def load_deliveries(
    warehouse: Warehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate all files and load the latest valid delivery per folder and table name.

    Each valid file gets exactly one audit record, even if it is resubmitted. Rejected or older
    deliveries leave the stored rows unchanged. Returns each file's outcome.
    """
    is_loaded = col("outcome") == "loaded"
    with warehouse.transaction() as transaction:
        outcomes_df = transaction.replace(
            "delivery_outcomes", deliveries.validate_deliveries(files).drop("content")
        )
        new_files_df = (
            outcomes_df.filter(is_loaded)
            .drop("outcome")
            .withColumn("loaded_at", timestamp_ntz_literal(run_time))
        )
        if AUDIT_TABLE in transaction:
            new_files_df = new_files_df.join(
                transaction.read(AUDIT_TABLE), "file_id", "anti"
            )
        new_files_df = transaction.append(AUDIT_TABLE, new_files_df)

        audit_df = transaction.read(AUDIT_TABLE)
        latest_df = latest_per_key(
            audit_df, TARGET_KEY, deliveries.DELIVERY_ORDER
        ).select("file_id", "table_name")
        to_load_df = materialize(latest_df.join(new_files_df, "file_id", "semi"))
        rows_df = deliveries.delivered_rows(
            lookup_join(files, to_load_df, ["file_id"], "inner")
        )
        transaction.upsert(
            ROWS_TABLE,
            rows_df.select(*TARGET_KEY, "file_id", "position", "record"),
            TARGET_KEY,
        )
    log_job_totals("deliveries", outcomes_df, is_loaded)
    return outcomes_df


def load_csv_records(
    warehouse: Warehouse,
    files: DataFrame,
    table: str,
    fields: Mapping[str, str],
    required_column: str,
) -> DataFrame:
    """Load CSV files whose header contains ``required_column``, overwriting ``table`` with valid records
    and ``<table>_quarantine`` with invalid ones. Returns the union of both tables."""
    quarantine_table = f"{table}_quarantine"
    records_df = deliveries.typed_csv_records(files, fields, required_column)
    with warehouse.transaction() as transaction:
        transaction.route(
            records_df,
            when(col("problem").isNull(), table).otherwise(quarantine_table),
            {table: ["file_id", *fields], quarantine_table: records_df.columns},
        )
    return union_all([transaction.read(table), transaction.read(quarantine_table)])


def load_envelope_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite ``raw_envelopes`` with the readable API envelope files and their payloads, and
    ``unreadable_envelopes`` with the IDs of the remaining files. Returns the union of both tables.
    """
    readable_table = "raw_envelopes"
    unreadable_table = "unreadable_envelopes"
    envelopes_df = deliveries.read_envelope_files(files)
    with warehouse.transaction() as transaction:
        transaction.route(
            envelopes_df,
            when(col("readable"), readable_table).otherwise(unreadable_table),
            {
                readable_table: envelopes_df.columns,
                unreadable_table: ["file_id", "readable"],
            },
        )
    return union_all(
        [transaction.read(readable_table), transaction.read(unreadable_table)]
    )
