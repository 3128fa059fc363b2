"""Plans that validate, profile and load the files delivered by shops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from martloom.plans.lineage import DEFAULT_RUN_TIME
from martloom.sources import deliveries, json_schemas
from martloom.sources.raw import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, read_raw
from martloom.sources.warehouse import Warehouse
from martloom.workflows import deliveries as loading


def ingest_delivered_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load valid CSV and JSON files, and report the rejection reason for each remaining file."""
    files = read_raw(spark, data_dir, "landing_files")
    return loading.load_deliveries(
        Warehouse(spark, warehouse_root), files, run_time
    ).select("file_id", "table_name", "outcome", "row_count")


def load_order_files(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load delivered order CSV files as typed rows, and quarantine invalid records."""
    warehouse = Warehouse(spark, warehouse_root)
    files = read_raw(spark, data_dir, "landing_files")
    return loading.load_csv_records(
        warehouse, files, "delivered_orders", ORDER_FIELDS, "order_id"
    )


def load_customer_files(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load delivered customer CSV files as typed rows, and quarantine invalid records."""
    warehouse = Warehouse(spark, warehouse_root)
    files = read_raw(spark, data_dir, "landing_files")
    return loading.load_csv_records(
        warehouse, files, "delivered_customers", CUSTOMER_FIELDS, "customer_name"
    )


def load_product_files(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load delivered product CSV files as typed rows, and quarantine invalid records."""
    warehouse = Warehouse(spark, warehouse_root)
    files = read_raw(spark, data_dir, "landing_files")
    return loading.load_csv_records(
        warehouse, files, "delivered_products", PRODUCT_FIELDS, "product_id"
    )


def ingest_json_envelopes(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load delivered API envelope files, and validate each file's declared record count."""
    files = read_raw(spark, data_dir, "landing_files")
    return loading.load_envelope_files(Warehouse(spark, warehouse_root), files).drop(
        "payload"
    )


def profile_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, inferred types, and row and null counts of every well-formed CSV file."""
    profiles = deliveries.csv_profiles(read_raw(spark, data_dir, "landing_files"))
    return profiles.select("file_id", "row_count", inline("columns")).select(
        "file_id", "position", "column_name", "column_type", "row_count", "null_count"
    )


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added, removed or retyped between consecutive deliveries of a CSV file."""
    return deliveries.csv_schema_drift(read_raw(spark, data_dir, "landing_files"))


def infer_json_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of every JSON file and API payload, and a merged schema for its dataset."""
    files = read_raw(spark, data_dir, "landing_files")
    responses = read_raw(spark, data_dir, "api_responses")
    return json_schemas.infer_schemas(
        json_schemas.combine_json_documents(files, responses)
    )
