"""Incrementally update order tables from newly ingested rows without reprocessing history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from martloom.functions.numbers import total
from martloom.functions.temporal import timestamp_ntz_literal
from martloom.models import commerce
from martloom.operators.nested import union_all
from martloom.session import checkpoint, materialize, run_concurrently
from martloom.sources.keyed import Extent, KeyedTable
from martloom.sources.raw import ORDER_FIELDS, prune_files, source_file
from martloom.sources.warehouse import Transaction, Warehouse

DELIVERY_COLUMNS = [*ORDER_FIELDS, "ingested_at"]
SUMMARY_WATERMARK_KEY = "running_orders_summary.applied_through"
RUN_NUMBER_KEY = "running_orders_summary.run"


def _merge_order_versions(rows: DataFrame) -> DataFrame:
    current_version = F.min(struct(*commerce.version_sort_keys(), "ingested_at"))
    value_columns = [
        f"current.{name}" for name in DELIVERY_COLUMNS if name != "order_id"
    ]
    return (
        rows.groupBy("order_id")
        .agg(
            current_version.alias("current"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        .select("order_id", *value_columns, "first_ingested_at")
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DELIVERY_COLUMNS).agg(F.max("copies").alias("copies"))


def _merge_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        *[
            total(name).alias(name)
            for name in ("total_orders", *commerce.STATUS_COUNT_COLUMNS)
        ],
        F.sum("total_revenue").alias("total_revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )


CURRENT_ORDERS = KeyedTable("current_orders", ["order_id"], _merge_order_versions)
QUARANTINE = KeyedTable(
    "orders_without_id",
    ["ingested_at", *commerce.ORDER_DETAIL_COLUMNS],
    _deduplicate_rows,
)
RUNNING_SUMMARY = KeyedTable(
    "running_orders_summary", ["customer_id"], _merge_summaries
)


def _count_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct row with a null order ID. Rows with an ID are
    counted per ``file`` instead, keeping only the minimum ``order_id``."""
    has_id = col("order_id").isNotNull()
    file_column = when(has_id, source_file(deliveries)).cast("string").alias("file")
    quarantine_keys = [when(~has_id, col(name)).alias(name) for name in QUARANTINE.keys]
    grouped = deliveries.groupBy(has_id.alias("has_id"), file_column, *quarantine_keys)
    return grouped.agg(F.min("order_id").alias("order_id"), count("*").alias("copies"))


def upsert_orders(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert a batch of complete loads into ``current_orders`` and return that table.

    Rows with a null order ID are quarantined in ``orders_without_id``. The upsert is idempotent,
    and batches may arrive in any order.
    """
    has_id = col("order_id").isNotNull()
    # A single scan isolates the rows with a null ID and finds the count and source files of the rest.
    counts_df = materialize(_count_delivery_rows(deliveries))
    file_counts_df = counts_df.filter(has_id)
    missing_id_df = counts_df.filter(~has_id)
    extent = Extent(*file_counts_df.agg(total("copies"), F.min("order_id")).first())
    valid_df = prune_files(deliveries, file_counts_df.select("file")).filter(has_id)
    versions_df = valid_df.select(
        *DELIVERY_COLUMNS, col("ingested_at").alias("first_ingested_at")
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: CURRENT_ORDERS.merge(transaction, versions_df, extent),
            lambda: QUARANTINE.merge(
                transaction, missing_id_df.select(*DELIVERY_COLUMNS, "copies")
            ),
        )
    return transaction.read(CURRENT_ORDERS.name)


def register_new_orders(
    transaction: Transaction, orders: DataFrame, table: str
) -> DataFrame:
    """Record order/customer pairs in ``table`` and return ``(customer_id, total_orders)`` for the
    previously unseen ones. Tracking the pairs keeps distinct counts exact across batches.
    """
    pairs_df = orders.filter(col("order_id").isNotNull()).select(
        "order_id", "customer_id"
    )
    changes = KeyedTable(table, pairs_df.columns, lambda rows: rows.distinct()).merge(
        transaction, pairs_df
    )
    return (
        changes.signed().groupBy("customer_id").agg(F.sum("sign").alias("total_orders"))
    )


def refresh_summary(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    before: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge rows ingested after the watermark, and earlier than ``before`` if set, into the summary.

    The summary and its watermark are committed atomically to prevent double counting. All rows of
    a load must become visible at once. ``full_refresh`` rebuilds the summary from scratch.
    Returns the summary with this run's ``change``: ``inserted``, ``updated`` or ``unchanged``.
    """
    ingested_at = col("ingested_at")
    seen_ids_table = f"{RUNNING_SUMMARY.name}_ids"
    with warehouse.transaction() as transaction:
        state = transaction.marks
        if full_refresh:
            transaction.drop(RUNNING_SUMMARY.name)
            transaction.drop(seen_ids_table)
            state.pop(SUMMARY_WATERMARK_KEY, None)
        run_number = state[RUN_NUMBER_KEY] = state.get(RUN_NUMBER_KEY, 0) + 1

        new_orders_df = (
            raw_orders
            if before is None
            else raw_orders.filter(ingested_at < timestamp_ntz_literal(before))
        )
        if SUMMARY_WATERMARK_KEY in state:
            watermark = timestamp_ntz_literal(
                datetime.fromisoformat(state[SUMMARY_WATERMARK_KEY])
            )
            new_orders_df = prune_files(new_orders_df.filter(ingested_at > watermark))
        max_ingested_at = new_orders_df.agg(F.max(ingested_at)).first()[0]
        if max_ingested_at is not None:
            state[SUMMARY_WATERMARK_KEY] = max_ingested_at.isoformat()

        partial_aggregates = [
            register_new_orders(transaction, new_orders_df, seen_ids_table),
            new_orders_df.groupBy("customer_id").agg(*commerce.order_measures()),
        ]
        updates_df = union_all(partial_aggregates).withColumns(
            {"first_run": lit(run_number), "last_run": lit(run_number)}
        )
        RUNNING_SUMMARY.merge(transaction, checkpoint(_merge_summaries(updates_df)))

    change_type = (
        when(col("first_run") == run_number, "inserted")
        .when(col("last_run") == run_number, "updated")
        .otherwise("unchanged")
    )
    summary_df = transaction.read(RUNNING_SUMMARY.name)
    return summary_df.withColumn("change", change_type).drop("first_run", "last_run")
