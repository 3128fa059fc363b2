"""Tables updated incrementally from a stream of order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.bands import customer_segment
from martloom.functions.numbers import total
from martloom.models.commerce import (
    completed_revenue,
    current_orders,
    is_completed,
    line_total,
)
from martloom.operators.nested import union_all
from martloom.session import checkpoint
from martloom.sources.keyed import KeyedTable
from martloom.sources.warehouse import Transaction, Warehouse
from martloom.streaming.runner import POLL_SECONDS, Interval, start_stream
from martloom.streaming.totals import apply_deltas
from martloom.workflows.incremental import DELIVERY_COLUMNS, register_new_orders

DAILY_REVENUE = "daily_revenue"
CUSTOMER_SEGMENTS = "customer_segments"


def start_daily_revenue_stream(
    orders: DataFrame, warehouse: Warehouse, interval: Interval = POLL_SECONDS
) -> StreamingQuery:
    """Maintain order counts and revenue in ``daily_revenue``, using the latest version of each order."""
    orders_table = KeyedTable(f"{DAILY_REVENUE}_orders", ["order_id"], current_orders)
    measures = {
        "total_orders": lit(1),
        "completed_orders": is_completed().cast("int"),
        "pending_orders": (col("status") == "pending").cast("int"),
        "revenue": when(is_completed(), line_total()),
    }

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        deltas = orders_table.merge(transaction, batch).signed()
        dated_deltas = deltas.filter(col("order_date").isNotNull())
        apply_deltas(transaction, DAILY_REVENUE, dated_deltas, ["order_date"], measures)

    return start_stream(
        DAILY_REVENUE,
        orders.select(*DELIVERY_COLUMNS),
        warehouse,
        process_batch,
        interval,
    )


def start_customer_segments_stream(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: Interval = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain the order count, revenue and segment in ``customer_segments`` for every customer in the
    static ``customers`` DataFrame. Orders from unknown customers are ignored."""
    segments_table = KeyedTable(
        CUSTOMER_SEGMENTS, ["customer_id"], _merge_customer_totals
    )
    customer_ids = customers.select("customer_id")

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        partial_totals = [
            register_new_orders(transaction, batch, f"{CUSTOMER_SEGMENTS}_ids"),
            batch.groupBy("customer_id").agg(
                count("*").alias("order_rows"),
                completed_revenue().alias("total_revenue"),
            ),
        ]
        if CUSTOMER_SEGMENTS not in transaction:
            partial_totals.append(customer_ids)
        deltas = _merge_customer_totals(union_all(partial_totals)).join(
            customer_ids, "customer_id", "semi"
        )
        segments_table.merge(transaction, checkpoint(deltas))

    input_stream = orders.select(
        "order_id", "customer_id", "quantity", "unit_price", "status"
    )
    return start_stream(
        CUSTOMER_SEGMENTS, input_stream, warehouse, process_batch, interval
    )


def _merge_customer_totals(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("customer_id").agg(
        *[
            total(name).alias(name)
            for name in ("order_rows", "total_orders", "total_revenue")
        ]
    )
    order_count = when(col("order_rows") > 0, col("total_orders"))
    return totals.withColumn("customer_segment", customer_segment(order_count))
