"""Staging models for orders, customers and products, and the two customer marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    row_number,
    when,
)

from martloom.functions.bands import customer_segment
from martloom.functions.numbers import (
    MONEY_TYPE,
    safe_divide,
    round_half_away,
    total,
    zero_fill,
)
from martloom.functions.temporal import EPOCH, timestamp_ntz_literal
from martloom.functions.text import lower_case
from martloom.operators.skew import transform_with_skew_handling
from martloom.operators.versions import first_per_key, flag_first_per_key

# Accepted order statuses.
ORDER_STATUSES = ("completed", "pending", "cancelled")
STATUS_COUNT_COLUMNS = tuple(f"{status}_orders" for status in ORDER_STATUSES)
REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_date")

# Salt columns that distribute order rows across tasks, even when many rows share an order id.
ORDER_SALT_COLUMNS = ("order_id", "order_date", "quantity", "unit_price")

# Columns that can differ between versions of an order, listed by tie-breaking priority.
ORDER_DETAIL_COLUMNS = (
    "status",
    "customer_id",
    "order_date",
    "product_name",
    "quantity",
    "unit_price",
)


def line_total() -> Column:
    """Return quantity times unit price as an exact monetary amount."""
    return (col("quantity") * col("unit_price")).cast(MONEY_TYPE)


def is_completed() -> Column:
    return col("status") == "completed"


def completed_revenue() -> Column:
    """Sum the line totals of completed rows, returning 0 if there are none."""
    return total(when(is_completed(), line_total()))


def stage_orders(raw_orders: DataFrame, run_time: datetime) -> DataFrame:
    """Stage orders and add line totals. No rows are filtered; invalid rows are left to the data tests."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        col("order_date").cast("date"),
        "product_name",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
        "status",
        timestamp_ntz_literal(run_time).alias("loaded_at"),
    )


def stage_customers(raw_customers: DataFrame, run_time: datetime) -> DataFrame:
    """Stage customers, lowercasing ``email`` and casting ``created_at`` to a date."""
    return raw_customers.select(
        "customer_id",
        "customer_name",
        lower_case(col("email")).alias("email"),
        "city",
        "country",
        col("created_at").cast("date"),
        timestamp_ntz_literal(run_time).alias("loaded_at"),
    )


def stage_products(raw_products: DataFrame, run_time: datetime) -> DataFrame:
    """Stage products and add the margin, as an amount and as a percentage of price (null if the price is 0)."""
    margin = col("unit_price") - col("cost_price")
    return raw_products.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "cost_price",
        margin.alias("margin"),
        round_half_away(safe_divide(margin, col("unit_price")) * 100, 2).alias(
            "margin_pct"
        ),
        "supplier",
        timestamp_ntz_literal(run_time).alias("loaded_at"),
    )


def deduplicate_products_by_name(products: DataFrame) -> DataFrame:
    """Keep the product with the smallest id for each name, since orders reference products only by name."""
    named_products = products.filter(col("product_name").isNotNull())
    return first_per_key(named_products, ["product_name"], ["product_id"])


def order_measures() -> list[Column]:
    """Return the status count, revenue and date aggregates for the order summary. Duplicate rows are included."""
    status_counts = [
        count_if(col("status") == status).alias(name)
        for status, name in zip(ORDER_STATUSES, STATUS_COUNT_COLUMNS, strict=True)
    ]
    return [
        *status_counts,
        F.sum(when(is_completed(), line_total()).otherwise(0)).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def orders_summary(
    orders: DataFrame, run_time: datetime, ids_are_unique: bool = False
) -> DataFrame:
    """Aggregate orders by customer id, including ids with no matching customer.

    The distinct count makes Spark aggregate by customer and order first, which distributes a
    skewed customer's orders across all tasks. Set ``ids_are_unique`` to skip that shuffle when
    each order has exactly one row.
    """
    order_count = count("order_id") if ids_are_unique else count_distinct("order_id")
    summary = orders.groupBy("customer_id").agg(
        order_count.alias("total_orders"), *order_measures()
    )
    return summary.withColumn("updated_at", timestamp_ntz_literal(run_time))


def orders_summary_in_one_shuffle(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Compute ``orders_summary``, limiting the distinct count's second shuffle to hot customer keys.

    All other rows are repartitioned by customer, and duplicate order ids are set to null.
    ``orders`` is read up to three times, so this only helps if it is a plain scan and ``total_orders`` is used.
    """

    def summarize_non_skewed(df: DataFrame) -> DataFrame:
        is_first = (
            row_number().over(
                Window.partitionBy("customer_id", "order_id").orderBy("order_id")
            )
            == 1
        )
        with_unique_ids = df.repartition("customer_id").withColumn(
            "order_id", when(is_first, col("order_id"))
        )
        return orders_summary(with_unique_ids, run_time, ids_are_unique=True)

    return transform_with_skew_handling(
        orders,
        ["customer_id"],
        summarize_non_skewed,
        lambda df: orders_summary(df, run_time),
    )


def customer_orders(
    customers: DataFrame, summary: DataFrame, run_time: datetime
) -> DataFrame:
    """Enrich every customer with order counts, revenue and segment. Orders with no matching customer are dropped."""
    measures = ("total_orders", *STATUS_COUNT_COLUMNS, "total_revenue")
    return customers.join(summary, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "email",
        "city",
        "country",
        col("created_at").alias("customer_since"),
        *[zero_fill(summary[name]).alias(name) for name in measures],
        "first_order_date",
        "last_order_date",
        customer_segment(summary["total_orders"]).alias("customer_segment"),
        timestamp_ntz_literal(run_time).alias("updated_at"),
    )


def segment_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the segment of each known customer with at least one order row."""
    segment = customer_segment(count_distinct("order_id")).alias("customer_segment")
    return (
        orders.groupBy("customer_id")
        .agg(segment)
        .join(customers, "customer_id", "semi")
    )


def version_sort_keys() -> list[Column]:
    """Return sort keys that rank an order's current version first: latest ingestion time, then detail
    columns ascending with nulls last. Ties are broken by content, so input row order never matters.
    """
    age = timestamp_ntz_literal(EPOCH) - col("ingested_at")
    tiebreakers = [
        sort_key
        for name in ORDER_DETAIL_COLUMNS
        for sort_key in (isnull(name), col(name))
    ]
    return [age, *tiebreakers]


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the current version of each order with a non-null id."""
    orders_with_id = raw_orders.filter(col("order_id").isNotNull())
    return first_per_key(orders_with_id, ["order_id"], version_sort_keys())


def validate_orders(raw_orders: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each order row, or null if the row is valid.

    A row is valid if its required columns are non-null, its status is accepted or null, and it is the
    current version among the order's rows that pass those checks.
    """
    validation_error = coalesce(
        *[when(isnull(name), f"missing_{name}") for name in REQUIRED_ORDER_COLUMNS],
        when(~col("status").isin(*ORDER_STATUSES), "unknown_status"),
    )
    sort_keys = [col("reason").isNotNull(), *version_sort_keys()]
    flagged = flag_first_per_key(
        raw_orders.withColumn("reason", validation_error),
        ["order_id"],
        sort_keys,
        "_wins",
    )
    reason = coalesce("reason", when(~col("_wins"), "superseded"))
    return flagged.withColumn("reason", reason).drop("_wins")
