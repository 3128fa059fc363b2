"""Multi-grain sales rollups: time series and the dashboard's filter cube.

Distinct order and customer counts are not additive across cells, and ``cube`` with two distinct
counts would shuffle every order row 24 times. These rollups read and shuffle the ids only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from martloom.functions.bands import SEGMENTS
from martloom.functions.numbers import safe_divide, zero_fill
from martloom.functions.temporal import period_start
from martloom.models import commerce
from martloom.operators.distinct import GroupingLevel, aggregate_per_cell
from martloom.operators.joins import lookup_join
from martloom.operators.sequences import with_global_row_number
from martloom.session import materialize, run_concurrently

# Each cube cell key is a bit-packed integer with one field per dimension, zeroed when rolled up.
# From high to low bits: the month as days since the Unix epoch, the category number, the segment number.
MONTH_SHIFT, CATEGORY_SHIFT = 32, 2
MONTH_MASK = -1 << MONTH_SHIFT
SEGMENT_MASK = (1 << CATEGORY_SHIFT) - 1
CATEGORY_MASK = ~(MONTH_MASK | SEGMENT_MASK)

# Sentinel for a null month. Epoch day 1 (1970-01-02) cannot collide with the start of a month.
NO_MONTH = 1

# Bit flags set in ``rolled_up`` for each rolled-up dimension.
WITHOUT_MONTH = 4
WITHOUT_SEGMENT = 2
WITHOUT_CATEGORY = 1
ROLLUP_MASKS = {
    WITHOUT_MONTH: MONTH_MASK,
    WITHOUT_SEGMENT: SEGMENT_MASK,
    WITHOUT_CATEGORY: CATEGORY_MASK,
}


def revenue_over_time(
    orders: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate orders, customers, revenue and average completed order value per period at each grain."""

    def make_period_level(grain: str) -> GroupingLevel:
        return lambda day: period_start(day, grain)

    facts = _select_sales_facts(
        orders.filter(col("order_date").isNotNull()), col("order_date")
    )
    return _aggregate_sales_by_cell(
        facts, [make_period_level(grain) for grain in grains]
    ).select(
        lit(list(grains))[col("level")].alias("grain"),
        col("cell").alias("period_start"),
        "total_orders",
        "customers",
        "completed_orders",
        "revenue",
        safe_divide(col("revenue"), col("completed_orders")).alias("avg_order_value"),
    )


def sales_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of known customers' sales over month, segment and category.

    A rolled-up dimension is null. The ``rolled_up`` bitmask distinguishes it from a null value: 4 for
    month, 2 for segment and 1 for category.
    """
    category_names = (
        products.filter(col("category").isNotNull()).select("category").distinct()
    )
    categories, segments = run_concurrently(
        orders.sparkSession,
        lambda: with_global_row_number(category_names, ["category"], "category_no"),
        lambda: materialize(commerce.segment_buyers(orders, customers)),
    )
    catalog = lookup_join(
        commerce.deduplicate_products_by_name(products),
        categories,
        ["category"],
        "inner",
    )
    category_lookup = materialize(catalog.select("product_name", "category_no"))
    # Salting the whole catalog is cheaper than rescanning the orders to detect hot product keys.
    categorized = lookup_join(
        orders,
        category_lookup,
        ["product_name"],
        salt_by=commerce.ORDER_SALT_COLUMNS,
        hot=lit(True),
    )
    # Project down to a few numeric columns to keep strings out of the shuffle by customer.
    projected = _select_sales_facts(categorized, _encode_month_and_category())
    facts = lookup_join(
        projected,
        segments,
        ["customer_id"],
        "inner",
        ["order_id", "detail", "revenue"],
        hot=orders,
    )
    encoded_facts = materialize(
        facts.withColumn("detail", col("detail") + _encode_segment()).drop(
            "customer_segment"
        )
    )

    level, cell = col("level"), col("cell")
    epoch_day = nullif(shiftright(cell, MONTH_SHIFT).cast("int"), lit(NO_MONTH))
    segment_no = cell.bitwiseAND(SEGMENT_MASK)
    levels = [
        _make_rollup_level(rolled_up) for rolled_up in range(2 ** len(ROLLUP_MASKS))
    ]
    cube = _aggregate_sales_by_cell(encoded_facts, levels).withColumn(
        "category_no", shiftright(cell.bitwiseAND(CATEGORY_MASK), CATEGORY_SHIFT)
    )
    return cube.join(categories, "category_no", "left").select(
        level.cast("bigint").alias("rolled_up"),
        when(
            level.bitwiseAND(WITHOUT_MONTH) == 0, date_from_unix_date(epoch_day)
        ).alias("month"),
        when(segment_no > 0, lit(list(SEGMENTS))[segment_no]).alias("customer_segment"),
        "category",
        "total_orders",
        "customers",
        "revenue",
    )


def _encode_month_and_category() -> Column:
    """Pack an order row's month and category into a cell key, leaving the segment bits unset."""
    epoch_day = coalesce(
        unix_date(period_start(col("order_date"), "month")), lit(NO_MONTH)
    )
    return shiftleft(epoch_day.cast("bigint"), MONTH_SHIFT) + shiftleft(
        zero_fill("category_no"), CATEGORY_SHIFT
    )


def _encode_segment() -> Column:
    """Encode the segment as its index. No buyer is in the first segment, so 0 is free to mean rolled up."""
    return array_position(lit(list(SEGMENTS)), col("customer_segment")) - 1


def _make_rollup_level(rolled_up: int) -> GroupingLevel:
    rollup_mask = sum(mask for flag, mask in ROLLUP_MASKS.items() if rolled_up & flag)
    return lambda cell: cell.bitwiseAND(~rollup_mask)


def _select_sales_facts(orders: DataFrame, detail: Column) -> DataFrame:
    """Select each order row's ids, ``detail`` key and additive measures."""
    is_completed = commerce.is_completed()
    return orders.select(
        "order_id",
        "customer_id",
        detail.alias("detail"),
        is_completed.cast("int").alias("completed_orders"),
        when(is_completed, commerce.line_total()).alias("revenue"),
    )


def _aggregate_sales_by_cell(
    facts: DataFrame, levels: Sequence[GroupingLevel]
) -> DataFrame:
    """Aggregate ``_select_sales_facts`` output into distinct orders, distinct customers, completed rows
    and revenue per ``level`` and ``cell``."""
    additive_measures = {name: col(name) for name in ("completed_orders", "revenue")}
    return aggregate_per_cell(
        facts,
        "detail",
        levels,
        {"total_orders": "order_id", "customers": "customer_id"},
        additive_measures,
    )
