"""KPIs and tables for the overview, sales and customer pages, derived from the customer mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from martloom.functions import labels
from martloom.functions.bands import SEGMENTS
from martloom.functions.numbers import exact_ratio, safe_divide, total, zero_fill
from martloom.functions.text import lower_case
from martloom.models.commerce import ORDER_STATUSES, STATUS_COUNT_COLUMNS
from martloom.operators.quantiles import estimate_percentiles
from martloom.operators.sequences import (
    with_global_row_number,
    with_global_and_tiered_row_numbers,
    rank_top_n,
)
from martloom.session import materialize

ALL_SEGMENTS = "All"


def filter_paying_customers(mart: DataFrame) -> DataFrame:
    return mart.filter(col("total_revenue") > 0)


def in_segment(segment: str) -> Column:
    """Build the predicate for the page's segment filter. ``All`` matches every row."""
    if segment not in (*SEGMENTS, ALL_SEGMENTS):
        raise ValueError(f"Unknown segment: {segment!r}")
    return lit(True) if segment == ALL_SEGMENTS else col("customer_segment") == segment


def overview_kpis(mart: DataFrame) -> DataFrame:
    """Return one row with total and active customers, revenue, orders and average completed order value."""
    revenue = total("total_revenue")
    return mart.agg(
        F.count("*").alias("total_customers"),
        count_if(col("total_orders") > 0).alias("active_customers"),
        revenue.alias("total_revenue"),
        total("total_orders").alias("total_orders"),
        safe_divide(revenue, total("completed_orders")).alias("avg_order_value"),
        labels.money_label(revenue).alias("revenue_label"),
    )


def sales_kpis(mart: DataFrame) -> DataFrame:
    """Return one row with orders by status, revenue, average revenue per customer and percent completed."""
    completion_rate = exact_ratio(
        total("completed_orders") * 100, total("total_orders"), 0
    )
    return mart.agg(
        *[
            total(name).alias(name)
            for name in ("total_orders", "total_revenue", *STATUS_COUNT_COLUMNS)
        ],
        zero_fill(safe_divide(total("total_revenue"), F.count("*"))).alias(
            "avg_customer_value"
        ),
        completion_rate.cast("bigint").alias("completion_rate"),
    )


def status_breakdown(mart: DataFrame) -> DataFrame:
    """Return the order count and stacked-bar span (``x1`` to ``x2``) for each status that has orders."""
    spans, start = [], lit(0).cast("bigint")
    for status, column in zip(ORDER_STATUSES, STATUS_COUNT_COLUMNS, strict=True):
        end = start + total(column)
        spans.append(
            struct(
                lit(status.capitalize()).alias("status"),
                total(column).alias("order_count"),
                start.alias("x1"),
                end.alias("x2"),
            )
        )
        start = end
    status_counts = mart.agg(array(*spans).alias("spans")).select(inline("spans"))
    return status_counts.filter(col("order_count") > 0)


def segment_distribution(mart: DataFrame) -> DataFrame:
    """Return customer count, revenue and average orders per segment, with three rankings: by
    customer count, by revenue, and by top customer revenue (the filter menu order)."""

    def rank_by(measure: str) -> Column:
        # An unpartitioned window is safe here: one row per segment, so four at most.
        window = Window.orderBy(desc(measure), "customer_segment")
        return row_number().over(window).cast("bigint")

    segment_metrics = mart.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("total_revenue").alias("segment_revenue"),
        avg("total_orders").alias("avg_orders"),
        F.max("total_revenue").alias("best_revenue"),
    )
    rank_columns = {
        "count_position": rank_by("customer_count"),
        "revenue_position": rank_by("segment_revenue"),
        "menu_position": rank_by("best_revenue"),
    }
    return segment_metrics.withColumns(rank_columns).drop("best_revenue")


def segment_kpis(mart: DataFrame) -> DataFrame:
    """Return customer count, revenue and average orders per segment filter option, including empty ones."""

    def build_kpi_struct(segment: str) -> Column:
        segment_filter = in_segment(segment)
        customer_count = count_if(segment_filter)
        return struct(
            lit(segment).alias("segment_filter"),
            customer_count.alias("customers_shown"),
            total(when(segment_filter, col("total_revenue"))).alias("total_revenue"),
            exact_ratio(
                total(when(segment_filter, col("total_orders"))), customer_count, 1
            ).alias("avg_orders"),
        )

    kpi_structs = array(*map(build_kpi_struct, (ALL_SEGMENTS, *SEGMENTS)))
    return mart.agg(kpi_structs.alias("choices")).select(inline("choices"))


def geo_distribution(mart: DataFrame) -> DataFrame:
    """Return customer count and revenue per city and country, ranked by descending revenue."""
    city_metrics = mart.groupBy("city", "country").agg(
        F.count("*").alias("customers"), F.sum("total_revenue").alias("revenue")
    )
    sort_order = [desc("revenue"), asc_nulls_last("city"), asc_nulls_last("country")]
    return with_global_row_number(city_metrics, sort_order)


def top_customers(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` paying customers by revenue."""
    paying_customers = filter_paying_customers(mart).select(
        "customer_id", "customer_name", "total_revenue"
    )
    return rank_top_n(paying_customers, _revenue_sort_order(), count).select(
        "customer_id",
        "position",
        "customer_name",
        "total_revenue",
        labels.thousands_label(col("total_revenue")).alias("revenue_label"),
    )


def revenue_ranking(mart: DataFrame) -> DataFrame:
    """Rank all paying customers by revenue and by order count, and add their revenue share."""
    paying_customers = filter_paying_customers(mart).select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "total_orders",
        "total_revenue",
    )
    ranked = with_global_and_tiered_row_numbers(
        paying_customers,
        _revenue_sort_order(),
        "revenue_position",
        "total_orders",
        "orders_position",
    )
    revenue = col("total_revenue")
    grand_total = paying_customers.agg(F.sum(revenue)).scalar()
    return ranked.withColumns(
        {
            "revenue_share": safe_divide(revenue, grand_total),
            "revenue_pct": exact_ratio(revenue * 100, grand_total, 1),
        }
    )


def customer_contributions(mart: DataFrame) -> DataFrame:
    """Rank paying customers by descending revenue, with revenue and share formatted for display."""
    display_columns = ["customer_name", "customer_segment", "total_orders"]
    # Materialize first: a sort scans its input twice, which would recompute the customer-orders join.
    paying_customers = materialize(
        filter_paying_customers(mart).select(
            "customer_id", *display_columns, "total_revenue"
        )
    )
    ranked = customers_by_revenue(paying_customers)
    revenue = col("total_revenue")
    revenue_pct = exact_ratio(revenue * 100, ranked.agg(F.sum(revenue)).scalar(), 1)
    return ranked.withColumns(
        {
            "revenue_label": labels.short_money_label(revenue),
            "share_label": labels.percent_label(revenue_pct),
        }
    ).drop("total_revenue")


def customer_table(
    mart: DataFrame, segment: str = ALL_SEGMENTS, search: str = ""
) -> DataFrame:
    """Build the customer detail table for one or all segments, ranked by descending revenue.

    Every term in ``search`` must appear in the customer's name, email or city (case-insensitive).
    """
    display_columns = [
        "customer_name",
        "email",
        "city",
        "customer_segment",
        "total_orders",
        "total_revenue",
        "completed_orders",
        "pending_orders",
    ]
    filtered = mart.filter(in_segment(segment))
    searchable_text = lower_case(concat_ws(" ", "customer_name", "email", "city"))
    for term in search.split():
        filtered = filtered.filter(searchable_text.contains(lower_case(lit(term))))
    ranked = customers_by_revenue(filtered.select("customer_id", *display_columns))
    return ranked.withColumn(
        "revenue_label", labels.short_money_label(col("total_revenue"))
    )


def customers_by_revenue(mart: DataFrame) -> DataFrame:
    """Rank all customers by descending revenue."""
    detail_columns = [
        name for name in mart.columns if name not in ("customer_id", "updated_at")
    ]
    ranked = with_global_row_number(
        mart.select("customer_id", *detail_columns), _revenue_sort_order()
    )
    return ranked.select("customer_id", "position", *detail_columns)


def active_customer_value(mart: DataFrame) -> DataFrame:
    """Return order count and revenue for each customer with at least one order."""
    active_customers = mart.filter(col("total_orders") > 0)
    return active_customers.select(
        "customer_id", "total_orders", "total_revenue", "customer_segment"
    )


def customer_value_percentiles(mart: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of paying customers' revenue per country."""
    return estimate_percentiles(
        filter_paying_customers(mart), ["country"], "total_revenue", "customers"
    )


def _revenue_sort_order() -> list[Column | str]:
    return [desc("total_revenue"), "customer_id"]
