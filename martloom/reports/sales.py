"""Sales reports that require row-level order data: trends, products and the effect of weather."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    desc,
    lit,
    stddev_pop,
    when,
)

from martloom.functions.numbers import safe_divide, total, zero_fill
from martloom.functions.temporal import month_number, period_start
from martloom.models import commerce
from martloom.models.commerce import (
    ORDER_SALT_COLUMNS,
    completed_revenue,
    is_completed,
    line_total,
)
from martloom.models.weather import DAILY_MEASURES
from martloom.operators.distinct import rolling_approx_distinct
from martloom.operators.joins import lookup_join
from martloom.operators.nested import union_all
from martloom.operators.quality import all_not_null
from martloom.operators.sequences import with_global_row_number, rank_top_n
from martloom.operators.skew import reduce_by_key
from martloom.reports.customers import ALL_SEGMENTS, in_segment
from martloom.session import checkpoint, materialize

PLACE_DAY_KEY = ["place_id", "order_date"]

# Candidates to fetch per requested recent order. Over-fetching allows for orders whose date has changed.
CANDIDATE_FACTOR = 3


def weekly_revenue(
    orders: DataFrame,
    customers: DataFrame,
    start: date,
    end: date,
    segment: str = ALL_SEGMENTS,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return order counts and revenue per week from ``start`` to ``end``, including weeks without orders.

    ``segment`` filters to known customers in that segment, based on their full order history.
    ``products`` filters to orders with a matching ``product_name``.
    """
    filtered = orders.filter(col("order_date").between(start, end))
    if products is not None:
        filtered = lookup_join(
            filtered,
            products.select("product_name").distinct(),
            ["product_name"],
            "semi",
            ORDER_SALT_COLUMNS,
        )
    if segment != ALL_SEGMENTS:
        segment_members = commerce.segment_buyers(orders, customers).filter(
            in_segment(segment)
        )
        filtered = lookup_join(
            filtered,
            materialize(segment_members.select("customer_id")),
            ["customer_id"],
            "semi",
            ORDER_SALT_COLUMNS,
        )
    sales = filtered.groupBy(
        period_start(col("order_date"), "week").alias("week_start")
    ).agg(
        count_distinct("order_id").alias("total_orders"),
        completed_revenue().alias("revenue"),
    )
    day_offsets = orders.sparkSession.range(0, (end - start).days + 1, numPartitions=1)
    day = date_add(lit(start), col("id").cast("int"))
    date_spine = day_offsets.select(period_start(day, "week").alias("week_start"))
    return (
        union_all([sales, date_spine])
        .groupBy("week_start")
        .agg(
            total("total_orders").alias("total_orders"),
            total("revenue").alias("revenue"),
        )
    )


def product_performance(orders: DataFrame) -> DataFrame:
    """Aggregate sales per ordered product name, ranked by descending revenue."""
    valid_orders = orders.filter(col("product_name").isNotNull())

    def count_distinct_per_product(id_col: str, output_col: str) -> DataFrame:
        pairs = valid_orders.select("product_name", id_col).dropna()
        distinct_pairs = reduce_by_key(
            pairs, pairs.columns, lambda df: df.distinct(), like=orders
        )
        return distinct_pairs.groupBy("product_name").agg(
            F.count("*").alias(output_col)
        )

    sums = valid_orders.groupBy("product_name").agg(
        total(when(is_completed(), col("quantity"))).alias("units_sold"),
        count_if(col("status") == "cancelled").alias("cancelled_orders"),
        completed_revenue().alias("revenue"),
    )
    # A single aggregation would triple the rows and keep all the sum buffers for every order and customer.
    partial_aggs = union_all(
        [
            count_distinct_per_product("order_id", "total_orders"),
            count_distinct_per_product("customer_id", "customers"),
            sums,
        ]
    )
    products = partial_aggs.groupBy("product_name").agg(
        *[total(name).alias(name) for name in partial_aggs.columns[1:]]
    )
    return with_global_row_number(products, [desc("revenue"), "product_name"])


def product_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each staged product's list-price and realized margin on completed orders."""
    product_sales = (
        orders.filter(is_completed() & all_not_null(["quantity", "unit_price"]))
        .groupBy("product_name")
        .agg(
            F.sum("quantity").alias("units_sold"), F.sum(line_total()).alias("revenue")
        )
    )
    units = col("units_sold")
    return product_sales.join(
        commerce.deduplicate_products_by_name(products), "product_name"
    ).select(
        "product_id",
        "product_name",
        "category",
        "supplier",
        units,
        "revenue",
        (units * col("margin")).alias("list_margin"),
        (col("revenue").cast("double") - units * col("cost_price")).alias(
            "realized_margin"
        ),
    )


def lifetime_value_trend(orders: DataFrame) -> DataFrame:
    """Compute each customer's revenue and its running total for every month with orders.

    Orders are pre-aggregated by month, so a window partition holds one row per month, not per order.
    """
    monthly_revenue = (
        orders.filter(all_not_null(["customer_id", "order_date"]))
        .groupBy("customer_id", period_start(col("order_date"), "month").alias("month"))
        .agg(completed_revenue().alias("revenue"))
    )
    running_window = Window.partitionBy("customer_id").orderBy("month")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    month = month_number(col("month"))
    return monthly_revenue.withColumns(
        {
            "lifetime_value": F.sum("revenue").over(running_window),
            "months_since_first": month - F.min(month).over(running_window),
        }
    )


def recent_activity(
    raw_orders: DataFrame, customers: DataFrame, count: int = 20
) -> DataFrame:
    """Return the current version of the latest ``count`` orders, with customer names."""
    latest_orders = _get_latest_orders(raw_orders, count)
    # Both broadcasts hold at most `count` rows, so the customer table is never shuffled.
    customer_names = customers.select("customer_id", "customer_name").join(
        broadcast(latest_orders.select("customer_id")), "customer_id", "semi"
    )
    return latest_orders.join(broadcast(customer_names), "customer_id", "left").select(
        "order_id",
        "position",
        "order_date",
        "customer_id",
        "customer_name",
        "product_name",
        "status",
        line_total().alias("line_total"),
    )


def active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each order date's row count and approximate distinct customers over each trailing window."""
    valid_orders = orders.filter(all_not_null(["customer_id", "order_date"]))
    daily_counts = rolling_approx_distinct(
        valid_orders, "order_date", "customer_id", window_days
    )
    return daily_counts.toDF(
        "order_date", "order_rows", *[f"customers_{days}d" for days in window_days]
    )


def reconcile_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Break down monthly order row counts and revenue by whether the customer mart covers them."""
    month = period_start(col("order_date"), "month").alias("month")
    monthly_sales = orders.groupBy("customer_id", month).agg(
        F.count("*").alias("order_rows"), completed_revenue().alias("revenue")
    )
    known_customers = customers.select("customer_id", lit(True).alias("known"))
    bucket = (
        when(col("customer_id").isNull(), "no_customer")
        .when(col("known"), "in_mart")
        .otherwise("unknown_customer")
    )
    return (
        monthly_sales.join(known_customers, "customer_id", "left")
        .groupBy("month", bucket.alias("bucket"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.count("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def place_sales(
    orders: DataFrame, customers: DataFrame, places: DataFrame
) -> DataFrame:
    """Aggregate daily orders and revenue by the customer's place of residence."""
    city_key = ["city", "country"]
    customer_places = lookup_join(
        customers.select("customer_id", *city_key),
        places.select("place_id", *city_key),
        city_key,
        "inner",
    )
    dated_orders = orders.filter(col("order_date").isNotNull())
    revenue = when(is_completed(), line_total()).alias("revenue")
    order_amounts = dated_orders.select(
        "order_id", "customer_id", "order_date", revenue
    )
    orders_with_place = lookup_join(
        order_amounts,
        materialize(customer_places.drop(*city_key)),
        ["customer_id"],
        "inner",
    ).drop("customer_id")

    def sum_revenue_per_order(df: DataFrame) -> DataFrame:
        return df.groupBy(*PLACE_DAY_KEY, "order_id").agg(
            F.sum("revenue").alias("revenue")
        )

    return (
        reduce_by_key(
            orders_with_place,
            ["order_id", "order_date"],
            sum_revenue_per_order,
            like=dated_orders,
        )
        .groupBy(*PLACE_DAY_KEY)
        .agg(
            F.count("order_id").alias("total_orders"), total("revenue").alias("revenue")
        )
    )


def weather_orders(sales: DataFrame, place_weather: DataFrame) -> DataFrame:
    """Left join ``place_sales`` output to the weather for the same place and day."""
    weather = place_weather.withColumnRenamed("forecast_date", "order_date")
    return sales.join(
        weather.withColumn("has_weather", lit(True)), PLACE_DAY_KEY, "left"
    ).select(
        *sales.columns,
        col("has_weather").isNotNull().alias("has_weather"),
        *DAILY_MEASURES,
    )


def weather_days(
    orders: DataFrame, customers: DataFrame, places: DataFrame, place_weather: DataFrame
) -> DataFrame:
    """Return each place's days with non-null temperature and precipitation, joined to ``place_sales``.

    Days without sales are zero-filled, but days after the latest order overall are treated as future
    dates and excluded. Orders before the first weather day are filtered out at the scan.
    """
    last_order_date = orders.agg(F.max("order_date")).scalar()
    is_valid_day = all_not_null(["temperature_max_c", "precipitation_mm"]) & (
        col("forecast_date") <= last_order_date
    )
    daily_weather = materialize(
        place_weather.filter(is_valid_day).withColumnRenamed(
            "forecast_date", "order_date"
        )
    )
    first_weather_date = lit(daily_weather.agg(F.min("order_date")).first()[0])
    sales = place_sales(
        orders.filter(col("order_date") >= first_weather_date), customers, places
    )
    return daily_weather.join(sales, PLACE_DAY_KEY, "left").withColumns(
        {name: zero_fill(name) for name in ("total_orders", "revenue")}
    )


def weather_correlation(daily_sales: DataFrame) -> DataFrame:
    """Compute each place's Pearson correlation of revenue with temperature and with precipitation from
    ``weather_days`` output. A correlation is null if either variable is constant."""
    revenue = col("revenue").cast("double")

    def correlate_with_revenue(measure: str) -> Column:
        has_variance = (F.min(revenue) < F.max(revenue)) & (
            F.min(measure) < F.max(measure)
        )
        stddev_product = stddev_pop(revenue) * stddev_pop(measure)
        return when(
            has_variance, safe_divide(covar_pop(revenue, measure), stddev_product)
        )

    return daily_sales.groupBy("place_id").agg(
        F.count("*").alias("days"),
        correlate_with_revenue("temperature_max_c").alias("corr_temperature"),
        correlate_with_revenue("precipitation_mm").alias("corr_precipitation"),
    )


def _get_latest_orders(raw_orders: DataFrame, count: int) -> DataFrame:
    """Return the current version of the latest ``count`` orders, ranked from 1.

    Deduplicating every order would shuffle the whole table, so candidates from the latest rows are
    tried first. Orders whose current version still matches a candidate's date and id form an exact
    prefix of the full ranking. If there are too few, fall back to deduplicating all orders.
    """
    sort_cols = ["order_date", "order_id"]
    sort_order = [desc(name) for name in sort_cols]
    order_keys = raw_orders.filter(all_not_null(sort_cols)).select(*sort_cols)
    latest_dates = (
        order_keys.select("order_date")
        .distinct()
        .orderBy(desc("order_date"))
        .limit(count)
    )
    recent_keys = order_keys.filter(
        col("order_date") >= latest_dates.agg(F.min("order_date")).scalar()
    )
    candidate_keys = broadcast(
        checkpoint(
            recent_keys.distinct().orderBy(*sort_order).limit(count * CANDIDATE_FACTOR)
        )
    )
    candidate_orders = commerce.current_orders(
        raw_orders.join(candidate_keys, "order_id", "semi")
    )
    latest_orders = checkpoint(
        rank_top_n(
            candidate_orders.join(candidate_keys, sort_cols, "semi"), sort_order, count
        )
    )
    if latest_orders.count() == count:
        return latest_orders
    dated_orders = commerce.current_orders(raw_orders).filter(all_not_null(sort_cols))
    return checkpoint(rank_top_n(dated_orders, sort_order, count))
