"""Reports on rows that fail data quality checks, with enough detail to fix them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    transform,
    when,
)

from martloom.functions.numbers import total
from martloom.functions.temporal import period_start
from martloom.models.commerce import completed_revenue
from martloom.models.suites import FORECAST_RANGES
from martloom.operators.quality import InRange, all_not_null


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``required_columns``, naming the column in ``column_name``."""
    null_columns = array_compact(
        array(*[when(isnull(name), name) for name in required_columns])
    )
    return df.filter(~all_not_null(required_columns)).select(
        explode(null_columns).alias("column_name"), "*"
    )


def find_duplicate_keys(
    df: DataFrame, key: str, detail_columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate ``key`` with ``n_records`` and ``n_versions``, the distinct count of
    ``detail_columns``. One version indicates exact duplicates; more indicate conflicting records.
    """
    version_counts = (
        df.filter(col(key).isNotNull()).groupBy(key, *detail_columns).count()
    )
    key_counts = version_counts.groupBy(key).agg(
        F.sum("count").alias("n_records"), count("*").alias("n_versions")
    )
    return key_counts.filter(col("n_records") > 1)


def count_orphaned_records(
    child: DataFrame, parent: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row counting the ``child`` rows and distinct foreign keys, and how many of each
    have no match in ``parent``. Keys containing a null are excluded."""
    child_key_counts = child.filter(all_not_null(join_keys)).groupBy(*join_keys).count()
    parent_keys = parent.select(*join_keys).distinct().withColumn("found", lit(True))
    is_orphaned = col("found").isNull()
    return child_key_counts.join(parent_keys, list(join_keys), "left").agg(
        total("count").alias("linked_rows"),
        count("*").alias("linked_keys"),
        total(when(is_orphaned, col("count"))).alias("dangling_rows"),
        count_if(is_orphaned).alias("dangling_keys"),
    )


def rejections_by_reason(validated_orders: DataFrame) -> DataFrame:
    """Count rejected order rows and sum their completed revenue by load month and rejection reason."""
    load_month = period_start(to_date("ingested_at"), "month").alias("load_month")
    rejected_orders = validated_orders.filter(col("reason").isNotNull())
    return rejected_orders.groupBy(load_month, "reason").agg(
        count("*").alias("order_rows"), completed_revenue().alias("revenue")
    )


def find_out_of_range_readings(envelopes: DataFrame) -> DataFrame:
    """Return out-of-range daily and hourly forecast values, deduplicated per fetch.

    An array is exploded only if its minimum or maximum is out of range, and only the violations
    are shuffled.
    """

    def find_violations(series: str, check: InRange) -> Column:
        values = col(f"data.{series}.{check.column}")
        times = col(f"data.{series}.time")
        readings = transform(
            values,
            lambda value, index: struct(
                lit(check.column).alias("measure"),
                (index + 1).cast("bigint").alias("position"),
                get(times, index).alias("time_text"),
                value.alias("reading"),
            ),
        )
        violations = F.filter(readings, lambda entry: check.rejects(entry["reading"]))
        has_violations = check.rejects(array_min(values)) | check.rejects(
            array_max(values)
        )
        return when(has_violations, violations).otherwise(array())

    violation_arrays = [
        find_violations(name, check)
        for name, checks in FORECAST_RANGES.items()
        for check in checks
    ]
    return (
        envelopes.select(
            "fetch_id",
            "data.latitude",
            "data.longitude",
            inline(concat(*violation_arrays)),
        )
        .select(
            "fetch_id",
            "measure",
            "position",
            "latitude",
            "longitude",
            "time_text",
            "reading",
        )
        .distinct()
    )
