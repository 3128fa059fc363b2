"""Distinct counts at multiple grouping levels, without shuffling the table once per level."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from martloom.functions.numbers import total
from martloom.operators.nested import union_all

# Maps a value at the finest grain to the coarser grouping cell it rolls up to, such as a date to the
# first day of its week. Both input and output are non-null dates or numbers.
GroupingLevel = Callable[[Column], Column]

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error of about 0.8%.
SKETCH_BITS = 14


def explode_grouping_cells(
    df: DataFrame,
    grain_values: Column,
    levels: Sequence[GroupingLevel],
    *passthrough_columns: str,
) -> DataFrame:
    """Explode each row into one row per zero-based ``level`` and distinct ``cell`` that its
    ``grain_values`` array rolls up to, retaining ``passthrough_columns``."""
    cells_per_level = array(
        *[array_distinct(transform(grain_values, level)) for level in levels]
    )
    return df.select(
        posexplode(cells_per_level).alias("level", "_cells"), *passthrough_columns
    ).select("level", explode("_cells").alias("cell"), *passthrough_columns)


def aggregate_per_cell(
    df: DataFrame,
    grain_column: str,
    levels: Sequence[GroupingLevel],
    id_columns: Mapping[str, str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Count distinct non-null values of ``id_columns`` and sum ``measures`` per ``level`` and ``cell``.

    The id columns must share a data type. They are read and shuffled once to collect each id's set of
    ``grain_column`` values, which is bounded by that column's cardinality regardless of the id's row count.
    Measures are read separately and summed at the finest grain, so ``df`` should be a plain scan. Only these
    aggregates are replicated for each level.
    """
    id_counts = [
        count_if(col("_member") == index).alias(name)
        for index, name in enumerate(id_columns)
    ]
    # Spark uses sort-based aggregation to collect sets, which is fast only if the first key has high cardinality.
    counts_by_grain_set = (
        df.select(
            posexplode(array(*id_columns.values())).alias("_member", "_id"),
            grain_column,
        )
        .filter(col("_id").isNotNull())
        .groupBy("_id", "_member")
        .agg(collect_set(grain_column).alias("_details"))
        .groupBy("_details")
        .agg(*id_counts)
    )
    sums = df.filter(col(grain_column).isNotNull()).groupBy(grain_column)
    sums = sums.agg(
        array(grain_column).alias("_details"),
        *[F.sum(value).alias(name) for name, value in measures.items()],
    )
    cells = explode_grouping_cells(
        union_all([counts_by_grain_set, sums]),
        col("_details"),
        levels,
        *id_columns,
        *measures,
    )
    return cells.groupBy("level", "cell").agg(
        *[total(name).alias(name) for name in (*id_columns, *measures)]
    )


def rolling_approx_distinct(
    df: DataFrame, date_column: str, id_column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Return the row count (``rows``) for each date present, and the approximate distinct id count
    (``distinct_<window_size>``) for each trailing window of calendar days ending on that date.

    The table is scanned once to build one HyperLogLog sketch per day. Only the sketches are replicated and merged.
    """
    daily_sketches = df.groupBy(date_column).agg(
        count("*").alias("rows"),
        hll_sketch_agg(id_column, SKETCH_BITS).alias("_sketch"),
    )
    day_offset = col("_age")
    replicated_sketches = daily_sketches.withColumn(
        "_age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
    )

    def estimate_distinct(window_size: int) -> Column:
        merged = hll_union_agg(when(day_offset < window_size, col("_sketch")))
        # Merging a sketch with itself discards its running estimate, which depends on row order.
        return hll_sketch_estimate(hll_union(merged, merged)).alias(
            f"distinct_{window_size}"
        )

    return (
        replicated_sketches.groupBy(
            date_add(date_column, day_offset).alias(date_column)
        )
        .agg(
            F.max(when(day_offset == 0, col("rows"))).alias("rows"),
            *map(estimate_distinct, window_sizes),
        )
        .filter(col("rows").isNotNull())
    )
