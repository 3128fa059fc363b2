"""Row numbers, lags and running totals over sequences too large for a single task.

A regular window function sends all rows of a key, or of the whole table, to a single task. These
operators compute the same results from partitions of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from martloom.functions.numbers import integer_divide, zero_fill
from martloom.functions.temporal import EPOCH, timestamp_ntz_literal, seconds_between
from martloom.operators.joins import lookup_join
from martloom.operators.skew import transform_with_skew_handling
from martloom.session import checkpoint, materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort by ``order``, which must have no ties, and add consecutive row numbers starting at 1.

    The sort is range-partitioned and checkpointed to keep it stable. Each partition numbers its own rows,
    offset by the row counts of the preceding partitions, so only one row per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_range")
    ]
    return sorted_df.withColumn(output_col, col(output_col) + offset).drop("_range")


def with_global_and_tiered_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str,
    tier_col: str,
    tier_rank_col: str,
) -> DataFrame:
    """Number rows as in ``with_global_row_number``, and again by ``tier_col`` descending, then ``order``.

    Both numberings share one global sort. Each partition also numbers its rows by tier, and the offsets
    are derived from one count per partition and tier. Those counts are processed in a single task, so
    ``tier_col`` should have low cardinality.
    """
    row_id = monotonically_increasing_id
    sorted_df = checkpoint(
        df.orderBy(*order)
        .withColumns(
            {
                "_cell": struct(spark_partition_id().alias("range"), tier_col),
                rank_col: row_id(),
            }
        )
        .sortWithinPartitions(desc(tier_col), rank_col)
        .withColumn(tier_rank_col, row_id())
    )
    row_count = col("rows")
    running_window = Window.orderBy("_cell.range")
    partition_window = running_window.rangeBetween(0, 0)
    rows_before_partition = F.sum(row_count).over(running_window) - F.sum(
        row_count
    ).over(partition_window)
    rows_before_group = (
        F.sum(row_count).over(Window.orderBy(desc(f"_cell.{tier_col}"), "_cell.range"))
        - row_count
    )
    offsets = (
        sorted_df.groupBy("_cell")
        .agg(
            F.min(rank_col).alias(rank_col),
            F.min(tier_rank_col).alias(tier_rank_col),
            count("*").alias("rows"),
        )
        .select(
            "_cell",
            (rows_before_partition + 1 - F.min(rank_col).over(partition_window)).alias(
                "_shift"
            ),
            (rows_before_group + 1 - col(tier_rank_col)).alias("_tiered_shift"),
        )
    )
    ranks = {
        rank_col: col(rank_col) + col("_shift"),
        tier_rank_col: col(tier_rank_col) + col("_tiered_shift"),
    }
    return (
        lookup_join(sorted_df, offsets, ["_cell"], "inner", [rank_col])
        .withColumns(ranks)
        .drop(*offsets.columns)
    )


def rank_top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(output_col, row_number.cast("bigint"))


def get_chunk_id(row_number: Column) -> Column:
    """Return the ID of the chunk of consecutive rows that contains ``row_number``. Chunk size and chunk
    count both grow with the square root of the row count, so a trillion rows yield a million chunks.
    """
    return floor(sqrt(row_number))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row."""

    def lag_by_key(subset_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return subset_df.withColumn("previous", lag(struct(*columns)).over(key_window))

    def lag_by_chunk(subset_df: DataFrame) -> DataFrame:
        numbered_df = with_global_row_number(subset_df, [*keys, *order], "_number")
        return with_previous_row_chunked(numbered_df, keys, "_number", columns).drop(
            "_number"
        )

    return transform_with_skew_handling(materialize(df), keys, lag_by_key, lag_by_chunk)


def with_previous_row_chunked(
    numbered_df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the row numbered one lower, if it has the same key.

    Each window covers one chunk of row numbers. The last row of a chunk is replicated into the next
    chunk so that the lag works across chunk boundaries.
    """
    chunk_id = get_chunk_id(col(row_number_col))
    next_row_chunk_id = get_chunk_id(col(row_number_col) + 1)
    chunk_window = Window.partitionBy("_chunk", *keys).orderBy(row_number_col)
    is_consecutive = lag(row_number_col).over(chunk_window) == col(row_number_col) - 1
    return (
        numbered_df.withColumn("_chunk", explode(sequence(chunk_id, next_row_chunk_id)))
        .withColumn(
            "previous", when(is_consecutive, lag(struct(*columns)).over(chunk_window))
        )
        .filter(col("_chunk") == chunk_id)
        .drop("_chunk")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: str, block_id: Column, value: Column
) -> DataFrame:
    """Add each key's ``running_total`` of ``value``, ordered by ``order``, and its overall ``key_total``.

    ``block_id`` splits a key's rows into blocks of bounded size and must be non-decreasing in
    ``order``. Each block is summed independently, then offset by the totals of the preceding blocks.
    """
    # Joining on a struct lets null keys match, and lets the window reuse the join's partitioning.
    keyed_df = df.withColumn("_stretch", struct(*keys, block_id.alias("_block")))
    key_window = Window.partitionBy(*[col("_stretch")[key] for key in keys])
    preceding_window = key_window.orderBy("_stretch._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = (
        keyed_df.groupBy("_stretch")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_stretch",
            zero_fill(F.sum("_sum").over(preceding_window)).alias("_carried"),
            F.sum("_sum").over(key_window).alias("key_total"),
        )
    )
    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed_df.join(block_totals, "_stretch")
        .withColumn(
            "running_total", col("_carried") + F.sum(value).over(running_window)
        )
        .drop("_stretch", "_carried")
    )


def count_trailing_events(
    df: DataFrame, keys: Sequence[str], time_col: str, window_seconds: int
) -> DataFrame:
    """For each key and distinct timestamp ``t``, count the ``events`` at ``t`` and the
    ``trailing_events`` in the sliding window ``(t - window_seconds, t]``.

    Time is split into buckets as long as the window. An event adds 1 at its offset in its own bucket
    and subtracts 1 at the same offset in the next. One running sum per key and bucket then gives every
    count in linear time, and no window partition holds more than two buckets of a hot key's events.
    """
    epoch_seconds = seconds_between(timestamp_ntz_literal(EPOCH), col(time_col))
    offset = pmod(epoch_seconds, lit(window_seconds))
    bucket = integer_divide(epoch_seconds - offset, window_seconds)
    deltas = (
        df.select(*keys, time_col, explode(array(lit(0), lit(1))).alias("_leaves"))
        .groupBy(
            *keys, (bucket + col("_leaves")).alias("_slot"), offset.alias("_offset")
        )
        .agg(
            F.max(time_col).alias(time_col),
            F.sum(1 - col("_leaves")).alias("events"),
            F.sum("_leaves").alias("_leaving"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_slot")
    running_window = bucket_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    previous_bucket_count = F.sum("_leaving").over(bucket_window)
    net_change = F.sum(col("events") - col("_leaving")).over(running_window)
    counts = deltas.select(
        *keys,
        time_col,
        "events",
        (previous_bucket_count + net_change).alias("trailing_events"),
    )
    return counts.filter(col("events") > 0)
