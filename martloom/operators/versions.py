"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from martloom.operators.skew import transform_with_skew_handling
from martloom.session import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``output_col``.

    Spark applies a limit on ``row_number`` to each input partition before the shuffle (for ``n``
    up to 1,000), so a task receives at most ``n`` rows per key from each partition, however
    many rows the key has. Columns that the query does not use are still pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = df.withColumn(output_col, row_number).filter(col(output_col) <= n)
    return ranked_df.withColumn(output_col, col(output_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. As in ``top_n_per_key``, rows are limited before the shuffle."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by the ``recency`` columns descending."""
    return first_per_key(df, keys, [desc(name) for name in recency])


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key: the first by ``order``.

    Rows with hot keys avoid a full shuffle. They are assigned IDs, and the ID of each key's first row
    is collected, so the driver receives only one ID per hot key.
    """

    def flag_by_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            flag_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1,
        )

    def flag_by_row_id(subset_df: DataFrame) -> DataFrame:
        indexed_df = materialize(
            subset_df.withColumn("_row", monotonically_increasing_id())
        )
        first_row_ids = [
            row[0]
            for row in first_per_key(indexed_df, keys, order).select("_row").collect()
        ]
        return indexed_df.withColumn(flag_col, col("_row").isin(first_row_ids)).drop(
            "_row"
        )

    return transform_with_skew_handling(df, keys, flag_by_window, flag_by_row_id)
