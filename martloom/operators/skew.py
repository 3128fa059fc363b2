"""Hot key detection, so that only keys too large for one task incur the cost of skew handling.

Hot keys are detected by sampling the key columns. The sample affects only how rows are partitioned,
never the result, so a misclassified key hurts performance but not correctness.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

Transform = Callable[[DataFrame], DataFrame]

SAMPLE_SHARE = 0.02
MIN_SAMPLED_ROWS = 5
MIN_SPLITS = 16
MAX_SPLITS = 4_000

# A key with this many rows is hot regardless of its share of the table.
HOT_KEY_ROW_THRESHOLD = 5_000_000
MAX_HOT_KEYS = 50_000

# This many narrow rows take 100 to 200 MB in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits for a hot key: about one per shuffle partition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions, MIN_SPLITS), MAX_SPLITS)


def get_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count that respects ``ROWS_PER_TASK`` and uses every core, or None if one task is enough."""
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of ``df``, or None if there are none.

    A key is hot if it has an estimated ``HOT_KEY_ROW_THRESHOLD`` rows or more, or exceeds one split's
    share of the rows. Only the ``MAX_HOT_KEYS`` largest keys are included.
    """
    # The casts let the predicate work on a table that has the same keys with different types.
    key_hash = xxhash64(
        *[col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    counts = (
        df.select(key_hash.alias("key"))
        .sample(SAMPLE_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    count = col("count")
    sample_size = counts.agg(F.sum("count")).scalar()
    is_hot = (count * get_split_count(df.sparkSession) > sample_size) | (
        count >= HOT_KEY_ROW_THRESHOLD * SAMPLE_SHARE
    )
    hot_keys = (
        counts.filter((count >= MIN_SAMPLED_ROWS) & is_hot)
        .orderBy(count.desc())
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def transform_with_skew_handling(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply the ``hot`` transform to rows with hot keys and ``ordinary`` to all other rows.

    Both must produce the same result. ``ordinary`` may shuffle all of a key's rows to one task, while
    ``hot`` must not. ``df`` is evaluated up to three times, so it should be a plain scan.
    """
    is_hot = build_hot_key_filter(df, keys)
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Transform,
    like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``reducer``, which must reduce each key independently, in tasks of up to about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, and would sort or hash all the rows of a file split before the
    shuffle. That map-side reduction only benefits hot keys, so the other rows are repartitioned by key
    first, into a number of partitions based on the row count.

    The input is counted and sampled up front. If ``df`` is expensive to compute, set ``like`` to a cheaper
    DataFrame with a similar key distribution. Pass ``row_count``, if known, to skip the count.
    """
    proxy_df = df if like is None else like
    num_partitions = get_task_count(
        df.sparkSession, proxy_df.count() if row_count is None else row_count
    )
    if num_partitions is None:
        return reducer(df)
    is_hot = build_hot_key_filter(proxy_df, keys)
    if is_hot is None:
        return reducer(df.repartition(num_partitions, *keys))
    return reducer(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        reducer(df.filter(is_hot))
    )
