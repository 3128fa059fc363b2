"""Skew-aware joins between a large fact table and a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from martloom.operators.skew import (
    build_hot_key_filter,
    get_split_count,
    get_task_count,
)
from martloom.session import materialize

# Salts are hash-partitioned, so too few of them would leave the partitions unbalanced.
MIN_SALTS = 128

# This many narrow rows produce a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
    hot: Column | DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key (inner, left, semi or anti).

    Broadcasts the dimension if it is within the session's broadcast threshold, and otherwise falls back
    to ``salted_join``. Spark's size estimates are unreliable after a join or an explode, so
    ``materialize`` such a dimension first.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how, salt_by, hot)


def lookup_join_by_row_count(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
    hot: Column | DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but also check the dimension's row count before broadcasting.

    Use this for highly compressible dimensions, where small files can hold too many rows to broadcast.
    The dimension is materialized and counted first. If it exceeds ``MAX_BROADCAST_ROWS``, ``facts`` is
    counted too (or ``hot``, if it is a DataFrame), and the combined row count sets the join's parallelism.
    """
    materialized_dim = materialize(dimension)
    row_count = materialized_dim.count()
    if row_count <= MAX_BROADCAST_ROWS:
        return lookup_join(facts, materialized_dim, keys, how, salt_by, hot)
    row_count += (hot if isinstance(hot, DataFrame) else facts).count()
    return salted_join(
        facts,
        materialized_dim.hint("merge"),
        keys,
        how,
        salt_by,
        hot,
        get_task_count(facts.sparkSession, row_count),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size that Spark reports is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
    hot: Column | DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across many tasks. Only the dimension
    rows for hot keys are replicated, once per salt.

    ``salt_by`` names columns that vary within a key, and defaults to the first non-key column. Hot keys
    are detected by sampling ``facts``, which evaluates it an extra time. If that is expensive, set ``hot``
    to a cheaper DataFrame with a similar key distribution, or to a predicate on the keys. Without
    ``num_partitions``, Spark sizes partitions by compressed bytes.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_partitions:
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, on, how)

    is_hot = (
        hot
        if isinstance(hot, Column)
        else build_hot_key_filter(facts if hot is None else hot, keys)
    )
    if is_hot is None:
        return shuffle_join(facts, dimension, list(keys))
    num_salts = max(get_split_count(facts.sparkSession), MIN_SALTS)
    salt_columns = salt_by or [name for name in facts.columns if name not in keys][:1]
    # Unlike a random salt, this one is stable across task retries. The partition ID spreads out exact
    # duplicates, and hashing only a few columns preserves column pruning for the rest.
    salt = pmod(F.hash(*salt_columns, spark_partition_id()), lit(num_salts))
    salted_facts = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_dim = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return shuffle_join(salted_facts, replicated_dim, [*keys, "_salt"]).drop("_salt")
