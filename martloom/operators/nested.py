"""Operators for flattening nested structs and arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
)


def extract_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select nested fields from a mapping of alias to dotted path, e.g. ``{"day": "data.daily.time"}``."""
    return df.select(*[col(path).alias(name) for name, path in paths.items()])


def zip_unnest(
    df: DataFrame,
    keep: Mapping[str, str],
    arrays: Mapping[str, str],
    length_of: str | None = None,
) -> DataFrame:
    """Explode parallel arrays into one row per 1-based ``position`` of the longest array.

    Shorter and null arrays are padded with nulls; the ``keep`` paths repeat on every row.

    Set ``length_of`` to one of the arrays if all are known to have the same length, as the fields of
    an array of structs do. The Parquet scan then reads only the fields that a query uses, whereas
    exploding the array of structs itself reads all of them.
    """
    length_columns = [length_of] if length_of else list(arrays)
    max_length = greatest(lit(0), *[array_size(name) for name in length_columns])
    positions = posexplode(array_repeat(lit(True), max_length)).alias("_index", "_slot")
    return (
        extract_nested(df, {**keep, **arrays})
        .select("*", positions)
        .select(
            *keep,
            (col("_index") + 1).cast("bigint").alias("position"),
            *[get(name, "_index").alias(name) for name in arrays],
        )
    )


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    reparse a document for each predicate. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
