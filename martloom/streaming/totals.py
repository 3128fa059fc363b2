"""Incrementally maintain stored sums as rows in a source table are replaced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martloom.functions.numbers import total
from martloom.session import checkpoint
from martloom.sources.keyed import KeyedTable
from martloom.sources.warehouse import Transaction


def apply_deltas(
    transaction: Transaction,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> None:
    """Add ``sign * measure`` for each row in ``deltas`` to the per-key sums in ``table``.

    A replaced row is retracted from its original group, even if its key has changed, and a key
    is deleted when all of its sums reach zero. Measures must use exact numeric types, so that
    additions and retractions cancel out without rounding error.
    """
    sum_by_key = partial(_sum_measures, keys=keys, measures=list(measures))
    signed_measures = deltas.select(
        *keys, *[(col("sign") * value).alias(name) for name, value in measures.items()]
    )
    totals_table = KeyedTable(table, keys, sum_by_key)
    totals_table.merge(transaction, checkpoint(sum_by_key(signed_measures)))


def _sum_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    sums = rows.groupBy(*keys).agg(*[total(name).alias(name) for name in measures])
    return sums.filter(reduce(or_, [col(name) != 0 for name in measures]))
