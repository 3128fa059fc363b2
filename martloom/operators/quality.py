"""Declarative data quality checks, evaluated together in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from martloom.functions.numbers import total


@dataclass(frozen=True)
class Check:
    """Base class for a check reported under ``column``. It filters rows, groups them and counts failures."""

    test: ClassVar[str]
    column: str

    def picks(self) -> Column:
        """Return the predicate that selects the rows this check evaluates."""
        raise NotImplementedError

    def grouping(self) -> tuple[str, ...]:
        """Return the columns to group the selected rows by."""
        return ()

    def failures(self, group_size: Column) -> Column:
        """Return an aggregate expression that computes the failure count from the group sizes."""
        return total(group_size)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure, for debugging."""
        filtered_df = df.filter(self.picks())
        if not self.grouping():
            return filtered_df
        return filtered_df.groupBy(*self.grouping()).agg(count("*").alias("n_records"))


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row where the column is null."""

    test = "not_null"

    def picks(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class InRange(Check):
    """Counts one failure per row outside the inclusive bounds. Nulls pass."""

    test = "in_range"
    low: float = float("-inf")
    high: float = float("inf")

    def rejects(self, value: Column) -> Column:
        return ~value.between(self.low, self.high)

    def picks(self) -> Column:
        return self.rejects(col(self.column))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value that is not in ``values``. Nulls pass."""

    test = "accepted_values"
    values: tuple[str, ...]

    def picks(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def grouping(self) -> tuple[str, ...]:
        return (self.column,)

    def failures(self, group_size: Column) -> Column:
        return count(group_size)


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated ``key``, which defaults to the column. Keys containing a null pass."""

    test = "unique"
    key: tuple[str, ...] = ()

    def picks(self) -> Column:
        return all_not_null(self.grouping())

    def grouping(self) -> tuple[str, ...]:
        return self.key or (self.column,)

    def failures(self, group_size: Column) -> Column:
        return count_if(group_size > 1)

    def violations(self, df: DataFrame) -> DataFrame:
        return super().violations(df).filter(col("n_records") > 1)


@dataclass(frozen=True)
class MinRows(Check):
    """Counts one failure if the table has fewer than ``minimum`` rows."""

    test = "min_row_count"
    column: str = "*"
    minimum: int = 1

    def picks(self) -> Column:
        return lit(True)

    def failures(self, group_size: Column) -> Column:
        return (total(group_size) < self.minimum).cast("bigint")

    def violations(self, df: DataFrame) -> DataFrame:
        return df.agg(count("*").alias("n_records")).filter(
            col("n_records") < self.minimum
        )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def count_check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a single row with the table's ``row_count`` and a ``failures`` array of counts per check.

    Each row is exploded once per check that selects it, so the whole suite costs one scan and one
    pre-aggregated shuffle. On clean data, only the uniqueness checks shuffle more than a few rows.
    """
    row_count_index = len(checks)
    matched_indices = [when(check.picks(), index) for index, check in enumerate(checks)]
    check_index = col("_check")
    group_keys = [
        when(check_index == index, col(name))
        for index, check in enumerate(checks)
        for name in check.grouping()
    ]
    group_counts = (
        df.withColumn("_check", explode(array(*matched_indices, lit(row_count_index))))
        .filter(check_index.isNotNull())
        .groupBy(check_index, *group_keys)
        .agg(count("*").alias("_size"))
    )

    def get_group_size(index: int) -> Column:
        return when(check_index == index, col("_size"))

    failures = array(
        *[check.failures(get_group_size(index)) for index, check in enumerate(checks)]
    )
    return group_counts.agg(
        total(get_group_size(row_count_index)).alias("row_count"),
        failures.cast("array<bigint>").alias("failures"),
    )


def build_check_report(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``model``, ``column_name``, ``test``, ``failures`` and ``passed``."""
    result_structs = [
        struct(
            lit(model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.test).alias("test"),
            col("failures")[index].alias("failures"),
        )
        for index, check in enumerate(checks)
    ]
    report = count_check_failures(df, checks).select(inline(array(*result_structs)))
    return report.withColumn("passed", col("failures") == 0)
