"""Helpers for creating test tables and comparing DataFrames with SQL results or expected rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.session import create_small_dataframe
from martloom.sources.raw import RAW_SCHEMAS

SQL_TYPE_NAMES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def create_raw_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_dataframe(spark, rows, RAW_SCHEMAS[table])


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of a raw table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def failing_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error during task execution."""
    return df.where(when(spark_partition_id() >= 0, raise_error("lost")).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output directly, as capturing stdout would mix plans across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[str, int]]:
    """Run ``action`` and return the physical plan and job count of each SQL execution it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_runs = status_store.executionsList(
        max(status_store.executionsCount() - 100, 0), 100
    )
    runs = (recent_runs.apply(index) for index in range(recent_runs.size()))
    return [
        (run.physicalPlanDescription(), run.jobs().size())
        for run in runs
        if run.description() == job_description
    ]


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str | Path, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last, rounding floats in the sort key to ignore floating-point error."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of ``statement`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement)
        types = [
            SQL_TYPE_NAMES.get(name, name)
            for name in map(str.lower, map(str, result.types))
        ]
        assert actual.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows_equal(actual, result.fetchall())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
