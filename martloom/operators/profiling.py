"""Column type inference, column profiling and schema comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from martloom.functions.numbers import total
from martloom.functions.text import (
    BOOLEAN_PATTERN,
    DATE_PATTERN,
    PATTERNS_BY_TYPE,
    parse_as,
)
from martloom.operators.distinct import SKETCH_BITS

# Patterns used to infer the type of a string column. Numbers with leading zeros or with too many
# digits for an integer are treated as identifiers and remain strings.
TYPE_PATTERNS = {
    "bigint": r"-?(?:0|[1-9][0-9]{0,17})",
    "double": r"-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": PATTERNS_BY_TYPE["timestamp_ntz"],
    "boolean": BOOLEAN_PATTERN,
}
# The possible first characters of a value that matches one of those patterns.
NON_STRING_START_CHARS = "-0123456789TtFf"
# Combinations of types that can be widened to a common type.
TYPE_PROMOTIONS = {
    ("bigint", "double"): "double",
    ("date", "timestamp_ntz"): "timestamp_ntz",
}

MERGE_GROUPS = 256


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values, inferred in one scan.

    Spark's built-in inference would choose 32-bit integers, which a later file could overflow, drop
    the leading zeros of ``007``, and parse timestamps in the session time zone.
    """
    renamed_df, columns = _with_positional_names(df)
    unpivoted_df = renamed_df.select(
        posexplode(array(*columns)).alias("column", "text")
    ).dropna()
    # Collects at most one row per column and type to the driver.
    types_by_column: list[set[str]] = [set() for _ in columns]
    for index, value_type in (
        unpivoted_df.select("column", _infer_value_type(col("text")))
        .distinct()
        .collect()
    ):
        types_by_column[index].add(value_type)
    return cast_columns(df, [_resolve_common_type(types) for types in types_by_column])


def cast_columns(df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Cast each column to the type at the same position in ``types``."""
    renamed_df, columns = _with_positional_names(df)
    typed_columns = [
        column.cast(data_type) for column, data_type in zip(columns, types, strict=True)
    ]
    return renamed_df.select(*typed_columns).toDF(*df.columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, exact row and null counts, and approximate distinct count.

    All columns are profiled in one scan, and each task emits only a fixed-size HLL sketch per column. The
    sketches are merged in two stages, since a large table produces too many for a single task to merge.
    """
    renamed_df, columns = _with_positional_names(df)
    grouped = renamed_df.withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("group")

    def aggregate_stats(column: Column) -> Column:
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
        return struct(count_if(column.isNull()).alias("nulls"), sketch.alias("sketch"))

    partial_stats = grouped.agg(count("*"), *map(aggregate_stats, columns)).toDF(
        "group", "rows", *renamed_df.columns
    )
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).cast("bigint").alias("position"),
            lit(field.dataType.simpleString()).alias("column_type"),
            total("rows").alias("row_count"),
            total(column["nulls"]).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(column["sketch"])).alias(
                "distinct_estimate"
            ),
        )
        for position, (field, column) in enumerate(
            zip(df.schema, columns, strict=True), start=1
        )
    ]
    return partial_stats.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def diff_schemas(old_schema: Column, new_schema: Column) -> Column:
    """Return the columns that were added, removed or retyped between two schemas.

    A schema is an array of ``(column_name, column_type)``. Column order is ignored, and duplicate
    names use the first occurrence. The result is an array of ``(column_name, change, old_type, new_type)``.
    """

    def get_column_type(schema: Column, name: Column) -> Column:
        index = array_position(schema["column_name"], name).cast("int") - 1
        return get(schema, index)["column_type"]

    def diff_column(name: Column) -> Column:
        old_type = get_column_type(old_schema, name)
        new_type = get_column_type(new_schema, name)
        change = (
            when(old_type.isNull(), "added")
            .when(new_type.isNull(), "removed")
            .when(old_type != new_type, "retyped")
        )
        return struct(
            name.alias("column_name"),
            change.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )

    diffs = transform(
        array_union(old_schema["column_name"], new_schema["column_name"]), diff_column
    )
    return F.filter(diffs, lambda diff: diff["change"].isNotNull())


def _infer_value_type(text: Column) -> Column:
    # Checking the first character lets most free text skip the pattern matching.
    value_type = when(~F.ascii(text).isin(*map(ord, NON_STRING_START_CHARS)), "string")
    for type_name, pattern in TYPE_PATTERNS.items():
        value_type = value_type.when(
            parse_as(text, type_name, pattern).isNotNull(), type_name
        )
    return value_type.otherwise("string")


def _resolve_common_type(types: set[str]) -> str:
    sorted_types = tuple(sorted(types))
    return (
        sorted_types[0]
        if len(sorted_types) == 1
        else TYPE_PROMOTIONS.get(sorted_types, "string")
    )


def _with_positional_names(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Rename columns by position so that dots in a file's header are not parsed as nested field paths."""
    names = [f"_{index}" for index in range(len(df.columns))]
    return df.toDF(*names), [col(name) for name in names]
