"""Infer nested schemas from JSON documents so that new sources do not need a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    grouping,
    isnull,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant_agg,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from martloom.functions import json_text
from martloom.functions.arrays import let
from martloom.functions.json_outline import json_outline
from martloom.functions.text import has_suffix
from martloom.operators.joins import lookup_join
from martloom.operators.nested import with_materialized_column
from martloom.session import materialize

DATASET_KEY = ["origin", "source", "dataset"]

# Replacements for inferred types. A decimal sized to the values seen so far could overflow
# on the next load, and an all-null field needs a concrete type.
DDL_TYPE_REPLACEMENTS = {
    r"OBJECT<": "STRUCT<",
    r"DECIMAL\(\d+,\d+\)": "DOUBLE",
    r"\bVOID\b(?!:)": "STRING",
}


def combine_json_documents(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Union landed JSON files and successful API responses, with each document in a ``text`` column.

    A dataset is identified by folder and file name, or by API source and endpoint. JSON Lines records
    are combined into an array, and invalid JSON becomes null.
    """
    content, body = col("content"), col("body")
    json_array = let(
        json_text.json_records(content),
        lambda lines: when(
            array_size(lines) > 0, concat(lit("["), array_join(lines, ","), lit("]"))
        ),
    )
    file_documents = files.filter(has_suffix(col("file_name"), ".json")).select(
        lit("file").alias("origin"),
        col("file_id").alias("document_id"),
        col("folder").alias("source"),
        col("file_name").alias("dataset"),
        when(json_text.is_json(content), content).otherwise(json_array).alias("text"),
    )
    api_documents = responses.filter(~col("http_status").between(400, 599)).select(
        lit("api").alias("origin"),
        col("fetch_id").alias("document_id"),
        "source",
        col("endpoint").alias("dataset"),
        when(json_text.is_json(body), body).alias("text"),
    )
    return file_documents.unionByName(api_documents)


def infer_schemas(documents: DataFrame) -> DataFrame:
    """Return one row per document with its ``document_schema`` and the ``dataset_schema`` merged from
    all readable documents in its dataset. Both are DDL strings accepted by ``from_json``; fields
    with conflicting types become ``VARIANT``.

    Each document is parsed once and schemas are merged map-side, so documents are never shuffled.
    """
    value = col("value")
    schemas = materialize(
        _with_schema_variant(documents, col("text"))
        .groupingSets(
            [[*DATASET_KEY, "document_id"], DATASET_KEY], *DATASET_KEY, "document_id"
        )
        .agg(
            grouping("document_id").alias("merged"),
            when(count(value) > 0, _to_ddl(schema_of_variant_agg(value))).alias("ddl"),
        )
    )
    ddl = col("ddl")
    dataset_schemas = materialize(
        schemas.filter("merged = 1").select(*DATASET_KEY, ddl.alias("dataset_schema"))
    )
    document_schemas = schemas.filter("merged = 0").select(
        *DATASET_KEY,
        "document_id",
        ddl.isNotNull().alias("readable"),
        ddl.alias("document_schema"),
    )
    return lookup_join(
        document_schemas, dataset_schemas, DATASET_KEY, salt_by=["document_id"]
    )


def parse_with_inferred_schema(df: DataFrame, column: str) -> DataFrame:
    """Replace a JSON string column with parsed values, using a schema inferred from all rows."""
    # Wrap each value in an array so that scalars parse like any other value.
    wrapped_json = concat(lit("["), col(column), lit("]"))
    valid_json = when(json_text.is_json(col(column)), wrapped_json).otherwise("[]")
    schema = _infer_merged_schema(df, valid_json)
    if not schema.startswith("ARRAY<"):
        return df
    return df.withColumn(column, get(json_text.read_json(valid_json, schema), 0))


def infer_record_schema(df: DataFrame, column: str) -> StructType:
    """Infer the record schema of a JSON string column containing objects or arrays of objects."""
    text = col(column)
    records = when(text.rlike(r"\A\s*\["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    schema = _infer_merged_schema(df, records)
    if not schema.startswith("ARRAY<STRUCT<"):
        raise ValueError("There are no records, or not all of them are JSON objects")
    return ArrayType.fromDDL(schema).elementType


def _infer_merged_schema(df: DataFrame, text: Column) -> str:
    return (
        _with_schema_variant(df, text)
        .agg(_to_ddl(schema_of_variant_agg("value")))
        .first()[0]
    )


def _with_schema_variant(df: DataFrame, text: Column) -> DataFrame:
    """Add a variant column ``value`` with the same schema as the valid JSON in ``text``, preserving nulls.

    The variant parser rejects duplicate keys, very large strings and deep nesting. Only those documents
    fall back to Python, which reduces them to a structural outline.
    """
    parsed_df = with_materialized_column(
        with_materialized_column(df, "_text", text), "value", try_parse_json("_text")
    )
    with_fallback_df = with_materialized_column(
        parsed_df, "_refused", when(isnull("value"), col("_text"))
    )
    return with_fallback_df.withColumn(
        "value", coalesce("value", parse_json(json_outline(col("_refused"))))
    )


def _to_ddl(inferred_schema: Column) -> Column:
    def replace_types(schema: Column) -> Column:
        plain_ddl, quoted_ddl = schema, schema
        for pattern, replacement in DDL_TYPE_REPLACEMENTS.items():
            plain_ddl = regexp_replace(plain_ddl, pattern, replacement)
            # Skip backtick-quoted field names so that their contents are never rewritten.
            outside_backticks_pattern = (
                rf"\G((?:`[^`]*+`|(?!{pattern})[^`])*+){pattern}"
            )
            quoted_ddl = regexp_replace(
                quoted_ddl, outside_backticks_pattern, f"$1{replacement}"
            )
        return when(schema.contains("`"), quoted_ddl).otherwise(plain_ddl)

    return let(inferred_schema, replace_types)
