"""Resolve the models' raw input tables from the warehouse or a data folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform, when, xxhash64
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from martloom.functions.json_text import read_json
from martloom.sources.raw import RAW_SCHEMAS, read_raw
from martloom.sources.rest import ENVELOPES_TABLE
from martloom.sources.warehouse import Warehouse

ENDPOINT_PREFIX = "endpoint:"

# Only loaders that retain history add these columns, so they may be missing from plain files.
METADATA_COLUMNS = {"fetch_id", "ingested_at"}


@dataclass(frozen=True)
class RawInputs:
    """Read a raw table by name, conformed to its declared schema.

    Warehouse tables take precedence over those in ``data_dir``. ``stored_as`` maps a raw table
    to a differently named warehouse table or, with ``endpoint:<name>``, to the envelopes
    extracted from an API endpoint.
    """

    warehouse: Warehouse
    data_dir: str | None = None
    stored_as: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, table: str) -> DataFrame:
        snapshot = self.warehouse.snapshot()
        source_name = self.stored_as.get(table, table)
        schema = StructType.fromDDL(RAW_SCHEMAS[table])
        if source_name.startswith(ENDPOINT_PREFIX):
            envelopes = _parse_envelopes(snapshot.read(ENVELOPES_TABLE), schema)
            return envelopes.filter(
                col("endpoint") == source_name.removeprefix(ENDPOINT_PREFIX)
            )
        if self.data_dir and table not in self.stored_as and table not in snapshot:
            return read_raw(self.warehouse.spark, self.data_dir, table)
        return conform_to_schema(snapshot.read(source_name), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame with inferred types to a declared schema, matching fields by name."""
    missing = set(schema.names) - set(df.columns) - METADATA_COLUMNS
    if missing:
        raise ValueError(f"Missing columns: {', '.join(sorted(missing))}")
    return df.select(*_cast_fields(lambda name: df[name], df.schema, schema))


def _cast_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    def cast_field(name: str) -> Column:
        if name not in source_schema.names:
            return lit(None).cast(target_schema[name].dataType)
        return _cast_by_name(
            get_field(name), source_schema[name].dataType, target_schema[name].dataType
        )

    return [cast_field(name).alias(name) for name in target_schema.names]


def _cast_by_name(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast recursively, matching struct fields by name. A plain cast matches them by position."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return when(
            value.isNotNull(),
            struct(*_cast_fields(value.getField, source_type, target_type)),
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: _cast_by_name(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StringType) and isinstance(
        target_type, StructType | ArrayType
    ):
        # Schema inference leaves all-null and mixed-type fields as JSON strings.
        return read_json(value, target_type.simpleString())
    return value.cast(target_type)


def _parse_envelopes(lines: DataFrame, schema: StructType) -> DataFrame:
    envelope_schema = (
        "extracted_at string, source string, endpoint string, url string, record_count bigint,"
        f" data {schema['data'].dataType.simpleString()}"
    )
    envelopes = lines.select(
        xxhash64("value").alias("fetch_id"),
        read_json(col("value"), envelope_schema).alias("envelope"),
    )
    return conform_to_schema(envelopes.select("fetch_id", "envelope.*"), schema)
