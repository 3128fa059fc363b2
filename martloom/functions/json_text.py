"""Parse JSON string columns according to the JSON standard rather than Spark's lenient defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_size,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from martloom.functions.arrays import let, tail

# Raise the three limits so Spark accepts valid documents with long strings, long numbers or deep nesting.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# Spark's depth limit when copying a nested value into a string. It is not configurable.
MAX_COPIED_DEPTH = 1_000

_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{},]++|.'
_STRING_IN_ARRAY_PATTERN = r'[\[,]\s*+"(?:[^"\\]++|\\.)*+"\s*+[,\]]'


def read_json(text: Column, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields with a type mismatch become null; other fields are kept."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value; false for null.

    Spark's parsers stop after the first value and ignore trailing content, so the text is parsed as
    the first of two array elements. The second is a sentinel, a hash that the text cannot contain,
    which proves that the parser reached the end. This copies the text, which fails if it is deeply nested.
    In that case the parser must be able to skip the text both as a field value and as the contents
    of an array, which is only true of a single value.
    """
    sentinel = xxhash64(text).cast("string")
    parsed_pair = read_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "array<string>"
    )

    def is_skippable(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"value":{prefix}'),
            text,
            lit(f'{suffix},"seal":'),
            sentinel,
            lit("}"),
        )
        return read_json(wrapped, "seal string")["seal"].eqNullSafe(sentinel)

    may_exceed_depth = (octet_length(text) > 2 * MAX_COPIED_DEPTH).eqNullSafe(True)
    return get(parsed_pair, 1).eqNullSafe(sentinel) | (
        may_exceed_depth & is_skippable("", "") & is_skippable("[", "]")
    )


def is_json_array(text: Column) -> Column:
    """Return whether the text is exactly one JSON array."""
    return text.rlike(r"\A\s*\[") & is_json(text)


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def json_elements(array_text: Column) -> Column:
    """Return each element of a JSON array as JSON text. Null elements stay null."""
    elements = read_json(array_text, "array<string>")
    # Parsing strips the quotes from string elements. If the array may contain any, parse it again
    # as variants to restore the quotes, so the string "{}" is not mistaken for an object.
    requoted_elements = zip_with(
        elements,
        try_parse_json(array_text).try_cast("array<variant>"),
        lambda text, variant: when(
            schema_of_variant(variant) != "STRING", text
        ).otherwise(to_json(variant)),
    )
    return coalesce(
        when(array_text.rlike(_STRING_IN_ARRAY_PATTERN), requoted_elements),
        elements,
        _split_json_array(array_text),
    )


def record_count(payload: Column) -> Column:
    """Return the length of a JSON array, or 1 for any other value."""
    return coalesce(
        json_array_length(payload), array_size(_split_json_array(payload)), lit(1)
    ).cast("bigint")


def non_empty_lines(text: Column) -> Column:
    """Split the text on LF or CRLF and drop empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def json_records(content: Column) -> Column:
    """Extract records from a JSON array, a single object or JSON Lines objects; null for anything else."""
    jsonl_records = let(
        non_empty_lines(content),
        lambda lines: when(forall(lines, is_json_object), lines),
    )
    return (
        when(is_json_array(content), json_elements(content))
        .when(is_json_object(content), array(content))
        .otherwise(jsonl_records)
    )


def nest_json(fields: Column, key: str, value: Column) -> Column:
    """Serialize the struct ``fields`` as single-line JSON, appending the valid JSON text ``value`` under ``key``.

    The value is concatenated without parsing to preserve numeric precision. Line breaks can
    only occur between JSON tokens, so they are safe to remove.
    """
    prefix = regexp_replace(to_json(fields, {"ignoreNullFields": "false"}), r"\}\z", "")
    return concat(
        prefix, lit(f',"{key}":'), regexp_replace(value, r"[\r\n]\s*", ""), lit("}")
    )


def _split_json_array(text: Column) -> Column:
    """Split a valid JSON array of any depth on its top-level brackets and commas; null for non-arrays."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        end = state["end"] + length(token)
        is_delimiter = ((token == ",") & (depth == 1)) | (depth + state["depth"] == 1)
        boundaries = when(is_delimiter, array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return struct(depth.alias("depth"), end.alias("end"), boundaries.alias("cuts"))

    def extract_elements(state: Column) -> Column:
        boundaries = state["cuts"]
        return transform(
            tail(boundaries),
            lambda end, index: text.substr(
                boundaries[index] + 1, end - boundaries[index] - 1
            ),
        )

    initial_state = expr(
        "struct(0 AS depth, 0 AS end, cast(array() AS array<int>) AS cuts)"
    )
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return when(
        text.rlike(r"\A\s*\["),
        aggregate(tokens, initial_state, scan_token, extract_elements),
    )
