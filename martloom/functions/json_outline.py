"""Reduce a valid JSON document to a small one with the same schema."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from martloom.session import register_pickle_by_value

# Values nested deeper than this are typed as strings, so Spark reads them as raw JSON text.
MAX_TYPED_DEPTH = 64

TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[-+.\w]+|\S'


def json_outline(text: Column) -> Column:
    """Replace values with short placeholders and deduplicate array elements and keys (keeping the last key)."""
    register_pickle_by_value(__name__)

    def build_outlines(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and _build_outline(document)
                for document in documents.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(build_outlines, "string")(text)


def _build_outline(document: str) -> str:
    outline_tokens, depth = [], 0
    for token in map(re.Match.group, re.finditer(TOKEN_PATTERN, document)):
        is_open_bracket = token in ("[", "{")
        if depth + is_open_bracket <= MAX_TYPED_DEPTH:
            outline_tokens.append(_shorten_token(token))
        elif depth == MAX_TYPED_DEPTH:
            outline_tokens.append('""')
        depth += is_open_bracket - (token in ("]", "}"))
    return json.dumps(_deduplicate_elements(json.loads("".join(outline_tokens))))


def _shorten_token(token: str) -> str:
    if token.endswith('"'):
        return '""'
    if token[-1].isdigit():
        return (
            "0"
            if re.fullmatch(r"-?\d{1,19}", token) and abs(int(token)) < 2**63
            else "0.5"
        )
    return token


def _deduplicate_elements(value: object) -> object:
    if isinstance(value, dict):
        return {key: _deduplicate_elements(child) for key, child in value.items()}
    if isinstance(value, list):
        return list(
            {
                repr(element): element for element in map(_deduplicate_elements, value)
            }.values()
        )
    return value
