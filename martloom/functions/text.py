"""Strict string parsing. Values that do not match the expected format become null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, lower, replace, when

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
PRICE_PATTERN = r"-?[0-9]+(?:\.[0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_MINUTE_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}"
TIMESTAMP_SECOND_PATTERN = TIMESTAMP_MINUTE_PATTERN + r":[0-9]{2}"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Accepted string format for each data type.
PATTERNS_BY_TYPE = {
    "boolean": BOOLEAN_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "decimal(18,2)": PRICE_PATTERN,
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN
    + r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?",
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Cast strings that match the type's format. A plain cast would also accept ' 7' or '2026-3'."""
    if data_type == "string":
        return text
    return when(
        matches(text, pattern or PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
    )


def lower_case(text: Column) -> Column:
    """Lowercase a string using Unicode simple case mapping, regardless of the JVM locale.

    Spark's ``lower`` alone expands a dotted capital I to two characters and maps sigma by its position in the word.
    """
    normalized = replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ"))
    return lower(collate(normalized, "UNICODE")).cast("string")


def ends_with_any(text: Column, suffixes: Sequence[str]) -> Column:
    """Return whether the text ends with any of ``suffixes`` (case-sensitive)."""
    return reduce(or_, [text.endswith(suffix) for suffix in suffixes])


def has_suffix(file_name: Column, suffix: str) -> Column:
    """Return whether the file name ends with ``suffix`` (case-insensitive)."""
    return file_name.rlike(rf"(?i)\Q{suffix}\E\z")
