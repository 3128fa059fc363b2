"""Display formatting for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    date_format,
    format_string,
    lit,
    when,
)

from martloom.functions.numbers import round_half_away

NULL_PLACEHOLDER = "—"


def money_label(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``."""
    return concat(lit("$"), F.format_number(amount, 2))


def short_money_label(amount: Column) -> Column:
    """Format an amount as ``$1,234.5``, without trailing zeros. Zero and null become a dash."""
    label = concat(lit("$"), call_function("format_number", amount, lit("#,##0.##")))
    return when(amount != 0, label).otherwise(NULL_PLACEHOLDER)


def thousands_label(amount: Column) -> Column:
    """Format a decimal or integer amount as ``$1.2k``, rounding half up."""
    thousands = (F.round(amount, -2) / 1000).cast("decimal(38,1)")
    return concat(lit("$"), thousands.cast("string"), lit("k"))


def percent_label(percent: Column) -> Column:
    """Format a percentage as ``12.0%``. Null becomes a dash."""
    return coalesce(
        concat(percent.cast("decimal(38,1)").cast("string"), lit("%")),
        lit(NULL_PLACEHOLDER),
    )


def format_number(value: Column, decimals: int) -> Column:
    """Format a number as ``-1234.5``, rounding half away from zero.

    Negative values keep their sign even if they round to 0. Null becomes a dash.
    """
    digits = format_string(f"%.{decimals}f", round_half_away(F.abs(value), decimals))
    return (
        when(value < 0, concat(lit("-"), digits))
        .when(value >= 0, digits)
        .otherwise(NULL_PLACEHOLDER)
    )


def format_date(day: Column) -> Column:
    """Format a date as ``Thu, Mar 5``."""
    return date_format(day, "EEE, MMM d")


def format_yes_no(flag: Column) -> Column:
    """Return ``Yes`` for true, otherwise ``No``."""
    return when(flag, "Yes").otherwise("No")


def size_label(size: Column) -> Column:
    """Format a size as ``1,023 bytes`` below 1 KB and as ``1200.5 KB`` otherwise, rounding half to even."""
    kilobytes = bround(size.cast("decimal(25,6)") / 1024, 1)
    return when(size < 1024, concat(F.format_number(size, 0), lit(" bytes"))).otherwise(
        concat(kilobytes.cast("string"), lit(" KB"))
    )
