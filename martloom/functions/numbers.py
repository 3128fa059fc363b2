"""Numeric helpers for rounding, ratios and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,2)"


def zero_fill(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_fill(F.sum(value))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half away from zero to an integer, and scaling back.

    Spark's ``round`` uses the decimal string representation instead, so it rounds 1.005 to 1.01 even
    though the double is slightly below 1.005.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, scaled + signum(scaled) / 2
    ).otherwise(nearest)
    # Adding zero turns -0.0 into 0.0.
    return rounded / scale + 0.0


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", numerator, lit(denominator))


def exact_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two non-negative decimal or integer values, rounding half up to ``decimals`` places.

    Rounding uses integer arithmetic, so floating-point error cannot affect ties. Returns 0 when
    the denominator is 0.
    """
    scale = 10**decimals
    dividend = numerator.cast(MONEY_TYPE)
    divisor = denominator.cast(MONEY_TYPE)
    scaled_quotient = integer_divide(dividend * (2 * scale) + divisor, divisor * 2)
    return when(divisor > 0, scaled_quotient / scale).otherwise(0.0)
