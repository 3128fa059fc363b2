"""Per-group quantiles that avoid shuffling all of a group's values to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, percentile_approx, when

PERCENTILES = (50, 90, 99)

# The relative rank error of an estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def estimate_percentiles(
    df: DataFrame, keys: Sequence[Column | str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's exact row count and the approximate ``p50``, ``p90`` and ``p99`` of
    ``value_col``, computed from sketches that are merged across tasks."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(value_col, fractions, RANK_ACCURACY)

    def clamp_estimate(index: int) -> Column:
        # Sketches store doubles, so rounding can push a high-precision decimal outside the group's range.
        return least(greatest(estimates[index], F.min(value_col)), F.max(value_col))

    return df.groupBy(*keys).agg(
        count("*").alias(count_col),
        *[
            clamp_estimate(index).alias(f"p{percentile}")
            for index, percentile in enumerate(PERCENTILES)
        ],
    )


def median_of_histogram(value: Column) -> Column:
    """Return an aggregate expression for the exact median of a histogram.

    Apply ``with_running_total`` to the counts first. The two middle values are the first whose
    cumulative count reaches half of the total and the first whose cumulative count exceeds it.
    """
    doubled_total = col("running_total") * 2
    key_total = col("key_total")
    return (
        F.min(when(doubled_total >= key_total, value))
        + F.min(when(doubled_total > key_total, value))
    ) / 2
