"""Weather and weekend effects on daily orders, estimated with one ridge regression per place."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop

from martloom.functions.temporal import is_weekend


def fit_weather_effects(daily_orders: DataFrame, min_days: int = 14) -> DataFrame:
    """Estimate the change in daily orders per degree, per millimetre of precipitation and on weekends,
    for each place with at least ``min_days`` rows of ``weather_days``."""
    features = {
        "temperature_coef": col("temperature_max_c"),
        "precipitation_coef": col("precipitation_mm"),
        "weekend_coef": is_weekend(col("order_date")).cast("double"),
    }
    coefficients = fit_ridge_per_group(
        daily_orders, ["place_id"], col("total_orders"), features
    )
    return coefficients.withColumnRenamed("rows", "days").filter(
        col("days") >= min_days
    )


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per group, returning ``rows``, an unpenalised ``intercept`` and the coefficients.

    Intended for a small number of features. One aggregation computes means and covariances, and the
    normal equations are then solved as column expressions. A group's rows are never collected in one
    place, and all groups are fitted in a single pass.
    """
    feature_cols = list(features.values())
    num_features = len(feature_cols)
    row_count = count("*")
    moments = df.groupBy(*keys).agg(
        row_count.alias("rows"),
        avg(target).alias("mean_y"),
        *[avg(x).alias(f"mean_{i}") for i, x in enumerate(feature_cols)],
        *[
            (covar_pop(x, target) * row_count).alias(f"xy_{i}")
            for i, x in enumerate(feature_cols)
        ],
        *[
            (
                covar_pop(feature_cols[i], feature_cols[j]) * row_count
                + penalty * (i == j)
            ).alias(f"xx_{i}_{j}")
            for i, j in combinations_with_replacement(range(num_features), 2)
        ],
    )
    matrix = [
        [col(f"xx_{min(i, j)}_{max(i, j)}") for j in range(num_features)]
        for i in range(num_features)
    ]
    solution = _solve_linear_system(
        matrix, [col(f"xy_{i}") for i in range(num_features)]
    )
    mean_effect = sum(col(name) * col(f"mean_{i}") for i, name in enumerate(features))
    return moments.withColumns(dict(zip(features, solution, strict=True))).select(
        *keys, "rows", (col("mean_y") - mean_effect).alias("intercept"), *features
    )


def _solve_linear_system(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve by Gaussian elimination. The ridge penalty makes the matrix positive definite, so no pivot is zero."""
    if not matrix:
        return []
    (pivot, *pivot_row), *remaining_rows = matrix
    factors = [row[0] / pivot for row in remaining_rows]
    partial_solution = _solve_linear_system(
        [
            [
                value - factor * pivot_row_value
                for value, pivot_row_value in zip(row[1:], pivot_row, strict=True)
            ]
            for row, factor in zip(remaining_rows, factors, strict=True)
        ],
        [
            value - factor * rhs[0]
            for value, factor in zip(rhs[1:], factors, strict=True)
        ],
    )
    solved_terms = sum(
        coefficient * value
        for coefficient, value in zip(pivot_row, partial_solution, strict=True)
    )
    return [(rhs[0] - solved_terms) / pivot, *partial_solution]
