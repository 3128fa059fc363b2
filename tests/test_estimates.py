"""Test approximate aggregates and fitted models against exact results from SQL and NumPy."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from martloom.learning.clusters import CustomerClusters
from martloom.learning.delays import INPUT_COLUMNS, DelayModel
from martloom.models.transit import DEPARTURE_KEY
from martloom.plans import customers, learning, quality, sales, transit
from martloom.plans.lineage import Lineage
from martloom.plans.sql import load_statement
from martloom.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

DEPARTURES_SQL = load_statement("build_transit_departures")


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_profile_counts_are_exact_and_distinct_estimates_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    profiles = quality.profile_raw_tables(spark, data_dir).collect()
    assert len(profiles) == 20
    for row in profiles:
        count_exprs = (
            f"count(*), count({row.column_name}), count(DISTINCT {row.column_name})"
        )
        ((total, non_null, distinct),) = fetch_sql_rows(
            data_dir, f"SELECT {count_exprs} FROM {row.table_name}"
        )
        assert (row.row_count, row.null_count) == (total, total - non_null)
        assert is_near(row.distinct_estimate, distinct) and (
            distinct or not row.distinct_estimate
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_active_customers_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    window_exprs = ", ".join(
        f"count(DISTINCT customer_id) OVER (ORDER BY order_date RANGE INTERVAL {days} DAY PRECEDING)"
        for days in (0, 6, 29)
    )
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT DISTINCT order_date, count(*) OVER (PARTITION BY order_date), {window_exprs}
        FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL ORDER BY 1""",
    )
    for actual, expected in zip(
        collect_sorted_rows(sales.approx_active_customers(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_near, actual[2:], expected[2:])
        )


@pytest.mark.parametrize(
    ("plan", "sorted_values"),
    [
        (
            transit.approx_delay_percentiles,
            f"""SELECT transport_mode, hour(scheduled), list_sort(list(delay_minutes))
            FROM ({DEPARTURES_SQL}) WHERE delay_minutes IS NOT NULL GROUP BY ALL""",
        ),
        (
            customers.approx_customer_value_quantiles,
            f"""SELECT country, list_sort(list(total_revenue))
            FROM ({load_statement("build_customer_orders")}) WHERE total_revenue > 0 GROUP BY ALL""",
        ),
    ],
    ids=["delays", "customer value"],
)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentile_rank_error_is_within_half_a_percent(
    spark, request, tables, plan, sorted_values
):
    data_dir = request.getfixturevalue(tables)
    groups = {
        tuple(key): values for *key, values in fetch_sql_rows(data_dir, sorted_values)
    }
    for *key, count, p50, p90, p99 in plan(spark, data_dir).collect():
        values = groups.pop(tuple(key))
        assert count == len(values)
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not groups


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_weather_coefficients_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    places_sql = f"""SELECT place_id, list([1, high, rain, is_weekend::INT, total_orders])
        FROM ({load_statement("weather_days")}) GROUP BY place_id HAVING count(*) >= 14"""
    expected = []
    for place_id, days in fetch_sql_rows(data_dir, places_sql):
        # Apply the ridge penalty as three extra observations, each shrinking one coefficient toward zero.
        augmented = np.vstack([days, np.eye(5)[1:4]])
        coefficients = np.linalg.lstsq(augmented[:, :4], augmented[:, 4])[0]
        expected.append((place_id, len(days), *coefficients.tolist()))
    assert expected
    assert_rows_equal(learning.fit_weather_sales_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("tables", "most"), [("sample_dir", 0.97), ("small_dir", 1.02), ("large_dir", 0.97)]
)
def test_delay_model_holdout_mse_is_bounded_relative_to_baseline(
    spark, request, warehouse, tables, most
):
    data_dir = request.getfixturevalue(tables)
    ((holdout_count, baseline_mse),) = fetch_sql_rows(
        data_dir,
        f"""SELECT count(*), avg((delay_minutes - guess) ** 2) FROM (
            SELECT *, if(scheduled < '2026-03-19', delay_minutes, NULL) AS known,
                   coalesce(avg(known) OVER (PARTITION BY transport_mode, time_of_day LIKE '%rush'),
                            avg(known) OVER ()) AS guess
            FROM ({DEPARTURES_SQL})) WHERE scheduled >= '2026-03-19'""",
    )
    predictions = learning.predict_departure_delay(
        spark, data_dir, warehouse.folder.root
    )
    actual, predicted = np.array(
        collect_sorted_rows(predictions, "delay_minutes", "predicted_minutes"), float
    ).T
    mse = np.nanmean((actual - predicted) ** 2)
    assert len(predicted) == holdout_count and np.isfinite(predicted).all()
    assert mse <= most * baseline_mse
    assert warehouse.read("delay_model_errors").first()[1:] == pytest.approx(
        (mse, baseline_mse)
    )

    features = (
        Lineage(spark, data_dir)
        .departures_with_weather()
        .select(*DEPARTURE_KEY, *INPUT_COLUMNS)
    )
    rescored = DelayModel.load(warehouse.snapshot()).predict(
        features.filter("scheduled >= '2026-03-19'")
    )
    columns = [*DEPARTURE_KEY, "predicted_minutes"]
    assert_rows_equal(rescored.select(*columns), predictions.select(*columns).collect())


def test_delay_model_learns_line_effects_and_handles_unseen_values(spark, warehouse):
    schema = (
        "transport_mode string, time_of_day string, line_id bigint, site_id bigint,"
        " precipitation_mm double, delay_minutes double"
    )
    train_rows = [
        ("BUS", "midday", line, 1, None, minutes)
        for line, minutes in ((1, 1.0), (2, 3.0), (2, None))
    ]
    test_rows = [("BUS", "midday", line, 1, 12.0, None) for line in (1, 2, 3)] + [
        (None,) * 6
    ]
    with warehouse.transaction() as transaction:
        model = DelayModel.fit(
            create_small_dataframe(spark, train_rows * 4_500, schema), transaction
        )
    # With 9,000 labelled rows, the overall shrinkage weight is 3/4. Each line gets 9/10 of that, so its estimate
    # moves 0.675 of the way from the global mean to its own mean delay. The site gets 9/11 of the overall weight.
    fast, slow = 2 - 0.675, 2 + 0.675
    site_factor = 1 + ((1 * fast + 3 * slow) / (fast**2 + slow**2) - 1) * 9 / 11 * 3 / 4
    assert_rows_equal(
        model.predict(create_small_dataframe(spark, test_rows, schema)).select(
            "line_id", "predicted_minutes"
        ),
        [
            (1, fast * site_factor),
            (2, slow * site_factor),
            (3, 2.0 * site_factor),
            (None, 2.0),
        ],
    )


def test_predicts_zero_delay_without_training_data(spark, awkward_dir):
    predictions = learning.predict_departure_delay(
        spark, awkward_dir, cutoff=datetime(2000, 1, 1)
    )
    assert set(collect_sorted_rows(predictions, "predicted_minutes")) == {(0.0,)}


def _build_scaled_features(rows) -> np.ndarray:
    log_values = np.log1p(np.maximum(np.array(rows, float), 0))
    return log_values / np.where(
        log_values.std(axis=0) > 1e-12, log_values.std(axis=0), np.inf
    )


def _compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_customer_clusters_are_converged_ordered_and_reloadable(
    spark, sample_dir, warehouse
):
    clustered = learning.cluster_customers(spark, sample_dir, warehouse.folder.root)
    data = np.array(
        collect_sorted_rows(clustered, "total_orders", "total_revenue", "cluster_id"),
        float,
    )
    points = _build_scaled_features(data[:, :2])
    labels = data[:, 2]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98
    assert np.all(np.diff([data[labels == label, 1].mean() for label in range(4)]) > 0)

    loaded_model = CustomerClusters.from_table(warehouse.read("customer_cluster_model"))
    assert_rows_equal(
        loaded_model.assign(clustered.drop("cluster_id")), clustered.collect()
    )


def _assign_clusters(spark, rows) -> np.ndarray:
    df = create_small_dataframe(
        spark, rows, "total_orders bigint, total_revenue decimal(38,2)"
    )
    assigned = CustomerClusters.fit(df).assign(df).select(col("cluster_id"))
    return np.array([row[0] for row in assigned.collect()])


def test_customer_clusters_reach_minimum_inertia_on_small_input(spark):
    rows = [(1, 5), (1, -20), (2, 30), (3, 45), (8, 200), (9, 4000), (400, 90000)]
    points = _build_scaled_features(rows)
    min_inertia = min(
        _compute_inertia(points, np.array((0, *rest)))
        for rest in product(range(4), repeat=6)
    )
    assert _compute_inertia(points, _assign_clusters(spark, rows)) == pytest.approx(
        min_inertia
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(3, 10)] * 3, [0, 0, 0]),
        ([(1, -5), (1, 0), (1, 70)], [0, 0, 1]),
        (
            [(1, Decimal(f"10.0{cents}")) for cents in (1, 2, 3)] + [(900, 10**6)],
            [0, 1, 2, 3],
        ),
    ],
    ids=["nobody", "one point", "two points", "three points in one grid cell"],
)
def test_cluster_count_is_capped_by_distinct_points(spark, rows, expected):
    assert _assign_clusters(spark, rows).tolist() == expected


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("martloom.learning.clusters.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        _assign_clusters(spark, [(orders, orders) for orders in range(9)])
