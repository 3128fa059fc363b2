"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

from __future__ import annotations

import re

import pytest

from martloom.operators.graph import hop_counts
from martloom.plans import (
    customers,
    deliveries,
    marts,
    quality,
    sales,
    staging,
    transit,
    weather,
)
from martloom.session import materialize
from tests.support import capture_executed_plans, get_physical_plan


def get_scan_detail(df, field_name: str) -> str:
    return "\n".join(
        re.findall(rf"^{field_name}: (.*)$", get_physical_plan(df), re.MULTILINE)
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    ("plan", "unread"),
    [
        (customers.top_customers, ["order_id", "order_date", "product_name", "email"]),
        (customers.status_breakdown, ["order_id", "unit_price", "customer_name"]),
        (weather.forecast_detail, ["hourly", "url", "daily_units"]),
        (weather.forecast_outlook, ["hourly", "url"]),
        (weather.weather_hourly, ["daily", "timezone"]),
        (transit.delay_by_time_of_day, ["via", "display", "destination", "line:"]),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(spark, small_dir, plan, unread):
    read_schema = get_scan_detail(plan(spark, small_dir), "ReadSchema")
    assert read_schema and not [name for name in unread if name in read_schema]


@pytest.mark.parametrize(
    ("plan", "condition"),
    [
        (sales.product_margins, "EqualTo(status,completed)"),
        (sales.filtered_revenue_trend, "GreaterThanOrEqual(order_date,2025-10-01)"),
        (staging.stg_transit_lines, "EqualTo(endpoint,lines)"),
        (quality.check_accepted_statuses, "Not(In(status"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, plan, condition):
    assert condition in get_scan_detail(plan(spark, small_dir), "PushedFilters")


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (staging.stg_orders, 0),
        (staging.stg_weather_forecast, 0),
        (staging.stg_transit_departures, 0),
        (quality.check_not_null_orders, 0),
        (weather.weather_hourly, 1),
        (quality.check_orders_suite, 2),
        (quality.check_transit_suite, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, small_dir, plan, expected
):
    df = plan(spark, small_dir)
    assert (
        len(get_scan_detail(df, "ReadSchema").splitlines()),
        count_shuffles(df),
    ) == (1, expected)


def test_salted_join_preserves_column_pruning(spark, awkward_dir, as_if_large):
    report_df = transit.delay_by_weather(spark, awkward_dir)
    assert "_salt" in get_physical_plan(
        report_df
    ) and "destination" not in get_scan_detail(report_df, "ReadSchema")


def test_top_customers_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(customers.top_customers(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "plan",
    [customers.overview_kpis, sales.filtered_revenue_trend, transit.delay_by_weather],
)
def test_plan_respects_session_broadcast_threshold(
    spark, awkward_dir, as_if_large, plan
):
    assert "Broadcast" not in get_physical_plan(plan(spark, awkward_dir))


@pytest.mark.parametrize(
    ("plan", "scan", "most"),
    [
        (sales.revenue_over_time, r"ReadSchema: .*(order_id|customer_id)", 1),
        (sales.sales_filter_cube, r"Location: .*raw_orders", 3),
        (marts.transit_weather, r"ReadSchema: .*extracted_at.*departures", 1),
        (deliveries.infer_json_schemas, r"ReadSchema: .*content", 1),
    ],
)
def test_hot_key_detection_does_not_rescan_expensive_input(
    spark, awkward_dir, as_if_large, plan, scan, most
):
    plans = capture_executed_plans(spark, lambda: plan(spark, awkward_dir).collect())
    # A sample appears twice in the plan (for its keys and its total), but both reuse one shuffle, so count it once.
    scan_counts = [
        min(len(re.findall(scan, plan_text)), 1 if "Sample" in plan_text else 9)
        for plan_text, _ in plans
    ]
    assert 1 <= sum(scan_counts) <= most


def test_hop_counts_runs_at_most_three_jobs_per_hop(spark):
    num_edges = 12
    chain_df = materialize(
        spark.range(2 * num_edges).selectExpr(
            "(id + 1) div 2 AS node", "id div 2 AS group"
        )
    )
    plans = capture_executed_plans(
        spark, lambda: hop_counts(chain_df, spark.range(1).toDF("node"))
    )
    jobs_per_hop = [
        job_count for plan_text, job_count in plans if "reached" in plan_text
    ]
    assert len(jobs_per_hop) == num_edges + 2 and max(jobs_per_hop) <= 3
