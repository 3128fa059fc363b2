"""Weather lookups by site and day use a shuffle join at high row counts, regardless of file size."""

from __future__ import annotations

import re

import pytest

from martloom.operators.joins import lookup_join_by_row_count
from martloom.plans import learning, transit
from martloom.plans.sql import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    capture_executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)

DAY_PARTITIONING_PATTERN = r"hashpartitioning\(site_id#\w+, _day#"


def test_predictions_unchanged_when_weather_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = collect_sorted_rows(learning.predict_departure_delay(spark, awkward_dir))
    monkeypatch.setattr("martloom.operators.joins.MAX_BROADCAST_ROWS", 1)
    plans = capture_executed_plans(
        spark,
        lambda: assert_rows_equal(
            learning.predict_departure_delay(spark, awkward_dir), expected
        ),
    )
    assert any(re.search(DAY_PARTITIONING_PATTERN, plan_text) for plan_text, _ in plans)


def test_delay_by_weather_does_not_broadcast_large_tables(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("martloom.operators.joins.MAX_BROADCAST_ROWS", 1)
    report_df = transit.delay_by_weather(spark, awkward_dir)
    assert_matches_sql(report_df, load_statement("delay_by_weather"), awkward_dir)
    assert re.search(
        DAY_PARTITIONING_PATTERN, get_physical_plan(report_df)
    ) and "Broadcast" not in get_physical_plan(report_df)


def test_departure_deduplication_and_weather_join_repartition_by_row_count(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("martloom.operators.joins.MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("martloom.operators.skew.ROWS_PER_TASK", 5)
    report_df = transit.delay_by_weather(spark, awkward_dir)
    assert_matches_sql(report_df, load_statement("delay_by_weather"), awkward_dir)
    shuffles = re.findall(
        r"hashpartitioning\((journey_id|site_id)#.*\), ([A-Z_]+),",
        get_physical_plan(report_df),
    )
    assert set(shuffles) == {
        ("journey_id", "REPARTITION_BY_NUM"),
        ("site_id", "REPARTITION_BY_NUM"),
    }


@pytest.mark.parametrize("hot_rows", [0, 500])
def test_large_lookup_join_scales_partitions_with_row_count(
    spark, as_if_large, monkeypatch, hot_rows
):
    monkeypatch.setattr("martloom.operators.joins.MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("martloom.operators.skew.ROWS_PER_TASK", 50)
    facts_df = spark.range(1000).selectExpr(
        f"if(id < {hot_rows}, 0, nullif(id, 999)) AS key", "id"
    )
    joined_df = lookup_join_by_row_count(
        facts_df, spark.range(600).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    plan = get_physical_plan(joined_df)
    expected_partitions = max(1600 // 50, spark.sparkContext.defaultParallelism)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
        == [str(expected_partitions)] * 2
    )
    assert ("_salt" in plan) == bool(hot_rows)
    keys = [*[0] * hot_rows, *range(hot_rows, 999), None]
    assert_rows_equal(
        joined_df,
        [
            [key, row_id, -key if key in range(600) else None]
            for row_id, key in enumerate(keys)
        ],
    )
