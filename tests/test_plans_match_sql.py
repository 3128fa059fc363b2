"""Check that each plan with a SQL equivalent matches its result and uses no cross join or Python UDF."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from martloom.plans import sql
from martloom.plans.catalog import PLANS
from tests.support import assert_matches_sql, get_physical_plan

PLANS_WITH_SQL = [name for name in PLANS if sql.has_statement(name)]

# Plans whose execution changes when a table exceeds the broadcast threshold, one partition or one chunk.
SIZE_DEPENDENT_PLANS = [
    "revenue_ranking",
    "revenue_over_time",
    "rejected_orders_by_reason",
    "filtered_revenue_trend",
    "sales_filter_cube",
    "weather_orders",
    "weather_hourly",
    "forecast_revisions",
    "transit_weather",
    "transit_refresh",
    "line_frequency",
    "disruption_episodes",
    "site_travel_times",
    "transit_hub_distance",
    "transit_network_components",
    "load_volume_changes",
]


def compare(spark, name, data_dir):
    result_df = PLANS[name](spark, data_dir)
    assert_matches_sql(result_df, sql.load_statement(name), data_dir)
    assert not re.findall(
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core on small tables."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_plan_matches_its_statement
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, tables): pool.submit(
                compare, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in selected_cases
        }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_plan_matches_sql_on_large_data_code_paths(
    spark, awkward_dir, as_if_large, name
):
    compare(spark, name, awkward_dir)
