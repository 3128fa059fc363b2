"""Test models and reports against hand-calculated results on small datasets."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from martloom.models import commerce, weather
from martloom.models.suites import SUITES
from martloom.operators.quality import MinRows
from martloom.plans.catalog import PLANS
from martloom.reports import customers, sales
from martloom.workflows.outcomes import JOB_LOG, ChecksFailed
from tests.awkward_tables import (
    CUSTOMERS,
    TABLES,
    parse_timestamp,
    make_departure,
    forecast,
    make_order,
    make_poll,
    make_response,
)
from tests.support import (
    assert_rows_equal,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)

NOW = datetime(2026, 4, 1, 6)


@pytest.fixture
def mart(spark):
    orders = [
        make_order(1, customer_id=1, quantity=2, price="30.00"),
        make_order(2, customer_id=1, status="pending"),
        make_order(3, customer_id=1, status="cancelled"),
        make_order(4, customer_id=2, price="1140.00"),
    ]
    summary_df = commerce.orders_summary(
        create_raw_df(spark, "raw_orders", orders), NOW
    )
    customers_df = commerce.stage_customers(
        create_raw_df(spark, "raw_customers", CUSTOMERS[:3]), NOW
    )
    return commerce.customer_orders(customers_df, summary_df, NOW)


def test_sales_page_kpis_status_breakdown_and_revenue_ranking(mart):
    assert_rows_equal(
        customers.overview_kpis(mart), [(3, 2, Decimal(1200), 4, 600.0, "$1,200.00")]
    )
    assert_rows_equal(
        customers.sales_kpis(mart), [(4, Decimal(1200), 2, 1, 1, 400.0, 50)]
    )
    assert_rows_equal(
        customers.status_breakdown(mart),
        [("Completed", 2, 0, 2), ("Pending", 1, 2, 3), ("Cancelled", 1, 3, 4)],
    )
    ranking_columns = (
        "customer_id",
        "revenue_position",
        "orders_position",
        "revenue_pct",
    )
    assert collect_sorted_rows(customers.revenue_ranking(mart), *ranking_columns) == [
        (1, 2, 1, 5.0),
        (2, 1, 2, 95.0),
    ]


@pytest.mark.parametrize(
    ("segment", "search", "expected"),
    [
        ("All", "", [2, 1, 3]),
        ("New", "", [2]),
        ("All", " port  Åsa@", [1]),
        ("VIP", "port", []),
    ],
)
def test_customer_table_filters_by_segment_and_search_terms(
    mart, segment, search, expected
):
    assert [
        row.customer_id
        for row in customers.customer_table(mart, segment, search).collect()
    ] == expected


def test_weather_mart_metrics_with_rounding_ties_in_mean_temperature(spark):
    # Inputs per day: max and min temperature, precipitation, wind. Expected: mean, weekday, comfort score.
    daily_cases = {
        "2026-01-22": (0.2, -1.8, 0.2, 23.4, -0.8, 4, 40.8),
        "2026-01-23": (-1.1, -2.2, 0.4, 16.6, -1.7, 5, 40.5),
        "2026-01-24": (-1.1, -1.9, 1.8, 14.4, -1.5, 6, 34.4),
        "2026-01-25": (-1.8, -5.3, 0.28, 12.6, -3.6, 0, 39.4),
        "2026-01-26": (-4.6, -10.1, 0.0, 15.6, -7.4, 1, 34.2),
        "2026-01-27": (-6.8, -11.5, 0.0, 9.8, -9.2, 2, 33.3),
        "2026-01-28": (-6.2, -11.6, 0.0, 13.7, -8.9, 3, 32.5),
    }
    measures = [list(values) for values in zip(*daily_cases.values(), strict=True)][:4]
    envelopes_df = create_raw_df(
        spark,
        "forecast_envelopes",
        [forecast(1, "2026-01-22", daily=(list(daily_cases), *measures))],
    )
    weather_df = weather.build_weather_mart(weather.daily_readings(envelopes_df), NOW)
    columns = (
        "forecast_date",
        "temperature_avg_c",
        "day_of_week",
        "weather_comfort_score",
    )
    assert collect_sorted_rows(weather_df, *columns) == [
        (date.fromisoformat(day), *values[4:]) for day, values in daily_cases.items()
    ]


@pytest.mark.parametrize(
    "redated", [1, 4 * sales.CANDIDATE_FACTOR], ids=["shortlist", "all orders"]
)
def test_recent_activity_ignores_duplicates_and_superseded_order_dates(spark, redated):
    orders = [
        *[make_order(1, day="2026-03-09")] * 200,
        *[make_order(10 + n, day="2026-03-30") for n in range(redated)],
        *[
            make_order(10 + n, day="2026-01-01", loaded="2026-04-01T00:00")
            for n in range(redated)
        ],
        make_order(2, day="2026-03-09"),
        make_order(3, day="2026-03-05"),
        make_order(4, day="2026-03-04"),
    ]
    tables = create_raw_df(spark, "raw_orders", orders), create_raw_df(
        spark, "raw_customers", CUSTOMERS
    )
    recent_orders_df = sales.recent_activity(*tables, count=3)
    assert collect_sorted_rows(recent_orders_df, "position", "order_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write source tables with a bus 1, 6, 7 and 10 minutes late at its first site, two forecasts and three orders."""
    hour_prefix = "2026-03-16T08"
    departures = [
        make_departure(n, 1, f"{hour_prefix}:{10 * n}", late=60 * delay_minutes)
        for n, delay_minutes in enumerate([1, 6, 7, 10], start=1)
    ]
    lines_json = '[{"id": 1, "transport_mode": "bus"}, {"id": 1, "transport_mode": "BUS"}, {"id": 1}, {"id": "2"}]'
    dates = [f"2026-03-{day:02}" for day in range(9, 17)]
    max_temps = [9.0, 11.0, 9.0, 11.0, 9.0, 11.0, 10.0, 14.0]
    tables = {
        "departure_envelopes": [
            make_poll(
                1,
                1,
                f"{hour_prefix}:00",
                [*departures, make_departure(None, 1, f"{hour_prefix}:55")],
            ),
            make_poll(
                2,
                2,
                f"{hour_prefix}:00",
                [make_departure(1, 2, f"{hour_prefix}:14", late=180, line=2)],
            ),
        ],
        "transit_sites": [(1, "Quay", 1), (2, "Hill", None)],
        "places": [(1, "Port", "NO", 10.0, 20.0)],
        "api_responses": [
            make_response(1, "operator", "lines", "2026-03-01", lines_json)
        ],
        "forecast_envelopes": [
            forecast(
                1,
                "2026-03-09",
                daily=(dates, [*max_temps[:7], 11.0], [0.0] * 8, [0.0] * 8, [0.0] * 8),
            ),
            forecast(
                2,
                "2026-03-16",
                daily=(dates[7:], max_temps[7:], [-14.5], [-0.04], [None]),
            ),
        ],
        "raw_customers": CUSTOMERS[:2],
        "raw_products": [("P1", "Poncho", "Rainwear", 10.0, 4.0, "Mill")],
        "raw_orders": [
            make_order(1, price="1234.50"),
            make_order(1, day="2026-04-01", status="pending"),
            make_order(2, customer_id=2, price="20"),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("town"), {**dict.fromkeys(TABLES, []), **tables}
    )


MARCH = date(2026, 3, 1)
APRIL = date(2026, 4, 1)
LAST_DAY = date(2026, 3, 16)
WORKED_EXAMPLES = {
    "delay_by_line": (
        "true",
        [(1, 4, 4, 3, 6.0, 6.5, 10.0), (2, 1, 1, 1, 3.0, 3.0, 3.0)],
    ),
    "disruption_episodes": (
        "true",
        [
            (
                1,
                1,
                parse_timestamp("2026-03-16T08:20"),
                parse_timestamp("2026-03-16T08:40"),
                3,
                1,
                10.0,
            )
        ],
    ),
    "site_travel_times": ("true", [(1, 2, 1, 4.0, 6.0, 2.0)]),
    "forecast_revisions": ("true", [(7, 1, -3.0, 3.0, 0.04, 0)]),
    "weather_anomalies": ("true", [(10.0, 20.0, LAST_DAY, 14.0, 7, 10.0, 4.0)]),
    "sales_filter_cube": (
        "rolled_up IN (0, 7)",
        [
            (0, MARCH, "New", "Rainwear", 2, 2, Decimal("1254.5")),
            (0, APRIL, "New", "Rainwear", 1, 1, 0),
            (7, None, None, None, 2, 2, Decimal("1254.5")),
        ],
    ),
    "check_line_catalog_suite": (
        "true",
        [
            ("stg_transit_lines", "line_id", "not_null", 1, False),
            ("stg_transit_lines", "line_id", "unique", 1, False),
            ("stg_transit_lines", "designation", "not_null", 4, False),
            ("stg_transit_lines", "transport_mode", "not_null", 2, False),
            ("stg_transit_lines", "transport_mode", "accepted_values", 1, False),
        ],
    ),
    "transit_refresh": (
        "true",
        [
            ("transit_departures", 5, 4, 4, 4),
            ("lines_clean", 1, None, None, None),
            ("lines_rejected", 3, None, None, None),
            ("sightings_rejected", 1, None, None, None),
        ],
    ),
    "publish_transit_data": (
        "departures = 5 AND delayed = 4",
        [
            ("departures_by_mode", 1, 5, 4),
            ("delay_by_line", 2, 5, 4),
            ("line_frequency", 2, 5, 4),
            ("next_departures", 5, 5, 4),
        ],
    ),
    "publish_weather_data": (
        "forecast_date >= '2026-03-15'",
        [
            (10.0, 20.0, date(2026, 3, 15), None, "5.0", "0.0", "0.0", "58"),
            (10.0, 20.0, LAST_DAY, 1, "-0.3", "-0.0", "—", "—"),
        ],
    ),
    "publish_sales_data": (
        "true",
        [
            (1, 1, CUSTOMERS[0][1], "New", 1, "$1,234.5", "98.4%"),
            (2, 2, CUSTOMERS[1][1], "New", 1, "$20", "1.6%"),
        ],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_plan_output_matches_worked_example(spark, town, name):
    filter_expr, expected = WORKED_EXAMPLES[name]
    assert_rows_equal(PLANS[name](spark, town).filter(filter_expr), expected)


def test_staged_departures_registered_schema_matches_returned_schema(spark, town):
    assert (
        PLANS["stg_transit_departures"](spark, town).schema
        == spark.table("stg_transit_departures").schema
    )


def test_failed_transit_quality_check_blocks_publish_and_is_logged(
    spark, town, warehouse, monkeypatch
):
    monkeypatch.setitem(SUITES, "lines_clean", (MinRows(minimum=2),))
    with pytest.raises(ChecksFailed):
        PLANS["transit_refresh"](spark, town, warehouse.folder.root)
    assert warehouse.snapshot().tables.keys() == {JOB_LOG}
    assert collect_sorted_rows(warehouse.read(JOB_LOG), "step", "status") == [
        ("build departures", "passed"),
        ("screen lines", "passed"),
        ("test", "failed"),
    ]
