"""Tests for the success and failure paths of model builds with data tests, the daily refresh and publishing."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from martloom.models import commerce
from martloom.models.suites import SUITES
from martloom.operators.quality import MinRows
from martloom.plans import runs, sql
from martloom.workflows import publish
from martloom.workflows.build import build_models
from martloom.workflows.outcomes import ChecksFailed
from martloom.workflows.refresh import PUBLISHED_TABLES, DailyRefresh
from tests.awkward_tables import CUSTOMERS, PRODUCTS, forecast, make_order
from tests.support import (
    assert_matches_sql,
    failing_rows,
    create_raw_df,
    collect_sorted_rows,
)

MONDAY = datetime(2026, 4, 6, 6)
TUESDAY = datetime(2026, 4, 7, 6)
VALID_TABLES = {
    "raw_orders": [make_order(1), make_order(2, customer_id=2, status="pending")],
    "raw_customers": CUSTOMERS[:3],
    "raw_products": PRODUCTS,
    "forecast_envelopes": [
        forecast(1, "2026-03-01", daily=(["2026-03-01"], [5.0], [1.0], [0.0], [9.0]))
    ],
}


def inputs(spark, **overrides):
    """Return a reader for the valid raw tables with overrides applied. Reading a table set to None raises KeyError."""
    tables = {
        name: rows
        for name, rows in {**VALID_TABLES, **overrides}.items()
        if rows is not None
    }
    return lambda name: create_raw_df(spark, name, tables[name])


def get_step_statuses(steps) -> dict[str, str]:
    return {step.name: step.status for step in steps}


def test_failed_check_skips_only_downstream_models(spark, warehouse):
    assert set(
        get_step_statuses(build_models(warehouse, inputs(spark), MONDAY)).values()
    ) == {"passed"}
    assert spark.sql("SELECT sum(line_total) FROM stg_orders").first()[0] == 20
    assert "stg_orders" not in warehouse.snapshot()

    inputs_with_duplicates = inputs(spark, raw_orders=[make_order(1), make_order(1)])
    assert get_step_statuses(
        build_models(warehouse, inputs_with_duplicates, TUESDAY)
    ) == {
        "stg_orders": "failed",
        "orders_summary": "skipped",
        "customer_orders": "skipped",
        "stg_customers": "passed",
        "stg_products": "passed",
        "stg_weather_forecast": "passed",
        "weather_daily": "passed",
    }
    assert warehouse.read("customer_orders").first().updated_at == MONDAY
    assert warehouse.read("weather_daily").first().updated_at == TUESDAY
    job_log_df = warehouse.read("job_log")
    assert job_log_df.count() == 14
    assert (
        job_log_df.filter("status = 'failed'").first().detail == "unique(order_id): 1"
    )


def test_run_command_skips_checks_and_test_command_skips_build(spark, warehouse):
    inputs_with_duplicates = inputs(spark, raw_orders=[make_order(1), make_order(1)])

    def run_command(command, *models):
        return list(
            get_step_statuses(
                build_models(warehouse, inputs_with_duplicates, MONDAY, command, models)
            ).values()
        )

    assert run_command("test", "stg_orders", "orders_summary") == ["failed", "failed"]
    assert run_command("run", "stg_orders", "orders_summary") == ["passed", "passed"]
    assert run_command("test", "stg_orders", "orders_summary") == ["failed", "passed"]
    assert "customer_orders" not in warehouse.snapshot()
    assert run_command("build", "customer_orders") == ["passed"]


def test_mart_with_failed_checks_is_not_published(spark, warehouse, monkeypatch):
    monkeypatch.setitem(SUITES, "weather_daily", (MinRows(minimum=2),))
    (step,) = build_models(warehouse, inputs(spark), MONDAY, select=["weather_daily"])
    assert (step.status, step.failed_tests, step.row_count) == ("failed", 1, 1)
    assert "weather_daily" not in warehouse.snapshot()


def test_interrupted_refresh_publishes_nothing_and_resumes_on_retry(spark, warehouse):
    DailyRefresh(warehouse, inputs(spark), MONDAY).run()
    monday_tables = {
        table: warehouse.snapshot().tables[table] for table in PUBLISHED_TABLES
    }

    orders = [
        make_order(1),
        make_order(1),
        make_order(3, price="5.00"),
        make_order(4, status="lost"),
        make_order(None),
    ]
    with pytest.raises(KeyError):
        DailyRefresh(
            warehouse,
            inputs(spark, raw_orders=orders, forecast_envelopes=None),
            TUESDAY,
        ).run()
    assert {
        table: warehouse.snapshot().tables[table] for table in PUBLISHED_TABLES
    } == monday_tables

    # The order stages already completed, so the retry does not read their input.
    snapshot = DailyRefresh(warehouse, inputs(spark, raw_orders=None), TUESDAY).run()
    assert snapshot.tables.keys() == {*PUBLISHED_TABLES, "job_log"}
    assert collect_sorted_rows(snapshot.read("orders_summary"), "total_revenue") == [
        (Decimal("15.00"),)
    ]
    assert collect_sorted_rows(
        snapshot.read("orders_rejected"), "order_id", "reason"
    ) == [
        (1, "superseded"),
        (4, "unknown_status"),
        (None, "missing_order_id"),
    ]
    assert collect_sorted_rows(
        snapshot.read("job_log").filter("day(run_time) = 7"), "step", "status"
    ) == [
        ("build customer_orders", "passed"),
        ("build orders_clean", "passed"),
        ("build weather_daily", "failed"),
        ("build weather_daily", "passed"),
        ("publish", "passed"),
        ("test orders", "passed"),
        ("test weather", "passed"),
    ]


def test_refresh_with_failed_checks_publishes_nothing(spark, warehouse, monkeypatch):
    monkeypatch.setitem(SUITES, "stg_orders", (MinRows(minimum=3),))
    with pytest.raises(ChecksFailed, match="min_row_count"):
        DailyRefresh(warehouse, inputs(spark), MONDAY).run()
    assert warehouse.snapshot().tables.keys() == {"job_log"}


def test_dashboard_is_published_atomically(spark, awkward_dir, warehouse, monkeypatch):
    runs.publish_dashboard_data(spark, awkward_dir, warehouse.folder.root)
    for dataset in publish.DASHBOARD.keys() - {"customer_table"}:
        assert_matches_sql(
            warehouse.read(dataset), sql.load_statement(dataset), awkward_dir
        )

    tables_before = warehouse.snapshot().tables
    valid_spec = publish.DASHBOARD["sales_kpis"]
    failing_spec = ("customer_orders", failing_rows)
    monkeypatch.setattr(
        publish, "DASHBOARD", {"sales_kpis": valid_spec, "top_customers": failing_spec}
    )
    with pytest.raises(Exception, match="lost"):
        publish.publish_dashboard(warehouse)
    assert warehouse.snapshot().tables == tables_before


def test_export_replaces_all_directories_or_none(spark, tmp_path):
    def get_row_counts():
        return [spark.read.parquet(str(tmp_path / name)).count() for name in "ab"]

    publish.export_tables(
        spark, {"a": spark.range(5), "b": spark.range(5)}, str(tmp_path)
    )
    publish.export_tables(
        spark, {"a": spark.range(2), "b": spark.range(3)}, str(tmp_path)
    )
    assert get_row_counts() == [2, 3]
    with pytest.raises(Exception, match="lost"):
        tables = {"a": spark.range(9), "b": failing_rows(spark.range(9))}
        publish.export_tables(spark, tables, str(tmp_path))
    assert get_row_counts() == [2, 3]


def test_customer_mart_matches_hand_calculated_values(spark):
    orders = [
        make_order(1, customer_id=1, quantity=2, price="19.99"),
        make_order(1, customer_id=1, quantity=2, price="19.99"),
        make_order(2, customer_id=1, status="pending"),
        make_order(3, customer_id=2, status="cancelled"),
        make_order(4, customer_id=404),
    ]
    read_raw = inputs(spark, raw_orders=orders)
    summary_df = commerce.orders_summary(
        commerce.stage_orders(read_raw("raw_orders"), MONDAY), MONDAY
    )
    mart_df = commerce.customer_orders(
        commerce.stage_customers(read_raw("raw_customers"), MONDAY), summary_df, MONDAY
    )
    columns = (
        "customer_id",
        "total_orders",
        *commerce.STATUS_COUNT_COLUMNS,
        "total_revenue",
        "customer_segment",
    )
    assert collect_sorted_rows(mart_df, *columns) == [
        (1, 2, 2, 1, 0, Decimal("79.96"), "Regular"),
        (2, 1, 0, 0, 1, 0, "New"),
        (3, 0, 0, 0, 0, 0, "No Orders"),
    ]
