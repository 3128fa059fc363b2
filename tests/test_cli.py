"""End-to-end CLI tests, from source files and API responses to exported marts."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from martloom import cli
from martloom.plans.catalog import PLANS
from martloom.plans.sql import load_statement
from martloom.sources.rest import select_requests
from tests.awkward_tables import make_response
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

FORECAST = {
    "latitude": 1.5,
    "longitude": 2,
    "timezone": "UTC",
    "daily": {
        "time": ["2026-01-22", "2026-01-23"],
        "temperature_2m_max": [4, 12],
        "temperature_2m_min": [-1.5, 2.0],
        "precipitation_sum": [0.0, 2.5],
        "wind_speed_10m_max": [10.0, 30.0],
    },
}
# The customer record is synthetic test data.
PROJECT_FILES = {
    "seeds/first_orders.csv": (
        "order_id,customer_id,order_date,product_name,quantity,unit_price,status\n"
        "1,7,2026-01-22,Kettle,3,19.99,completed\n"
    ),
    "landing/customers.csv": (
        "customer_id,customer_name,email,city,country,created_at\n"
        "7,Ada,ADA@example.com,Port,Nordland,2025-05-01\n"
    ),
    "landing/products.csv": (
        "product_id,product_name,category,unit_price,cost_price,supplier\n"
        "P1,Kettle,Kitchen,20,12.5,Acme\n"
    ),
    "landing/api_forecast.json": json.dumps(
        {
            "extracted_at": "2026-01-22T06:00:00.123456Z",
            "source": "weather",
            "endpoint": "forecast",
            "url": "https://weather.example",
            "record_count": 1,
            "data": FORECAST,
        },
        indent=2,
    ),
}
EXPECTED_COMFORT_SCORES = [(39.0,), (49.0,)]


@pytest.fixture
def run(warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.folder.root]
    )


def test_ingests_files_and_exports_marts(spark, run, warehouse, tmp_path):
    for name, content in PROJECT_FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)

    assert run("ingest", "--folder", tmp_path / "landing") == 0
    input_mappings = ["raw_orders=first_orders", "forecast_envelopes=raw_api_forecast"]
    assert run("build", "--seeds", tmp_path / "seeds", "--input", *input_mappings) == 0
    assert run("export", tmp_path / "out") == 0

    customers_df = spark.read.parquet(str(tmp_path / "out/customer_orders"))
    assert collect_sorted_rows(customers_df, "email", "total_revenue") == [
        ("ada@example.com", Decimal("59.97"))
    ]
    assert (
        collect_sorted_rows(warehouse.read("weather_daily"), "weather_comfort_score")
        == EXPECTED_COMFORT_SCORES
    )


def test_builds_weather_mart_from_api_response(spark, run, warehouse, tmp_path):
    api_config = {
        "enabled": True,
        "base_url": "https://w.example",
        "endpoints": [{"name": "forecast"}],
    }
    registry_path = tmp_path / "sources.json"
    registry_path.write_text(json.dumps({"sources": {"apis": {"weather": api_config}}}))
    response = make_response(
        1, "weather", "forecast", "2026-01-22T06:00", json.dumps(FORECAST)
    )
    data_dir = write_tables(tmp_path / "data", {"api_responses": [response]})

    assert (
        run("extract", "--registry", registry_path, "--replay", "--data", data_dir) == 0
    )
    input_args = ["--input", "forecast_envelopes=endpoint:forecast"]
    assert run("run", "--select", "weather_daily", *input_args) == 0
    assert (
        collect_sorted_rows(warehouse.read("weather_daily"), "weather_comfort_score")
        == EXPECTED_COMFORT_SCORES
    )

    assert run("ingest", "--endpoint", "forecast") == 0
    forecast_df = warehouse.read("raw_api_forecast")
    assert collect_sorted_rows(
        forecast_df, "source", "data.daily.temperature_2m_min"
    ) == [("weather", [-1.5, 2.0])]


def test_failures_return_nonzero_exit_code(run, awkward_dir, tmp_path, caplog):
    assert run("test", "--data", awkward_dir, "--select", "stg_orders") == 1
    assert run("ingest", "--file", tmp_path / "gone.csv") == 1
    assert run("export", tmp_path / "out") == 1
    assert "No table 'orders_summary'" in caplog.text


def test_plan_accepts_parameters_and_writes_output(spark, run, awkward_dir, tmp_path):
    output_path = tmp_path / "top.parquet"
    run(
        "plan",
        "top_customers",
        "--data",
        awkward_dir,
        "--output",
        output_path,
        "--set",
        "count=2",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_path)), "position", "customer_id"
    ) == [(1, 2), (2, 8)]


def test_sql_queries_marts_staging_views_and_raw_tables(
    spark, run, awkward_dir, tmp_path
):
    assert run("run", "--data", awkward_dir, "--select", "orders_summary") == 0
    query = """
        SELECT place_id, total_orders FROM orders_summary
        JOIN stg_customers USING (customer_id) JOIN places USING (city, country) WHERE customer_id = 6"""
    assert (
        run(
            "sql", query, "--data", awkward_dir, "--output", tmp_path / "answer.parquet"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "answer.parquet"))
    ) == [(2, 1)]


def test_watched_files_are_ingested_and_compacted(run, warehouse, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    watch_args = [
        "--table",
        "ids",
        "--schema",
        "id bigint",
        "--pattern",
        "*.csv",
        "--policy",
        "auto_ingest",
    ]
    for record_id in (1, 2):
        (tmp_path / f"landing/{record_id}.csv").write_text(f"id\n{record_id}\n")
        assert run("watch", tmp_path / "landing", *watch_args, "--once") == 0
    assert (run("compact", "ids"), run("tables")) == (0, 0)
    assert "|ids|1|[id]|" in capsys.readouterr().out.replace(" ", "")
    assert collect_sorted_rows(warehouse.read("ids")) == [(1,), (2,)]


def test_status_compares_storage_roots_before_and_after_copy(spark, tmp_path, capsys):
    roots = [str(tmp_path / location) for location in ("local", "cloud")]
    for root in roots:
        Path(root).mkdir()
    Path(roots[0], "a.csv").write_text("id\n1\n")
    for command, expected in (
        ("status", "LOCAL ONLY"),
        ("copy", "copied"),
        ("status", "MATCH"),
    ):
        assert cli.main([command, *roots]) == 0
        assert expected in capsys.readouterr().out


def test_daily_workflow_runs_on_shared_warehouse(run, warehouse, awkward_dir, capsys):
    for command in ("refresh", "upsert", "summary"):
        assert run(command, "--data", awkward_dir) == 0
    assert run("dashboard") == 0
    assert {
        "current_orders",
        "running_orders_summary",
        "top_customers",
    } <= warehouse.snapshot().tables.keys()

    assert run("summary", "--data", awkward_dir, "--full-refresh") == 0
    capsys.readouterr()
    assert run("unused") == 0
    replaced_tables = {
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    }
    assert replaced_tables >= {"running_orders_summary", "running_orders_summary_ids"}


def test_live_updates_all_streaming_tables_concurrently(
    spark, run, warehouse, awkward_dir, monkeypatch
):
    def drain_and_stop_queries(streams):
        for query in streams.active:
            query.processAllAvailable()
            query.stop()

    monkeypatch.setattr(
        type(spark.streams), "awaitAnyTermination", drain_and_stop_queries
    )
    assert run("live", "--data", awkward_dir, "--interval", 0.5) == 0
    for table in ("daily_revenue", "departure_board"):
        assert_matches_sql(
            warehouse.read(table), load_statement(f"stream_{table}"), awkward_dir
        )
    assert {
        "customer_segments",
        "weather_history",
        "delay_windows",
    } <= warehouse.snapshot().tables.keys()


def test_profiles_dataset_and_lists_files_and_requests(run, awkward_dir, capsys):
    assert cli.main(["profile", f"{awkward_dir}/forecast_envelopes.parquet"]) == 0
    assert cli.main(["files", awkward_dir]) == 0
    assert run("extract", "--list", "--data", awkward_dir, "--api", "alpha") == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("record_count", "run_log.parquet", "https://alpha.example/items")
    )


def test_lists_every_plan_with_description(capsys):
    assert cli.main(["plans"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(PLANS)


def test_readme_mentions_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in PLANS if f"`{name}`" not in readme] == []
