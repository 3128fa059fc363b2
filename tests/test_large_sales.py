"""The sales reports keep their rows narrow and their tasks small as the orders grow."""

from __future__ import annotations

import re

import pytest

from martloom.plans import marts, runs, sales
from martloom.plans.sql import load_statement
from tests.support import assert_matches_sql, capture_executed_plans


@pytest.fixture
def plans_of(spark, awkward_dir, as_if_large, monkeypatch):
    """Runs a report in tasks of a few rows, compares it with its SQL, and gives all that Spark planned."""
    monkeypatch.setattr("martloom.operators.skew.ROWS_PER_TASK", 5)

    def run(report) -> str:
        sql = load_statement(report.__name__)
        plans = capture_executed_plans(
            spark,
            lambda: assert_matches_sql(report(spark, awkward_dir), sql, awkward_dir),
        )
        return "\n".join(text for text, _ in plans)

    return run


def test_a_places_orders_are_counted_in_tasks_sized_by_rows(plans_of):
    assert re.search(
        r"hashpartitioning\(order_id#.*REPARTITION_BY_NUM",
        plans_of(marts.weather_orders),
    )


def test_the_cube_shuffles_no_order_text_by_customer(plans_of):
    exchange = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(customer_id#"
    )
    shuffled = " ".join(re.findall(exchange, plans_of(sales.sales_filter_cube)))
    assert (
        "order_id" in shuffled
        and "product_name" not in shuffled
        and "status" not in shuffled
    )


def test_a_products_orders_and_customers_are_counted_in_tasks_sized_by_rows(plans_of):
    plans = plans_of(sales.product_performance)
    sized = re.findall(
        r"hashpartitioning\(product_name#\d+, (\w+)#.*REPARTITION_BY_NUM", plans
    )
    assert set(sized) == {"order_id", "customer_id"} and "Expand" not in plans


def test_the_sales_page_never_multiplies_whole_order_rows(plans_of):
    plans = plans_of(runs.publish_sales_data)
    assert "collect_set" in plans and "Expand" not in plans
