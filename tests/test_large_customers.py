"""Test that ranking all customers by revenue avoids unnecessary shuffles of their orders."""

from __future__ import annotations

import re

import pytest

from martloom.models import commerce
from martloom.plans.customers import customers_by_revenue
from martloom.plans.lineage import DEFAULT_RUN_TIME
from martloom.plans.sql import load_statement
from tests.awkward_tables import TABLES, make_order
from tests.support import (
    assert_matches_sql,
    capture_executed_plans,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def plans_over(spark, as_if_large):
    """Provide a helper that checks the customer ranking against the reference SQL and returns the executed plans."""

    def run_and_capture_plans(data_dir: str) -> list[str]:
        sql = load_statement("customers_by_revenue")
        plans = capture_executed_plans(
            spark,
            lambda: assert_matches_sql(
                customers_by_revenue(spark, data_dir), sql, data_dir
            ),
        )
        return [plan for plan, _ in plans]

    return run_and_capture_plans


def test_sort_does_not_recompute_join(plans_over, awkward_dir):
    [sort_plan] = [
        plan
        for plan in plans_over(awkward_dir)
        if "Arguments: rangepartitioning" in plan
    ]
    assert "Join" not in sort_plan


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_partitions_by_order_id_only_for_skewed_customers(
    plans_over, tmp_path, hot_rows
):
    orders = [make_order(order_id, order_id % 50) for order_id in range(200)] + [
        make_order(order_id) for order_id in range(hot_rows)
    ]
    plans = plans_over(
        write_tables(
            tmp_path, {"raw_orders": orders, "raw_customers": TABLES["raw_customers"]}
        )
    )
    order_id_shuffle = re.search(
        r"hashpartitioning\(customer_id#\w+, order_id#", "\n".join(plans)
    )
    assert bool(order_id_shuffle) == bool(hot_rows)


def test_single_shuffle_summary_matches_standard_with_nulls_duplicates_and_shared_ids(
    spark, as_if_large
):
    shared_id_orders = [make_order(7, customer_id) for customer_id in range(100, 200)]
    edge_cases = [
        make_order(7, 100, status="pending"),
        make_order(7, 101),
        make_order(None, 102),
        *[make_order(None, 200, None, price=None)] * 2,
    ]
    for rows in (
        [
            *TABLES["raw_orders"],
            *shared_id_orders,
            *edge_cases,
            *[make_order(7, None)] * 30,
        ],
        [],
    ):
        orders = create_raw_df(spark, "raw_orders", rows)
        actual = commerce.orders_summary_in_one_shuffle(orders, DEFAULT_RUN_TIME)
        expected = commerce.orders_summary(orders, DEFAULT_RUN_TIME)
        assert (actual.dtypes, collect_sorted_rows(actual)) == (
            expected.dtypes,
            collect_sorted_rows(expected),
        )
