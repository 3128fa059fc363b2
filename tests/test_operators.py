"""Tests that compare the generic operators with brute-force results on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from martloom.operators import graph, joins, sequences, skew, versions
from martloom.operators.distinct import aggregate_per_cell, rolling_approx_distinct
from martloom.operators.nested import zip_unnest
from martloom.operators.quality import (
    AcceptedValues,
    InRange,
    MinRows,
    NotNull,
    Unique,
    build_check_report,
)
from martloom.session import create_small_dataframe
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

_rng = random.Random(3)
SKEWED_ROWS = [
    (_rng.choice([1, 1, 1, 2, 3, None]), n, _rng.randint(-5, 9)) for n in range(120)
]


@pytest.fixture
def skewed(spark):
    return create_small_dataframe(
        spark, SKEWED_ROWS, "key bigint, n bigint, value bigint"
    ).repartition(5)


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_zip_unnest_aligns_arrays_by_position(spark):
    rows = [(1, [1, 2, 3], ["a"]), (2, None, ["b"]), (3, [], None), (4, None, None)]
    arrays_df = create_small_dataframe(
        spark, rows, "id bigint, x array<bigint>, y array<string>"
    )
    assert_rows_equal(
        zip_unnest(arrays_df, {"id": "id"}, {"number": "x", "letter": "y"}),
        [(1, 1, 1, "a"), (1, 2, 2, None), (1, 3, 3, None), (2, 1, None, "b")],
    )


def test_hot_key_filter_matches_only_skewed_keys(spark):
    ids_df = spark.range(30_000)
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    df = ids_df.withColumn("key", key)
    hot_df = df.filter(skew.build_hot_key_filter(df, ["key"]))
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(-1,), (None,)]
    assert skew.build_hot_key_filter(ids_df, ["id"]) is None
    assert skew.build_hot_key_filter(ids_df.limit(0), ["id"]) is None


def test_global_row_number_spans_partitions(skewed, as_if_large):
    numbered_df = sequences.with_global_row_number(skewed, [desc("value"), "n"])
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[1]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert get_max_partition_size(numbered_df) < len(SKEWED_ROWS) / 3


def test_previous_row_is_found_across_chunks(skewed, as_if_large):
    expected, previous_by_key = [], {}
    for key, n, _ in SKEWED_ROWS:
        expected.append((n, previous_by_key.get(key)))
        previous_by_key[key] = n
    lagged_df = sequences.with_previous_row(skewed, ["key"], ["n"], ["n"])
    assert_rows_equal(
        lagged_df.select("n", col("previous.n").alias("before")), expected
    )


def test_running_total_is_carried_across_blocks(skewed, as_if_large):
    totals_by_key, running_totals = Counter(), []
    for key, n, value in SKEWED_ROWS:
        totals_by_key[key] += value
        running_totals.append((key, n, totals_by_key[key]))
    totals_df = sequences.with_running_total(
        skewed, ["key"], "n", floor(col("n") / 7), col("value")
    )
    assert_rows_equal(
        totals_df.select("n", "running_total", "key_total"),
        [(n, subtotal, totals_by_key[key]) for key, n, subtotal in running_totals],
    )


def test_trailing_counts_include_ties_and_exclude_window_start(spark):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 23, 58)
    times = [
        start
        + timedelta(seconds=rng.randrange(0, 300, 15), microseconds=rng.choice([0, 1]))
        for _ in range(80)
    ]
    events_df = create_small_dataframe(
        spark, [("a", time) for time in times], "key string, time timestamp_ntz"
    )
    expected = [
        (
            "a",
            end,
            times.count(end),
            sum(end - timedelta(minutes=1) < time <= end for time in times),
        )
        for end in set(times)
    ]
    assert_rows_equal(
        sequences.count_trailing_events(events_df, ["key"], "time", 60), expected
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    latest_df = versions.latest_per_key(df, ["key"], ["id"])
    assert collect_sorted_rows(latest_df) == [(998, 0), (999, 1)]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_flag_first_per_key_flags_one_duplicate_without_partition_skew(
    spark, as_if_large
):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        (col("id") * 0).alias("key")
    )
    flagged_df = versions.flag_first_per_key(
        duplicates_df, ["key"], ["key"], "first"
    ).checkpoint()
    assert collect_sorted_rows(flagged_df.groupBy("first").count()) == [
        (False, 3999),
        (True, 1),
    ]
    assert get_max_partition_size(flagged_df) < 2000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark, [(1, "a"), (3, "c"), (None, "x"), (9, "z")], "key int, name string"
    )
    expected = skewed.join(lookup_df, ["key"], how).collect()
    assert_rows_equal(joins.salted_join(skewed, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_salts_hot_key_when_broadcast_is_disabled(
    spark, as_if_large, hot_key
):
    key = when(col("id") % 4 == 0, col("id")).otherwise(hot_key)
    facts_df = spark.range(20_000).withColumn("key", key)
    joined_df = joins.lookup_join(
        facts_df, spark.range(100).selectExpr("id AS key", "-id AS extra"), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df.checkpoint()) < 7_000


def _build_memberships() -> list[tuple[int, int]]:
    """Build (node, group) pairs for a long chain, a large group connected to it, and separate components."""
    chain = [(node + offset, node) for node in range(150) for offset in (0, 1)]
    large_group = [(node, -1) for node in (3, *range(1000, 1200))]
    return [*chain, *large_group, (500, -2), (501, -2), (501, -3), (502, -3), (600, -4)]


def test_connected_components_handles_long_chain(spark):
    memberships_df = create_small_dataframe(
        spark, _build_memberships(), "node bigint, group bigint"
    )
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(memberships_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {500, 501, 502},
        {*range(151), *range(1000, 1200)},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_hop_counts_finds_shortest_path_in_cycle(spark):
    cycle = [((node + offset) % 7, node) for node in range(7) for offset in (0, 1)]
    memberships_df = create_small_dataframe(
        spark, [*cycle, (20, 20), (21, 20)], "node bigint, group bigint"
    )
    hops_df = graph.hop_counts(
        memberships_df, create_small_dataframe(spark, [(0,)], "node bigint")
    )
    assert_rows_equal(hops_df, [(node, min(node, 7 - node)) for node in range(7)])


def test_aggregate_per_cell_counts_distinct_members_at_each_level(spark):
    rows = [(key, value) for key, _, value in SKEWED_ROWS] + [
        (n + 10, value) for _, n, value in SKEWED_ROWS
    ] * 2
    df = create_small_dataframe(spark, rows, "member bigint, detail bigint")
    levels = [
        lambda detail: detail,
        lambda detail: detail * detail,
        lambda detail: detail * 0,
    ]
    cell_members = {
        (index, level(detail), member)
        for member, detail in rows
        for index, level in enumerate(levels)
        if member is not None
    }
    row_counts = Counter(
        (index, level(detail))
        for _, detail in rows
        for index, level in enumerate(levels)
    )
    assert_rows_equal(
        aggregate_per_cell(
            df, "detail", levels, {"members": "member"}, {"rows": lit(1)}
        ),
        [
            (*cell, count, row_counts[cell])
            for cell, count in Counter(entry[:2] for entry in cell_members).items()
        ],
    )


def test_rolling_approx_distinct_ignores_duplicates_and_row_order(spark):
    day = date_add(lit(date(2026, 1, 1)), (col("id") % 3 * 2).cast("int"))
    visits_df = spark.range(90_000, numPartitions=1).withColumn("day", day)
    baseline = collect_sorted_rows(
        rolling_approx_distinct(visits_df, "day", "id", [1, 3]).drop("rows")
    )
    duplicated_df = visits_df.union(visits_df).repartition(7)
    assert (
        collect_sorted_rows(
            rolling_approx_distinct(duplicated_df, "day", "id", [1, 3]).drop("rows")
        )
        == baseline
    )
    assert [row[2] for row in baseline] == pytest.approx(
        [30_000, 60_000, 60_000], rel=0.03
    )


def test_each_quality_check_counts_its_violations(spark):
    rows = [
        (1, "a", 0.0),
        (1, "x", 9.0),
        (1, "x", 9.1),
        (None, None, None),
        (None, "", -1.0),
    ]
    df = create_small_dataframe(spark, rows, "id bigint, kind string, size double")
    expected = {
        NotNull("id"): 2,
        Unique("id"): 1,
        Unique("row", key=("id", "size")): 0,
        AcceptedValues("kind", ("a", "b")): 2,
        InRange("size", 0, 9): 2,
        InRange("size", low=0): 1,
        MinRows(minimum=5): 0,
        MinRows(minimum=6): 1,
    }
    assert_rows_equal(
        build_check_report(df, "things", list(expected)),
        [
            ("things", check.column, check.test, count, count == 0)
            for check, count in expected.items()
        ],
    )
    assert {check: check.violations(df).count() for check in expected} == expected
