"""Test that shard assignment is balanced, stable, and matches a row-by-row hash ring traversal."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, when, xxhash64

from martloom.llm.sharding import MAX_WAVES, HashRing, assign_shards, write_shards
from tests.support import collect_sorted_rows


def ids(spark, count: int):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize(
    "ring", [HashRing(5, virtual_nodes=3), HashRing(4, virtual_nodes=2, slack=0.1)]
)
def test_shard_assignment_matches_row_by_row_reference(spark, ring):
    positions, owners = (values.tolist() for values in ring.points)
    hashed_rows = (
        ids(spark, 1003)
        .select("doc_id", xxhash64("doc_id"), xxhash64(xxhash64("doc_id")))
        .collect()
    )
    sort_keys = [
        (
            wave_hash % 2**20 * MAX_WAVES >> 20,
            bisect_left(positions, position) % ring.arcs,
            position,
            doc_id,
        )
        for doc_id, position, wave_hash in hashed_rows
    ]
    capacities = ring.capacities(len(hashed_rows))
    loads = Counter()
    expected = []
    for _, arc, _, doc_id in sorted(sort_keys):
        shard = next(
            shard for shard in owners[arc:] + owners if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert collect_sorted_rows(assign_shards(ids(spark, 1003), ring)) == sorted(
        expected
    )


def test_hot_key_overflows_to_other_shards_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    skewed_df = ids(spark, 1001).withColumn(
        "source", when(col("doc_id") % 3 > 0, col("doc_id") % 20)
    )
    write_shards(
        assign_shards(skewed_df, HashRing(8), key="source"), str(tmp_path / "shards")
    )
    slots = [
        parquet.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        for shard in range(8)
    ]
    assert slots == [list(range(126))] + [list(range(125))] * 7


def test_adding_shard_reassigns_small_fraction_of_rows(spark):
    before, after = (
        collect_sorted_rows(
            assign_shards(ids(spark, 20_000), HashRing(count)), "doc_id", "shard"
        )
        for count in (8, 9)
    )
    assert sum(old != new for old, new in zip(before, after)) < 0.2 * 20_000


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError, match="ring"):
        HashRing(0)
