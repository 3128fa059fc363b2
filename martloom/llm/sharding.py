"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned by probing clockwise from the hash of
its key to the first node whose shard is not full. No shard exceeds its capacity regardless of key skew,
and adding a shard moves few rows beyond those assigned to the new shard.

Assignment depends on insertion order, so rows are hashed into rounds and processed in ring order within
each round. A cell is one (round, ring arc) pair. All rows in a cell share a probe sequence, so probing
runs once per cell using its row count. The number of cells is bounded independently of the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from martloom.llm.kernels import GOLDEN_GAMMA, mix64
from martloom.operators.sequences import with_global_row_number
from martloom.session import create_small_dataframe, materialize

MAX_WAVES = 32
MAX_CELLS = 1 << 19
ROUTE_SCHEMA = "cell bigint, first bigint, last bigint, shard int, first_slot bigint"


@dataclass(frozen=True)
class HashRing:
    """A hash ring with ``virtual_nodes`` points per shard. Shard capacity is ``1 + slack`` times the mean
    load. With zero slack, row counts differ by at most one; more slack moves fewer rows on resharding.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if (
            min(self.shards, self.virtual_nodes) < 1
            or self.arcs > MAX_CELLS
            or self.slack < 0
        ):
            raise ValueError(
                f"A ring needs 1 to {MAX_CELLS} points and a slack of 0 or more"
            )

    @property
    def arcs(self) -> int:
        return self.shards * self.virtual_nodes

    @cached_property
    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted virtual node positions and their shards. A shard's positions depend only on its id."""
        shard_ids, node_ids = np.divmod(
            np.arange(self.arcs, dtype=np.uint64), self.virtual_nodes
        )
        positions = mix64((shard_ids << 32) + node_ids + GOLDEN_GAMMA).view(np.int64)
        order = np.argsort(positions)
        return positions[order], shard_ids[order]

    def capacities(self, num_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def arc_of(self, position: Column) -> Column:
        """Return the index of the first virtual node at or after ``position``, wrapping around the ring."""
        positions = self.points[0]

        def find_arc(values: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(positions, values.to_numpy()) % len(positions)
            )

        return arrow_udf(find_arc, "bigint")(position)


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard. Existing
    columns with those names are replaced.

    Rows with the same ``key`` share a shard until it is full; null is treated as a regular key. Ties are
    broken by a row hash, and duplicate rows each get their own slot. All columns go through the sort, so
    select only the required ones first.
    """
    df = df.drop("shard", "slot")
    num_rounds = min(MAX_WAVES, MAX_CELLS // ring.arcs)
    position = xxhash64(key)
    round_index = floor(pmod(xxhash64(position), lit(1 << 20)) * num_rounds / (1 << 20))
    keyed_df = df.select(
        (round_index * ring.arcs + ring.arc_of(position)).alias("cell"),
        position.alias("position"),
        xxhash64(struct("*").cast("string")).alias("content"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    numbered_df = with_global_row_number(
        materialize(keyed_df), ["cell", "position", "content", "copy"], "arrival"
    )
    cell_counts = sorted(numbered_df.groupBy("cell").count().collect())
    routes = create_small_dataframe(
        df.sparkSession, _iter_shard_routes(ring, cell_counts), ROUTE_SCHEMA
    )
    return (
        numbered_df.join(broadcast(routes), "cell")
        .filter(col("arrival").between(col("first"), col("last")))
        .select(
            "row.*",
            "shard",
            (col("first_slot") + col("arrival") - col("first")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet partition ``shard=N`` per shard. Reading its files by name gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _iter_shard_routes(
    ring: HashRing, cell_counts: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the shard assignment for each range of row numbers. A cell is split only when a shard fills up."""
    node_shards = ring.points[1].tolist()
    capacities = ring.capacities(sum(count for _, count in cell_counts))
    loads = [0] * ring.shards
    num_assigned = 0
    for cell, num_remaining in cell_counts:
        node_index = cell
        while num_remaining:
            shard = node_shards[node_index % ring.arcs]
            if range_size := min(num_remaining, capacities[shard] - loads[shard]):
                yield cell, num_assigned + 1, num_assigned + range_size, shard, loads[
                    shard
                ]
                loads[shard] += range_size
                num_assigned += range_size
                num_remaining -= range_size
            node_index += 1
