"""Connectivity algorithms for graphs in which nodes are adjacent if they share a group.

The input is a table of distinct ``(node, group)`` memberships. It is never expanded into pairwise
edges, so the cost of a group is linear in its size. Each iteration is checkpointed to shared storage,
which truncates the lineage and allows recovery from the last iteration if an executor is lost.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from martloom.operators.joins import fits_broadcast, lookup_join
from martloom.operators.skew import build_hot_key_filter
from martloom.session import materialize, new_scratch_path
from martloom.sources.storage import Folder


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node. A component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into
    the neighbour with the lowest hash. The graph shrinks by a constant factor on average, so even
    a long chain needs only a logarithmic number of iterations.
    """
    merge_targets = materialize(_find_merge_targets(memberships, seed=0))
    components = merge_targets.select(
        col("node").alias("origin"), col("into").alias("node")
    )
    for seed in count(1):
        merged = lookup_join(
            memberships, merge_targets, ["node"], "inner", salt_by=["group"]
        )
        memberships = materialize(
            merged.select(col("into").alias("node"), "group").distinct()
        )
        merge_targets = materialize(_find_merge_targets(memberships, seed))
        if merge_targets.isEmpty():
            return components.toDF("node", "component")
        components = lookup_join(components, merge_targets, ["node"]).select(
            "origin", coalesce("into", "node").alias("node")
        )
        if not fits_broadcast(merge_targets):
            components = materialize(components)


def hop_counts(memberships: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return ``(node, hops)``, the shortest path length from any of ``source_nodes`` to each reachable node.

    Uses breadth-first search. Each iteration writes the memberships of previously unvisited nodes, with the
    frontier in its own partition, so the table only shrinks and all levels are read back in one scan.
    """
    spark = memberships.sparkSession
    is_reached = col("reached")
    scratch_path = new_scratch_path(spark, "hops")
    source_nodes = materialize(source_nodes.select("node"))
    hot_key_filters = {
        key: build_hot_key_filter(memberships, [key]) for key in ("node", "group")
    }

    def filter_by_keys(
        df: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        keys = lookup_df.select(key)
        is_hot = lit(False) if hot_key_filters[key] is None else hot_key_filters[key]
        return lookup_join(
            df,
            keys if fits_broadcast(keys) else keys.distinct(),
            [key],
            how,
            hot=is_hot,
        )

    def read_checkpoint(path: str, partition_schema: str) -> DataFrame:
        return spark.read.schema(
            f"{memberships.schema.toDDL()}, {partition_schema}"
        ).parquet(path)

    unvisited, frontier = memberships, source_nodes
    for hops in count():
        current_level, remaining = (
            filter_by_keys(unvisited, frontier, "node", how) for how in ("semi", "anti")
        )
        flagged = current_level.withColumn("reached", lit(True)).unionByName(
            remaining.withColumn("reached", lit(False))
        )
        flagged.write.partitionBy("reached").parquet(f"{scratch_path}/hops={hops}")
        if not Folder(spark, scratch_path).exists(f"hops={hops}/reached=true"):
            break
        state = read_checkpoint(f"{scratch_path}/hops={hops}", "reached boolean")
        unvisited = state.filter(~is_reached).drop("reached")
        frontier = filter_by_keys(unvisited, state.filter(is_reached), "group", "semi")
    reachable = read_checkpoint(scratch_path, "hops bigint, reached boolean").filter(
        is_reached & (col("hops") > 0)
    )
    return (
        reachable.select("node", "hops")
        .distinct()
        .unionByName(source_nodes.withColumn("hops", lit(0)))
    )


def _find_merge_targets(memberships: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, into)``, mapping each non-isolated node to the lowest-hash node among itself and its neighbours."""
    group_representatives = (
        memberships.groupBy("group")
        .agg(_min_by_hash("node", seed).alias("leader"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    candidates = lookup_join(
        memberships, group_representatives, ["group"], "inner", salt_by=["node"]
    )
    return candidates.groupBy("node").agg(_min_by_hash("leader", seed).alias("into"))


def _min_by_hash(column: str, seed: int) -> Column:
    return min_by(column, xxhash64(lit(seed), column))
