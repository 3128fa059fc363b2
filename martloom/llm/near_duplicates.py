"""Group near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

Exact duplicates are collapsed first. Texts that match in an LSH band of consistent weighted samples
are candidates, a candidate pair whose exact similarity meets the threshold is an edge, and a group
is a connected component. Buckets are neither capped nor expanded into all pairs:

1. Each text is compared with one centre, the most typical text across its buckets, and takes the
   centre as its label if they are similar. This resolves a group of any size in linear time.
2. Buckets that still have multiple labels are partitioned into tiles of bounded size, where every text outside
   the dominant label is compared with every other text. Only edges that merge components are emitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martloom.llm.documents import (
    distinct_texts,
    document_key,
    join_materialized,
    text_or_empty,
    temp_column_name,
    exclude_documents,
)
from martloom.llm.kernels import unpack_binary
from martloom.llm.shingle_vectors import WEIGHT_TYPE, shingle_vectors
from martloom.llm.weighted_sampling import band_hashes
from martloom.operators.graph import connected_components
from martloom.operators.versions import first_per_key
from martloom.session import materialize

# Target load per block; a tile is a pair of blocks. A text's load is the size of its shingles in
# bytes plus a fixed overhead, so a block holds at most about 512 texts.
BLOCK_LOAD, TEXT_LOAD = 4 << 20, 8 << 10

# Weights are stored in single precision; rounding error must not exclude a pair exactly at the threshold.
TOLERANCE = 1e-6

EDGE_SCHEMA = pa.schema(
    {"first": pa.binary(), "second": pa.binary(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings: shingles of ``width`` words, and ``bands`` of ``rows`` samples each. With the defaults, a pair
    becomes a candidate with probability 99.96% at the threshold and 99.999% at a similarity of 0.85.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 20
    rows: int = 5


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``document``, ``group_id`` (the group's lowest ``doc_id``), ``group_size`` in rows,
    and ``kept``, which is true for exactly one row per group, a row with that id.

    Words are split on ASCII whitespace and lowercased. A text shorter than a shingle forms a single
    shingle, and a text without words is grouped only with identical texts. Document frequencies count each
    distinct text once, so exact duplicates of a text do not lower its similarity to its near duplicates.
    """
    rows = materialize(
        documents.select(
            document_key().alias("document"),
            octet_length(text_or_empty()).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    ).withColumn("digest", col("document.digest"))
    num_texts, total_bytes = (
        rows.select("digest", "size").distinct().agg(count("*"), F.sum("size")).first()
    )
    texts = distinct_texts(documents).withColumn("text", lower("text"))
    vectors = materialize(
        shingle_vectors(
            texts,
            num_texts,
            total_bytes or 0,
            config.width,
            config.threshold - TOLERANCE,
        )
    )
    endpoints = find_similarity_edges(vectors, config).select(
        explode(array("first", "second")).alias("node"), col("first").alias("group")
    )
    components = materialize(
        connected_components(materialize(endpoints.distinct())).toDF(
            "digest", "component"
        )
    )

    members = join_materialized(rows, components, "digest", "left").withColumn(
        "group", coalesce("component", "digest")
    )
    doc_id = col("document.doc_id")
    representative = F.min(
        struct(doc_id.isNull(), doc_id.alias("doc_id"), "digest", "row")
    ).alias("keeper")
    groups = materialize(
        members.groupBy("group")
        .agg(representative, count("*").alias("rows"))
        .where("rows > 1")
    )
    is_singleton = col("keeper").isNull()
    return join_materialized(members, groups, "group", "left").select(
        "document",
        when(is_singleton, doc_id).otherwise(col("keeper.doc_id")).alias("group_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (is_singleton | (col("row") == col("keeper.row"))).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each near-duplicate group."""
    duplicates = group_near_duplicates(documents, config).where("group_size > 1")
    keep_flags = materialize(
        duplicates.groupBy("document").agg(
            F.max("kept").alias("kept"), count("*").alias("rows")
        )
    )
    remaining = exclude_documents(documents, keep_flags.where(~col("kept")))
    if keep_flags.where(col("kept") & (col("rows") > 1)).isEmpty():
        return remaining
    key_col = temp_column_name()
    return first_per_key(
        remaining.withColumn(key_col, document_key()), [key_col], [to_json(struct("*"))]
    ).drop(key_col)


def find_similarity_edges(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return verified ``(first, second, similarity)`` edges between the digests of materialized ``shingle_vectors``.
    They yield the same connected components as verifying every candidate pair would."""
    signatures = materialize(
        vectors.select(
            "digest",
            "rarity",
            (octet_length("shingles") + TEXT_LOAD).alias("load"),
            band_hashes(config.bands, config.rows).alias("bands"),
        )
    )
    centre_edges = materialize(
        _verify_candidates(_assign_star_tiles(signatures), vectors, config)
    )
    labels = centre_edges.select(
        col("second").alias("digest"), col("first").alias("label")
    )
    labelled = join_materialized(signatures, labels, "digest", "left").withColumn(
        "label", coalesce("label", "digest")
    )
    return centre_edges.unionByName(
        _verify_candidates(_assign_bucket_tiles(labelled), vectors, config)
    )


def _block_id(total_load: Column) -> Column:
    """Hash a text to one of the blocks needed to hold ``total_load``."""
    return pmod(xxhash64("digest"), ceil(total_load / BLOCK_LOAD))


def _tile_assignment(
    group: Column,
    band: Column,
    left: Column,
    right: Column,
    is_query: Column,
    is_target: Column,
) -> Column:
    """Assign a text to the tile of two blocks, where each query (``asks``) is compared with each target (``answers``)."""
    tile = struct(
        group.alias("group"),
        band.alias("band"),
        left.alias("left"),
        right.alias("right"),
    )
    return struct(
        tile.alias("tile"), is_query.alias("asks"), is_target.alias("answers")
    )


def _assign_star_tiles(signatures: DataFrame) -> DataFrame:
    """Assign each text to a tile with its centre: the text with the most common shingles, likeliest to be the original."""
    members = signatures.select(
        "digest", "rarity", "load", explode("bands").alias("bucket")
    )
    bucket_centre = F.min(struct("rarity", "digest")).alias("best")
    centres = members.groupBy("bucket").agg(bucket_centre, count("*").alias("texts"))
    leaves = materialize(
        join_materialized(
            members, materialize(centres.where("texts > 1")), "bucket", "inner"
        )
        .groupBy("digest", "load")
        .agg(F.min("best").digest.alias("centre"))
        .where(col("centre") != col("digest"))
    )
    star_loads = materialize(leaves.groupBy("centre").agg(F.sum("load").alias("total")))
    centre = col("centre")
    zero = lit(0)
    true = lit(True)
    false = lit(False)
    blocks = sequence(zero, ceil(col("total") / BLOCK_LOAD) - 1)
    queries = star_loads.select(
        centre,
        transform(
            blocks,
            lambda block: _tile_assignment(centre, zero, zero, block, true, false),
        ),
    )
    targets = join_materialized(leaves, star_loads, "centre", "inner").select(
        "digest",
        array(
            _tile_assignment(centre, zero, zero, _block_id(col("total")), false, true)
        ),
    )
    assignments = queries.union(targets).toDF("digest", "seats")
    return assignments.withColumns(
        {"label": col("digest"), "earlier": array().cast("array<bigint>")}
    )


def _assign_bucket_tiles(labelled: DataFrame) -> DataFrame:
    """Assign the texts of each multi-label bucket to tiles. Texts outside the dominant label fill the first
    blocks, each of which is paired with itself and all later blocks. A small bucket is a single block.
    """
    members = labelled.select("*", posexplode("bands").alias("band", "bucket"))
    label_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    bucket_loads = label_loads.groupBy("bucket").agg(
        F.max(struct("load", "label")).alias("main"), F.sum("load").alias("total")
    )
    dominant_load = when(col("total") > BLOCK_LOAD, col("main.load")).otherwise(0)
    mixed_buckets = materialize(
        bucket_loads.where(col("main.load") < col("total")).select(
            "bucket",
            col("main.label").alias("main"),
            dominant_load.alias("inside"),
            (col("total") - dominant_load).alias("outside"),
        )
    )
    num_other_blocks = ceil(col("outside") / BLOCK_LOAD)
    num_dominant_blocks = ceil(col("inside") / BLOCK_LOAD)
    is_dominant = (num_dominant_blocks > 0) & (col("label") == col("main"))
    block = col("block")
    paired_blocks = sequence(
        lit(0),
        when(is_dominant, num_other_blocks).otherwise(
            num_other_blocks + num_dominant_blocks
        )
        - 1,
    )

    def assign_tile(paired_block: Column) -> Column:
        left = least(block, paired_block)
        right = greatest(block, paired_block)
        return _tile_assignment(
            col("bucket"), col("band"), left, right, block == left, block == right
        )

    return (
        join_materialized(members, mixed_buckets, "bucket", "inner")
        .withColumn(
            "block",
            when(is_dominant, num_other_blocks + _block_id(col("inside"))).otherwise(
                _block_id(col("outside"))
            ),
        )
        .select(
            "digest",
            transform(paired_blocks, assign_tile).alias("seats"),
            "label",
            F.slice("bands", 1, col("band")).alias("earlier"),
        )
    )


def _verify_candidates(
    assignments: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config.threshold - TOLERANCE)

    row_bytes = 128 * size("seats") + 8 * size("earlier")
    members = join_materialized(
        vectors, materialize(assignments), "digest", "inner", row_bytes
    ).select("*", inline("seats"))
    return (
        members.drop("seats")
        .groupBy("tile")
        .applyInArrow(find_edges, from_arrow_schema(EDGE_SCHEMA))
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs. Skip pairs that are already connected, that share an earlier band (and
    are compared in that band's bucket), or whose ``private`` weights alone keep them below the threshold.
    """
    shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
    codes, unique_shingles = pd.factorize(shingles)
    codes, weights = (
        np.split(flat, offsets[1:-1])
        for flat in (codes, unpack_binary(tile["weights"], WEIGHT_TYPE).values)
    )
    shared, private, is_query, is_target = (
        tile[name].to_numpy() for name in ("shared", "private", "asks", "answers")
    )
    total = shared + private
    earlier_bands = (
        tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    labels = pd.factorize(tile["label"].to_numpy())[0]
    dense_weights = np.zeros(len(unique_shingles))
    digests, edges = tile["digest"].to_numpy(), []
    for i in np.flatnonzero(is_query):
        max_intersection = np.minimum(shared, shared[i])
        is_eligible = (
            is_target & (~is_query | (np.arange(len(tile)) > i)) & (labels != labels[i])
        )
        candidates = np.flatnonzero(
            is_eligible
            & (max_intersection >= threshold * (total + total[i] - max_intersection))
        )
        dense_weights[codes[i]] = weights[i]
        for j in candidates[
            (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
        ]:
            if labels[j] != labels[i]:
                intersection = np.minimum(dense_weights[codes[j]], weights[j]).sum()
                if (
                    similarity := intersection / (total[i] + total[j] - intersection)
                ) >= threshold:
                    labels[labels == labels[j]] = labels[i]
                    edges.append(
                        {
                            "first": digests[i],
                            "second": digests[j],
                            "similarity": similarity,
                        }
                    )
        dense_weights[codes[i]] = 0
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)
