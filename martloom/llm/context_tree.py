"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has its own tree, whose node at depth
``d`` is keyed by the preceding ``d`` bytes and holds a Krichevsky-Trofimov (KT) estimate. A node's weighted
probability is the mean of its own estimate and the product of its children's weighted probabilities, so the
root is a mixture over all prunings and weights a long context only as far as the training data supports it.

The estimates depend only on counts, not on order. Spark therefore builds the trees from n-gram counts,
with one aggregation per depth. The trees are then frozen: the model does not adapt to a text while scoring it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    log1p,
    when,
)

from martloom.llm.kernels import RaggedArray, byte_grams, byte_mask
from martloom.llm.weights import AdditiveModel, count_units
from martloom.session import materialize

MAX_DEPTH = 6


def fit_context_tree(
    training_df: DataFrame, scoring_df: DataFrame, depth: int = 4
) -> AdditiveModel:
    """Fit a model on ``training_df`` that assigns log10 probabilities to its texts and those of
    ``scoring_df``. ASCII letters are lowercased, and the end of a text counts as one extra byte.

    Only contexts that occur in the two inputs are computed. With no training text, each byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    extract_ngrams = partial(_lowercase_ngrams, order=depth + 1)
    ngram_counts = materialize(
        count_units(training_df, extract_ngrams)
        .withColumn("learnt", col("frequency"))
        .unionByName(
            count_units(scoring_df, extract_ngrams).withColumn("learnt", lit(0))
        )
        .groupBy("key")
        .agg(F.sum("frequency").alias("frequency"), F.sum("learnt").alias("learnt"))
    )
    bits_df = _explode_bits(ngram_counts)
    bit_probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    ngram_weights = (
        bits_df.join(
            _compute_leaf_probabilities(_build_tree_levels(bits_df, depth)), "node"
        )
        .groupBy("key")
        .agg(
            F.sum(log10(bit_probability)).alias("weight"),
            F.max("frequency").alias("frequency"),
        )
    )
    return AdditiveModel(materialize(ngram_weights), extract_ngrams)


def _lowercase_ngrams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    return byte_grams(pc.ascii_lower(texts), order)


def _explode_bits(ngram_counts: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, each with a ``bit`` of its last byte and the leaf ``node`` predicting it.

    A node key is the context followed by one byte holding a leading 1 and then the preceding bits.
    """
    return ngram_counts.withColumn("place", explode(lit(list(range(8))))).withColumns(
        {
            "node": expr("(key & ~255) | shiftright((key & 255) | 256, place + 1)"),
            "bit": bit_get("key", "place"),
        }
    )


def _build_tree_levels(bits_df: DataFrame, depth: int) -> list[DataFrame]:
    """Build one DataFrame per level, from roots to leaves, with each node's counts, ``weighted`` log
    probability and mixture weight ``trust`` (the fraction of that probability due to its own estimate).
    """
    count, bit = col("learnt"), col("bit")
    leaves = bits_df.groupBy("node").agg(
        F.sum(count * (1 - bit)).alias("zeros"), F.sum(count * bit).alias("ones")
    )
    log_kt_estimate = _log_kt_probability(col("zeros"), col("ones"))
    levels = [
        materialize(
            leaves.withColumns({"weighted": log_kt_estimate, "trust": lit(1.0)})
        )
    ]
    log_node = col("estimated")
    log_children = col("children")
    log_weighted = (
        greatest(log_node, log_children)
        + log1p(exp(-F.abs(log_node - log_children)))
        - math.log(2)
    )
    mixture_weight = 1 / (1 + exp(log_children - log_node))
    for length in range(depth, 0, -1):
        parents = (
            levels[0]
            .groupBy(col("node").bitwiseAND(byte_mask(length)).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("children"),
            )
            .withColumn("estimated", log_kt_estimate)
            .select(
                "node",
                "zeros",
                "ones",
                log_weighted.alias("weighted"),
                mixture_weight.alias("trust"),
            )
        )
        levels.insert(0, materialize(parents))
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities, mixed along its path from the root. Each node gets
    the fraction ``trust`` of the remaining weight, ``left``. A parent has at most 256 children, so no key is hot.
    """
    scale = col("left") * col("trust") / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        col("node"),
        (col("zero") + scale * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + scale * (col("ones") + 0.5)).alias("one"),
        (col("left") * (1 - col("trust"))).alias("left"),
    ]
    mixture = (
        levels[0]
        .withColumns({"zero": lit(0.0), "one": lit(0.0), "left": lit(1.0)})
        .select(mixture_cols)
    )
    for length, level in enumerate(levels[1:], start=1):
        children = level.withColumn("parent", col("node").bitwiseAND(byte_mask(length)))
        mixture = children.join(
            mixture.withColumnRenamed("node", "parent"), "parent"
        ).select(mixture_cols)
    return mixture


def _log_kt_probability(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 6``, where it is accurate to nine decimal places."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
