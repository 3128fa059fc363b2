"""An interpolated, modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998).

Byte n-grams need no vocabulary or word boundaries, so one model covers every language and script. Spark
counts all n-grams and derives the probabilities; nothing is sampled or pruned.

The model is stored in additive form. A context's weight is the log of its back-off factor, and an
n-gram's weight is its log-probability gain over backing off. The weights of all n-grams and contexts at a
position then sum to that position's log probability, regardless of which ones the model contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    log10,
    sequence,
    shiftright,
    when,
)

from martloom.llm.kernels import START, byte_grams, byte_mask
from martloom.llm.weights import AdditiveModel, count_units
from martloom.operators.nested import union_all
from martloom.session import materialize

UNIFORM_PROBABILITY = 1 / 256
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The top byte of a key encodes the order and distinguishes contexts from n-grams.
ORDER_TAG, CONTEXT_TAG = 1 << 56, 1 << 60


def fit_kneser_ney(documents: DataFrame, order: int = 5) -> AdditiveModel:
    """Fit a model on all texts in ``documents``. Its scores are log10 probabilities.

    If there are no documents, every byte has probability 1/256.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    top_order_counts = count_units(documents, partial(byte_grams, order=order))
    grams = materialize(
        _apply_discounts(
            materialize(_compute_adjusted_counts(top_order_counts, order)), order
        )
    )
    log_gain = log10(col("probability") / (col("back_off") * col("shorter")))
    order_tag = col("order") * ORDER_TAG
    gram_weights = union_all(_interpolate_probabilities(grams, order)).select(
        (col("gram") + order_tag).alias("key"), log_gain.alias("weight"), "frequency"
    )
    context_weights = grams.groupBy(
        (shiftright("gram", 8) + order_tag + CONTEXT_TAG).alias("key")
    ).agg(
        log10(F.max("back_off")).alias("weight"), F.sum("frequency").alias("frequency")
    )
    return AdditiveModel(
        materialize(gram_weights.unionByName(context_weights)),
        units=partial(byte_grams, order=order),
        keys=partial(_iter_ngram_keys, order=order),
        base=math.log10(UNIFORM_PROBABILITY),
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    counts_of_counts = (n1, n2, n3, n4)
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    estimates = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _iter_ngram_keys(grams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    for length in range(1, order + 1):
        suffixes = grams & byte_mask(length)
        yield suffixes + length * ORDER_TAG
        yield (suffixes >> 8) + (length * ORDER_TAG + CONTEXT_TAG)


def _suffix(gram_col: str, length: Column) -> Column:
    return col(gram_col).bitwiseAND(
        lit([byte_mask(num_bytes) for num_bytes in range(MAX_ORDER + 1)])[length]
    )


def _compute_adjusted_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return ``(order, gram, frequency, count)``. A lower-order n-gram uses its continuation count (the number
    of distinct preceding bytes), unless it begins with start padding, which nothing can precede.
    """
    grams = materialize(
        top_order_counts.withColumn("order", explode(sequence(lit(1), lit(order))))
        .groupBy("order", _suffix("key", col("order")).alias("gram"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    lower_order = col("order") - 1
    extensions = grams.filter(lower_order > 0).select(
        lower_order.alias("order"),
        _suffix("gram", lower_order).alias("gram"),
        lit(1).alias("extensions"),
    )
    use_raw_count = (col("order") == order) | (
        expr("shiftright(gram, 8 * (order - 1))") == START
    )
    adjusted_count = when(use_raw_count, F.sum("frequency")).otherwise(
        F.sum("extensions")
    )
    return (
        grams.unionByName(extensions, allowMissingColumns=True)
        .groupBy("order", "gram")
        .agg(F.sum("frequency").alias("frequency"), adjusted_count.alias("count"))
    )


def _apply_discounts(grams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``back_off`` factor."""
    histogram = {
        (row[0], row[1]): row[2]
        for row in grams.filter("count <= 4")
        .groupBy("order", "count")
        .count()
        .collect()
    }
    discounts = [
        estimate_discounts(*(histogram.get((n, count), 0) for count in (1, 2, 3, 4)))
        for n in range(1, order + 1)
    ]
    discount = lit([list(per_order) for per_order in discounts])[col("order") - 1][
        least("count", lit(3)) - 1
    ]
    # At most 256 distinct bytes can follow a context, so the window partitions stay small.
    context_window = Window.partitionBy("order", shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    discounted_prob = (col("count") - discount) / total
    back_off = F.sum(discount).over(context_window) / total
    return grams.select(
        "order",
        "gram",
        "frequency",
        discounted_prob.alias("own"),
        back_off.alias("back_off"),
    )


def _interpolate_probabilities(grams: DataFrame, order: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per order with each n-gram's interpolated ``probability`` and its suffix's (``shorter``)."""
    probability = col("own") + col("back_off") * col("shorter")
    current = (
        grams.filter("order = 1")
        .withColumn("shorter", lit(UNIFORM_PROBABILITY))
        .withColumn("probability", probability)
    )
    yield current
    for length in range(2, order + 1):
        suffix_probs = current.select(
            col("gram").alias("suffix"), col("probability").alias("shorter")
        )
        current = (
            grams.filter(col("order") == length)
            .withColumn("suffix", col("gram").bitwiseAND(byte_mask(length - 1)))
            .join(suffix_probs, "suffix")
            .withColumn("probability", probability)
        )
        yield current
