"""Corpus unit counts and text scoring with models of any size.

These language models are additive: a text's log probability is a sum of weights looked up by 64-bit
keys. The most frequent entries, up to ``MAX_RESIDENT_KEYS``, are broadcast as a sorted hash index for
map-side lookups. Any remaining entries stay in a table, and the few keys missing from the index are
resolved with a join. Both paths produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from martloom.llm.documents import text_or_empty
from martloom.llm.kernels import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    segment_sums,
    iter_batch_slices,
)
from martloom.llm.memory import limit_arrow_batch_size, release_memory
from martloom.operators.joins import lookup_join
from martloom.session import materialize

# Tokenizes texts into units, such as words or n-grams, encoded as signed 64-bit integers.
UnitExtractor = Callable[[pa.Array], Iterable[RaggedArray]]

# Sorted hashes, their weights, and the start offset of each hash-prefix bucket.
HashIndex = tuple[np.ndarray, np.ndarray, np.ndarray]

# Each indexed key takes up to 24 bytes, so the broadcast stays within 48 MB.
MAX_RESIDENT_KEYS = (1 << 21) - 1
MAX_BUFFERED_COUNTS = 1 << 21


@dataclass(frozen=True)
class AdditiveModel:
    """A model that scores a text by summing, over its ``units``, ``base`` plus the weights of the unit's ``keys``.

    ``table`` is materialized and has columns ``(key, weight, frequency)``. Missing keys have zero weight.
    """

    table: DataFrame
    units: UnitExtractor
    keys: Callable[[np.ndarray], Iterable[np.ndarray]] = lambda units: [units]
    base: float = 0.0


def count_units(documents: DataFrame, extract_units: UnitExtractor) -> DataFrame:
    """Return ``(key, frequency)`` for every unit in the texts, pre-aggregating in each task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.Table] = []
        for texts in (
            batch["text"][batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            for units in extract_units(texts):
                buffered.append(
                    pa.table(
                        list(np.unique(units.values, return_counts=True)), ["key", "n"]
                    )
                )
                if sum(map(len, buffered)) > MAX_BUFFERED_COUNTS:
                    buffered = [merge_counts(buffered)]
                    if len(buffered[0]) > MAX_BUFFERED_COUNTS // 2:
                        yield from buffered.pop().to_batches(1 << 16)
        if buffered:
            buffered = [merge_counts(buffered)]
            yield from buffered.pop().to_batches(1 << 16)
        release_memory()

    partial_counts = (
        limit_arrow_batch_size(documents)
        .select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, "key bigint, n bigint")
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("frequency"))


def with_scores(df: DataFrame, models: Mapping[str, AdditiveModel]) -> DataFrame:
    """Replace ``text`` with one struct column per model, holding the ``score``, the number of
    ``units``, and the number of ``known`` keys. The texts are scanned only once."""
    score_columns, rare_weights = {}, {}
    for name, model in models.items():
        cutoff = _min_broadcast_frequency(model.table)
        hash_index = _build_hash_index(model.table.where(col("frequency") >= cutoff))
        score_columns[name] = _sum_broadcast_weights(
            model, hash_index, report_missing=cutoff > 0
        )
        if cutoff > 0:
            rare_weights[name] = model.table.where(col("frequency") < cutoff).select(
                "key", "weight"
            )
    partial_scores = limit_arrow_batch_size(df).withColumns(
        {**score_columns, "_row": monotonically_increasing_id()}
    )
    scored = materialized = materialize(partial_scores.drop("text"))
    for name, table in rare_weights.items():
        missing_keys = materialized.select(
            "_row", explode(col(name).missing).alias("key")
        )
        matches_by_row = lookup_join(missing_keys, table, ["key"], "inner").groupBy(
            "_row"
        )
        score = col(name).score + coalesce("_score", lit(0.0))
        known_count = col(name).known + coalesce("_known", lit(0))
        scored = (
            scored.join(
                matches_by_row.agg(
                    F.sum("weight").alias("_score"), F.count("*").alias("_known")
                ),
                "_row",
                "left",
            )
            .withColumn(
                name,
                col(name).withField("score", score).withField("known", known_count),
            )
            .drop("_score", "_known")
        )
    return scored.withColumns(
        {name: col(name).dropFields("missing") for name in models}
    ).drop("_row")


def _min_broadcast_frequency(table: DataFrame) -> int:
    """Return the frequency cutoff that keeps the hash index within its size limit, or 0 if all entries fit."""
    bit_length = length(F.bin("frequency")).alias("bits")
    num_entries = 0
    for bits, count in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        num_entries += count
        if num_entries > MAX_RESIDENT_KEYS:
            return 1 << bits
    return 0


def _build_hash_index(entries: DataFrame) -> HashIndex:
    table = entries.select("key", "weight").toArrow()
    hashes = table["key"].to_numpy().view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    prefix_bits = len(hashes).bit_length() + 1
    bucket_sizes = np.bincount(
        (hashes >> (64 - prefix_bits)).view(np.int64), minlength=1 << prefix_bits
    )
    # Append the maximum hash as a sentinel so that every search terminates.
    sorted_hashes = np.append(hashes[order], ~np.uint64(0))
    return (
        sorted_hashes,
        np.append(table["weight"].to_numpy()[order], 0.0),
        sizes_to_offsets(bucket_sizes)[:-1].astype(np.int32),
    )


def _lookup_weights(
    hash_index: HashIndex, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's weight and a mask of the keys found. Hashes are uniform, so a lookup takes one or two probes."""
    sorted_hashes, weights, bucket_offsets = hash_index
    hashes = keys.view(np.uint64) * GOLDEN_GAMMA
    positions = bucket_offsets[
        (hashes >> (65 - len(bucket_offsets).bit_length())).view(np.int64)
    ].astype(np.int64)
    pending = np.flatnonzero(sorted_hashes[positions] < hashes)
    while len(pending):
        positions[pending] += 1
        pending = pending[sorted_hashes[positions[pending]] < hashes[pending]]
    found = sorted_hashes[positions] == hashes
    return weights[positions] * found, found


def _sum_broadcast_weights(
    model: AdditiveModel, hash_index: HashIndex, report_missing: bool
) -> Column:
    broadcast_index = model.table.sparkSession.sparkContext.broadcast(hash_index)
    extract_units = model.units
    extract_keys = model.keys
    base = model.base

    def score_slice(texts: pa.Array) -> pa.Array:
        scores, unit_counts, known_counts = (
            np.zeros(len(texts), dtype) for dtype in (np.float64, np.int64, np.int64)
        )
        text_index_chunks = [np.zeros(0, np.int64)]
        missing_key_chunks = [np.zeros(0, np.int64)]
        for values, offsets in extract_units(texts):
            codes, unique_units = pd.factorize(values, size_hint=len(values) // 8)
            unit_weights = np.full(len(unique_units), base)
            hits = np.zeros(len(unique_units), np.int8)
            for keys in extract_keys(unique_units):
                key_weights, found = _lookup_weights(broadcast_index.value, keys)
                unit_weights += key_weights
                hits += found
                if report_missing:
                    missing_positions = np.flatnonzero(~found[codes])
                    text_index_chunks.append(
                        np.searchsorted(offsets, missing_positions, "right") - 1
                    )
                    missing_key_chunks.append(keys[codes[missing_positions]])
            scores += segment_sums(unit_weights[codes], offsets)
            known_counts += segment_sums(hits[codes], offsets)
            unit_counts += np.diff(offsets)
        text_indices = np.concatenate(text_index_chunks)
        missing_by_text = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            np.concatenate(missing_key_chunks)[np.argsort(text_indices, kind="stable")],
        )
        return pa.StructArray.from_arrays(
            [scores, unit_counts, known_counts, missing_by_text],
            ["score", "units", "known", "missing"],
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_slice(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return arrow_udf(
        score_batch, "score double, units bigint, known bigint, missing array<bigint>"
    )(text_or_empty())
