"""Improved consistent weighted sampling (Ioffe, 2010), a MinHash for weighted sets.

A sample is a (shingle, quantized weight) pair. The probability that two vectors produce the same sample
equals their weighted Jaccard similarity. Random values are derived by hashing the shingle and the sample
index, so sampling is deterministic across executors and needs no lookup table that grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, xxhash64

from martloom.llm.kernels import GOLDEN_GAMMA, mix64, unpack_binary
from martloom.llm.memory import release_memory
from martloom.llm.shingle_vectors import WEIGHT_TYPE

BLOCK_SHINGLES = 128


class WeightedSampler:
    """Draws ``count`` independent samples from a weighted shingle vector."""

    def __init__(self, count: int) -> None:
        self._seeds = mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)[
            :, None
        ]
        # Lookup table mapping each 16-bit random value to an exponential variate.
        self._exponential = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
            np.float32
        )

    def draw(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample. Weights must be positive."""
        sample_indices = np.arange(len(self._seeds))
        min_log_rank = np.full(len(sample_indices), np.inf)
        samples = np.zeros(len(sample_indices), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(shingles), BLOCK_SHINGLES):
            block = slice(start, start + BLOCK_SHINGLES)
            hashes = mix64(self._seeds + shingles[block])
            hash_chunks = hashes.view(np.uint16).reshape(-1, 4).T
            exp1, exp2, exp3, exp4 = self._exponential.take(hash_chunks).reshape(
                4, *hashes.shape
            )
            # The sum of two exponentials is Gamma(2, 1); exp1 / sum is uniform and independent of the sum.
            rate, scale = exp1 + exp2, exp3 + exp4
            phase = exp1 / rate
            level = np.floor(log_weights[block] / rate + phase)
            log_rank = np.log(scale) - rate * (level - phase + 1)
            min_index = sample_indices, log_rank.argmin(axis=1)
            candidates = hashes[min_index] + level[min_index].astype(np.int64).view(
                np.uint64
            )
            samples = np.where(log_rank[min_index] < min_log_rank, candidates, samples)
            min_log_rank = np.minimum(min_log_rank, log_rank[min_index])
        return mix64(samples)


def band_hashes(num_bands: int, rows_per_band: int) -> Column:
    """Compute the LSH band hashes for a ``shingle_vectors`` row, using ``rows_per_band`` samples per band.

    The private weight is treated as one extra shingle unique to the text, which preserves all similarities.
    """

    def hash_batch(
        shingles: pa.Array,
        weights: pa.Array,
        private_keys: pa.Array,
        private_weights: pa.Array,
    ) -> pa.Array:
        sampler = WeightedSampler(num_bands * rows_per_band)
        (keys, offsets), values = (
            unpack_binary(shingles, np.uint64),
            unpack_binary(weights, WEIGHT_TYPE).values,
        )
        hashes = np.empty((len(private_keys), num_bands), np.uint64)
        for index, (key, value) in enumerate(
            zip(private_keys.to_numpy().view(np.uint64), private_weights.to_numpy())
        ):
            row_slice = slice(offsets[index], offsets[index + 1])
            vector = keys[row_slice], values[row_slice]
            if value:
                vector = np.append(keys[row_slice], key), np.append(
                    values[row_slice], value
                )
            hashes[index] = (
                sampler.draw(*vector).reshape(num_bands, rows_per_band).sum(axis=1)
            )
        release_memory()
        return pa.ListArray.from_arrays(
            np.arange(len(private_keys) + 1) * num_bands, hashes.view(np.int64).ravel()
        )

    return arrow_udf(hash_batch, "array<bigint>")(
        "shingles", "weights", xxhash64("digest"), "private"
    )
