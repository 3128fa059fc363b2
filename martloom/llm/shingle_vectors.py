"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one text and cannot produce a match. A vector therefore stores only the shared
shingles and sums the rest into its ``private`` weight. A text whose weight is mostly private has no near
duplicate and needs no vector.

Near duplicates raise the document frequency of their shared shingles, while their edits remain rare. With
plain IDF, the same edit would separate a duplicate from a large cluster but not from a small one. Each
shingle's IDF is therefore capped at the text's interquartile mean IDF. More frequent shingles, such as
boilerplate, are still downweighted.

Texts are read once, in chunks of up to 4,096. A posting is a 64-bit integer combining a 52-bit shingle
fingerprint with the text's index in its chunk. Each chunk pre-aggregates to one posting and a count per
distinct shingle before the shuffle to fingerprint buckets, so frequent shingles do not become hot keys.
The remaining postings are stored in the chunk's metadata block. Each bucket then emits the shared shingles
with their IDF, and these are regrouped by chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martloom.llm import kernels
from martloom.llm.kernels import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from martloom.llm.memory import limit_arrow_batch_size, release_memory

TEXT_BITS = 12
CHUNK_TEXTS = 1 << TEXT_BITS
CHUNK_BYTES = 12 << 20
BATCHES_PER_CHUNK = 3
BUCKET_TEXT_BYTES = 16 << 20

# A metadata block stores the ``digests`` of its chunk's texts, and their total TF weights in ``counts``.
BLOCK_SCHEMA = (
    "bucket bigint, chunk bigint, postings binary, counts binary, digests array<binary>"
)
VECTOR_SCHEMA = "digest binary, shingles binary, weights binary, shared double, private double, rarity double"
COUNT_TYPE, WEIGHT_TYPE = np.uint16, np.float32


def smoothed_idf(doc_freqs: np.ndarray | int, num_texts: int) -> np.ndarray:
    """Return the smoothed IDF, which is positive even for a shingle that occurs in every text."""
    return 1 + np.log((1 + num_texts) / (1 + doc_freqs))


def sublinear_tf(term_counts: np.ndarray) -> np.ndarray:
    """Return the sublinear TF, which prevents a heavily repeated phrase from dominating similarity."""
    return 1 + np.log(term_counts)


def shingle_vectors(
    texts: DataFrame,
    num_texts: int,
    total_bytes: int,
    shingle_size: int,
    min_shared_ratio: float,
) -> DataFrame:
    """Build vectors for the ``(digest, text)`` rows that share at least ``min_shared_ratio`` of their weight
    with other texts. ``num_texts`` and ``total_bytes`` are the row count and total text size of ``texts``.

    ``shingles`` and ``weights`` are packed arrays, ``shared`` is the sum of ``weights``, and ``rarity`` is the
    text's mean IDF before capping.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(4 * num_partitions, math.ceil(total_bytes / BUCKET_TEXT_BYTES))

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            _iter_chunks(batches), start=TaskContext.get().partitionId() << 32
        ):
            yield from _iter_blocks(chunk, chunk_id, num_buckets, shingle_size)
        release_memory()

    def filter_bucket(blocks: pa.Table) -> pa.Table:
        shared_postings = _filter_shared_postings(blocks, num_texts)
        release_memory()
        return shared_postings

    def vectorize_chunk(blocks: pa.Table) -> pa.Table:
        vectors = _build_vectors(blocks, num_texts, min_shared_ratio)
        release_memory()
        return vectors

    # Sort so that chunk ids and text indices are deterministic across task retries.
    blocks = (
        limit_arrow_batch_size(texts)
        .sortWithinPartitions("digest")
        .mapInArrow(emit_blocks, BLOCK_SCHEMA)
    )
    shared_blocks = blocks.groupBy("bucket").applyInArrow(filter_bucket, BLOCK_SCHEMA)
    return shared_blocks.groupBy("chunk").applyInArrow(vectorize_chunk, VECTOR_SCHEMA)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, BATCHES_PER_CHUNK)):
        combined = pa.concat_batches(batch_group)
        yield from (
            combined[batch_slice]
            for batch_slice in kernels.iter_batch_slices(
                combined["text"], CHUNK_BYTES, CHUNK_TEXTS
            )
        )


def _build_block_batch(
    bucket_ids: np.ndarray,
    chunk_id: int,
    postings: pa.Array,
    counts: pa.Array,
    digests: pa.Array,
) -> pa.RecordBatch:
    columns = [
        bucket_ids,
        np.full(len(bucket_ids), chunk_id),
        postings,
        counts,
        digests,
    ]
    return pa.record_batch(
        columns, ["bucket", "chunk", "postings", "counts", "digests"]
    )


def _extract_text_indices(postings: np.ndarray) -> np.ndarray:
    return postings.astype(np.uint16) & (CHUNK_TEXTS - 1)


def _run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(np.append(is_start, True)))


def _build_postings(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return one posting per shingle occurrence, in ascending order."""
    parts = []
    for batch_slice in kernels.iter_batch_slices(texts):
        hashes, offsets = kernels.shingle_hashes(
            kernels.word_hashes(texts[batch_slice]), shingle_size
        )
        parts.append(
            (hashes << TEXT_BITS)
            | (offsets_to_segment_ids(offsets) + batch_slice.start).view(np.uint64)
        )
    postings = np.concatenate(parts)
    postings.sort()
    return postings


def _iter_blocks(
    chunk: pa.RecordBatch, chunk_id: int, num_buckets: int, shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunk's metadata block, then a batch with one posting block per non-empty bucket."""
    postings = _build_postings(chunk["text"], shingle_size)
    is_shingle_start = run_start_mask(postings >> TEXT_BITS)
    is_distinct = run_start_mask(postings)
    text_indices = _extract_text_indices(postings)[is_distinct]
    tf_totals = np.bincount(
        text_indices, sublinear_tf(_run_lengths(is_distinct)), len(chunk)
    ).astype(np.float64)
    yield _build_block_batch(
        (kernels.mix64(np.array([chunk_id], np.uint64)) % num_buckets).view(np.int64),
        chunk_id,
        pa.array([postings[~is_shingle_start].tobytes()]),
        pa.array([tf_totals.tobytes()]),
        pa.ListArray.from_arrays([0, len(chunk)], chunk["digest"].cast(pa.binary())),
    )
    doc_freqs = _run_lengths(is_shingle_start[is_distinct]).astype(COUNT_TYPE)
    postings = postings[is_shingle_start]
    bucket_ids = (((postings >> 32) * num_buckets) >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(postings))
    null_digests = pa.nulls(len(offsets) - 1, pa.list_(pa.binary()))
    yield _build_block_batch(
        bucket_ids[offsets[:-1]],
        chunk_id,
        pack_binary(postings, offsets),
        pack_binary(doc_freqs, offsets),
        null_digests,
    )


def _split_digest_blocks(blocks: pa.Table) -> tuple[pa.Table, pa.Table]:
    return blocks.filter(blocks["digests"].is_valid()), blocks.filter(
        blocks["digests"].is_null()
    )


def _filter_shared_postings(bucket: pa.Table, num_texts: int) -> pa.Table:
    """Filter a bucket's posting blocks to shingles found in multiple texts and replace counts with IDF."""
    metadata, blocks = _split_digest_blocks(bucket)
    postings, offsets = unpack_binary(blocks["postings"], np.uint64)
    order = np.argsort(postings, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(postings[order] >> TEXT_BITS))
    run_totals = np.add.reduceat(
        unpack_binary(blocks["counts"], COUNT_TYPE).values[order],
        run_starts,
        dtype=np.int64,
    )
    doc_freqs = np.empty(len(postings), np.int64)
    doc_freqs[order] = np.repeat(run_totals, np.diff(run_starts, append=len(postings)))
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    idf = smoothed_idf(doc_freqs[shared_indices], num_texts).astype(WEIGHT_TYPE)
    packed_columns = pack_binary(postings[shared_indices], offsets), pack_binary(
        idf, offsets
    )
    columns = [blocks["bucket"], blocks["chunk"], *packed_columns, blocks["digests"]]
    return pa.concat_tables(
        [
            metadata,
            pa.table(columns, schema=metadata.schema).filter(np.diff(offsets) > 0),
        ]
    )


def _interquartile_mean_idf(
    text_indices: np.ndarray,
    tf: np.ndarray,
    idf: np.ndarray,
    tf_totals: np.ndarray,
    max_idf: float,
) -> np.ndarray:
    """Return each text's interquartile mean IDF, which is robust to small edits and some boilerplate.

    The inputs list only shared shingles. The remaining weight in ``tf_totals`` is assigned ``max_idf``.
    """
    order = np.argsort(text_indices, kind="stable")
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(tf_totals)))
    mean_idf = np.full(len(tf_totals), max_idf)
    for i in np.flatnonzero(
        np.bincount(text_indices, tf, len(tf_totals)) > tf_totals / 4
    ):
        term_indices = order[offsets[i] : offsets[i + 1]]
        term_indices = term_indices[np.argsort(idf[term_indices], kind="stable")]
        clipped_cdf = (np.cumsum(tf[term_indices]) / tf_totals[i]).clip(0.25, 0.75)
        mean_idf[i] -= (
            2
            * (np.diff(clipped_cdf, prepend=0.25) * (max_idf - idf[term_indices])).sum()
        )
    return mean_idf


def _build_vectors(
    chunk: pa.Table, num_texts: int, min_shared_ratio: float
) -> pa.Table:
    metadata, shared_blocks = _split_digest_blocks(chunk.sort_by("bucket"))
    digests = metadata["digests"][0].values
    tf_totals = unpack_binary(metadata["counts"], np.float64).values
    shared_postings, deferred_postings = (
        unpack_binary(blocks["postings"], np.uint64).values
        for blocks in (shared_blocks, metadata)
    )
    shared_shingles = np.append(shared_postings >> TEXT_BITS, ~np.uint64(0))
    deferred_postings = deferred_postings[
        shared_shingles[
            np.searchsorted(shared_shingles, deferred_postings >> TEXT_BITS)
        ]
        == deferred_postings >> TEXT_BITS
    ]
    postings, term_counts = np.unique(
        np.concatenate([shared_postings, deferred_postings]), return_counts=True
    )
    shingles = postings >> TEXT_BITS
    text_indices = _extract_text_indices(postings)
    tf = sublinear_tf(term_counts)
    idf = unpack_binary(shared_blocks["counts"], WEIGHT_TYPE).values[
        np.searchsorted(shared_shingles, shingles)
    ]
    max_idf = smoothed_idf(1, num_texts)
    private_tf = (tf_totals - np.bincount(text_indices, tf, len(tf_totals))).clip(0)
    total_idf = (
        np.bincount(text_indices, tf * idf, len(tf_totals)) + private_tf * max_idf
    )
    idf_caps = _interquartile_mean_idf(
        text_indices, tf, idf, tf_totals, max_idf
    ).astype(WEIGHT_TYPE)
    weights = (tf * np.minimum(idf, idf_caps[text_indices])).astype(WEIGHT_TYPE)

    shared_weight = np.bincount(text_indices, weights, len(tf_totals)).astype(
        np.float64
    )
    private_weight = private_tf * idf_caps
    is_candidate = (shared_weight > 0) & (
        shared_weight >= min_shared_ratio * (shared_weight + private_weight)
    )
    order = np.argsort(text_indices, kind="stable")
    order = order[is_candidate[text_indices[order]]]
    offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(tf_totals))[is_candidate]
    )
    return pa.table(
        {
            "digest": digests.filter(is_candidate),
            "shingles": pack_binary(shingles[order], offsets),
            "weights": pack_binary(weights[order], offsets),
            "shared": shared_weight[is_candidate],
            "private": private_weight[is_candidate],
            "rarity": total_idf[is_candidate] / tf_totals[is_candidate],
        }
    )
