"""Vectorised kernels over the UTF-8 bytes of a batch of texts: word splitting, hashing, shingles and n-grams.

The values of all texts are stored in one flat array. The ``bounds`` offsets have one more entry than
there are texts, and the segment for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Neither byte occurs in UTF-8, so they are safe as start-of-text and end-of-text sentinels.
START, END = 0xFF, 0xFE

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Flat values and the offsets that split them into one variable-length segment per text."""

    values: np.ndarray
    bounds: np.ndarray


def byte_mask(count: int) -> int:
    """Return a bitmask covering the lowest ``count`` bytes."""
    return (1 << 8 * count) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> RaggedArray:
    """Unpack a binary column into ``dtype`` values, or a string column into bytes. Nulls become empty segments."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def iter_batch_slices(
    texts: pa.Array, size: int = SLICE_BYTES, rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of at most ``rows`` texts and ``size`` bytes. An oversized text gets its own slice."""
    offsets = unpack_binary(texts).bounds
    start = 0
    while start < len(texts):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def word_spans(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word starts, word ends and per-text word offsets."""
    data, offsets = texts
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, in 8-byte blocks."""
    lengths = ends - starts
    block_offsets = sizes_to_offsets((lengths + 7) >> 3)
    span_ids = offsets_to_segment_ids(block_offsets)
    byte_offsets = (np.arange(len(span_ids)) - block_offsets[span_ids]) << 3
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([byte_mask(count) for count in range(9)], np.uint64)
    blocks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & masks[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    sums = np.add.reduceat(
        mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA), block_offsets[:-1]
    )
    return mix64(sums + lengths.view(np.uint64))


def word_hashes(texts: pa.Array) -> RaggedArray:
    utf8 = unpack_binary(texts)
    starts, ends, offsets = word_spans(utf8)
    return RaggedArray(span_hashes(utf8.values, starts, ends), offsets)


def window_hashes(words: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and a mask of the complete
    windows. A window truncated by the end of its text hashes only the remaining words.
    """
    remaining = words.bounds[1:][offsets_to_segment_ids(words.bounds)] - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += words.values[shift:] * (remaining[:-shift] > shift)
    return mix64(hashes), remaining >= width


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every ``width``-word shingle, including duplicates. A shorter text with any words yields one shingle."""
    hashes, is_shingle = window_hashes(words, width)
    is_shingle[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    indices = np.flatnonzero(is_shingle)
    return RaggedArray(hashes[indices], np.searchsorted(indices, words.bounds))


def byte_grams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-grams ending at each byte and at each text's ``END`` sentinel, in bounded-size chunks.

    Each n-gram is encoded as a big-endian integer, and texts are left-padded with ``START``.
    """
    data, offsets = unpack_binary(texts)
    stream = np.concatenate([np.zeros(7, np.uint8), np.insert(data, offsets[1:], END)])
    offsets = offsets + np.arange(len(offsets))
    int64_view = np.ndarray(offsets[-1], ">i8", stream, strides=(1,))
    for chunk_start in range(0, len(int64_view), 2 * SLICE_BYTES):
        ngrams = int64_view[chunk_start : chunk_start + 2 * SLICE_BYTES] & byte_mask(
            order
        )
        for prefix_len in range(1, order):
            pad_idx = offsets[:-1] + (prefix_len - 1 - chunk_start)
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]] |= byte_mask(
                order
            ) ^ byte_mask(prefix_len)
        yield RaggedArray(ngrams, np.clip(offsets - chunk_start, 0, len(ngrams)))
