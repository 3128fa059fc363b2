"""Property-based tests comparing the vectorised text kernels with pure Python implementations."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm import kernels
from martloom.llm.text_statistics import compute_batch_statistics
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b ", "a b c d ", "\n", "\t", "\x00", "é", " ", "$", "abcdefgh", "🙂"]
)
TEXT_BATCHES = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


def ragged_to_lists(ragged: kernels.RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in np.split(ragged.values, ragged.bounds[1:-1])]


@hypothesis_settings
@given(TEXT_BATCHES, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = [split_words(text) for text in texts]
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized
    ]
    actual = ragged_to_lists(
        kernels.shingle_hashes(
            kernels.word_hashes(pa.array(["skipped", *texts])[1:]), width
        )
    )
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = set(zip(sum(actual, []), sum(expected, [])))
    assert (
        len(pairs)
        == len({shingle_hash for shingle_hash, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


@hypothesis_settings
@given(TEXT_BATCHES, st.integers(1, 7))
def test_byte_grams_are_independent_of_batch_slicing(texts, order):
    padded = [b"\xff" * (order - 1) + (text or "").encode() + b"\xfe" for text in texts]
    expected = [
        [
            int.from_bytes(data[start : start + order])
            for start in range(len(data) - order + 1)
        ]
        for data in padded
    ]
    with patch.object(kernels, "SLICE_BYTES", 5):
        windows = [
            ragged_to_lists(window)
            for window in kernels.byte_grams(pa.array(texts, pa.string()), order)
        ]
    assert [sum(parts, []) for parts in zip(*windows)] == expected


@hypothesis_settings
@given(TEXT_BATCHES)
def test_text_statistics_match_python_reference(texts):
    for text, actual in zip(
        texts,
        compute_batch_statistics(pa.array(texts, pa.string())).to_pylist(),
        strict=True,
    ):
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        assert (
            actual.items()
            >= {
                "n_words": len(words),
                "n_distinct_words": len(set(words)),
                "word_chars": sum(map(len, words)),
                "n_symbols": (text or "").count("$"),
                "n_dup_lines": len(lines) - len(set(lines)),
                "n_repeat_words": len(repeated_positions),
            }.items()
        )


def test_batch_slices_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["aaaa", "b" * 50, "", "", "", "cc"])
    assert [
        (part.start, part.stop) for part in kernels.iter_batch_slices(texts, 10, 3)
    ] == [(0, 1), (1, 2), (2, 5), (5, 6)]
