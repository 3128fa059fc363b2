"""Test near-duplicate grouping against brute force, and weighted sampling collision rates."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from martloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from martloom.llm.weighted_sampling import WeightedSampler
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def build_corpus() -> list[str | None]:
    """Build borderline near-duplicates, a chain with dissimilar ends, and texts sharing only a phrase."""
    rng = random.Random(4)
    original = generate_text(1, 250)
    chain = [generate_text(2, 250)]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *["X", "one two", "ONE\ttwo", "two one"],
        *[original] * 30,
        *(make_near_duplicate(original, seed, rng.randint(1, 4)) for seed in range(40)),
        *chain,
        *(f"{generate_text(seed, 40)} {'again ' * 500}" for seed in range(50, 54)),
        *(generate_text(seed, 60) for seed in range(100, 400)),
    ]
    return rng.sample(texts, len(texts))


def compute_tfidf_vector(counts: Counter, idf: dict[tuple, float]) -> Counter:
    tf_weights = {shingle: 1 + math.log(n) for shingle, n in counts.items()}
    total_tf, start, idf_cap = sum(tf_weights.values()), 0.0, 0.0
    for shingle in sorted(tf_weights, key=idf.get):
        end = start + tf_weights[shingle] / total_tf
        idf_cap += 2 * idf[shingle] * max(min(end, 0.75) - max(start, 0.25), 0)
        start = end
    return Counter(
        {shingle: tf * min(idf[shingle], idf_cap) for shingle, tf in tf_weights.items()}
    )


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    shingle_counts = {}
    for text in {text or "" for text in texts}:
        words = split_words(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    vectors = {
        text: compute_tfidf_vector(counts, idf)
        for text, counts in shingle_counts.items()
    }
    group_ids = {text or "": index for index, text in reversed(list(enumerate(texts)))}
    for (left_text, left), (right_text, right) in combinations(vectors.items(), 2):
        if (
            not left.keys().isdisjoint(right)
            and (left & right).total() >= 0.8 * (left | right).total()
        ):
            low, high = sorted([group_ids[left_text], group_ids[right_text]])
            group_ids = {
                text: low if group_id == high else group_id
                for text, group_id in group_ids.items()
            }
    return [group_ids[text or ""] for text in texts]


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_groups_match_brute_force_connected_components(spark, monkeypatch, tiny_blocks):
    if tiny_blocks:
        monkeypatch.setattr("martloom.llm.near_duplicates.BLOCK_LOAD", 30_000)
        monkeypatch.setattr("martloom.llm.shingle_vectors.CHUNK_BYTES", 5_000)
    texts = build_corpus()
    groups = cluster_by_brute_force(texts)
    expected = [
        (index, group, groups.count(group), index == group)
        for index, group in enumerate(groups)
    ]
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig()
    )
    assert_rows_equal(
        result_df.select("document.doc_id", "group_id", "group_size", "kept"), expected
    )
    largest, second_largest = (size for _, size in Counter(groups).most_common(2))
    assert largest == 70 and second_largest == 13


def test_edit_tolerance_is_independent_of_group_size(spark):
    texts, expected = [], []
    for num_copies in (1, 20, 400):
        original, original_id = generate_text(num_copies, 250), len(texts)
        texts += [
            original,
            *(
                make_near_duplicate(original, original_id + seed, 4)
                for seed in range(num_copies)
            ),
        ]
        expected += [original_id] * (num_copies + 1)
        for seed in range(5):
            expected.append(len(texts))
            texts.append(make_near_duplicate(original, 1_000 + seed, 9))
    result_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select("document.doc_id", "group_id"), enumerate(expected)
    )


def test_common_footer_has_lower_weight_than_rare_footer(spark):
    footer = generate_text(1, 30)
    texts = [
        *(f"{generate_text(seed, 100)} {footer}" for seed in range(10, 110)),
        generate_text(10, 100),
    ]
    texts += [
        f"{generate_text(200, 100)} {generate_text(2, 30)}",
        generate_text(200, 100),
    ]
    duplicates_df = group_near_duplicates(documents(spark, enumerate(texts))).filter(
        "group_size > 1"
    )
    assert_rows_equal(
        duplicates_df.select("document.doc_id", "group_id"), [(0, 0), (100, 0)]
    )


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 0.5), (6, 0.8), (300, 1.0), (300, 0.3)]
)
def test_collision_rate_matches_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    shingles = rng.integers(0, 2**52, size, np.uint64)
    weights_a = rng.uniform(0.2, 20, size)
    weights_b = weights_a * scale * rng.uniform(0.6, 1.4, size)
    sampler = WeightedSampler(8_000)
    collision_rate = (
        sampler.draw(shingles, weights_a)
        == sampler.draw(shingles[::-1], weights_b[::-1])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )
