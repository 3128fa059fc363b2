"""Test the distributed language models against textbook implementations, and the quality rules that use them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from martloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    fit_kneser_ney,
)
from martloom.llm.perplexity import QualityRules, fit_reference_model, evaluate_quality
from martloom.llm.scoring import score_texts
from martloom.llm.weights import with_scores
from martloom.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

TEXTS = [
    *(generate_text(seed, 40) for seed in range(9)),
    generate_text(0, 40),
    *EDGE_CASE_TEXTS,
]


def extract_ngrams(data: bytes, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + data + b"\xfe"
    return [padded[start : start + order] for start in range(len(data) + 1)]


def kneser_ney(train_texts: list[bytes], order: int):
    raw_counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts = {
        ngram: (
            n if len(ngram) == order or ngram[0] == 0xFF else continuation_counts[ngram]
        )
        for ngram, n in raw_counts.items()
    }
    counts_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return lower_order_prob
        discounts = (
            0,
            *estimate_discounts(
                *(counts_of_counts[len(ngram), count] for count in (1, 2, 3, 4))
            ),
        )
        ngram_count = counts.get(ngram, 0)
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + lower_order_prob
            * sum(discounts[min(count, 3)] for count in context_counts)
        ) / sum(context_counts)

    return probability


def fit_context_tree(train_texts: list[bytes], depth: int):
    counts = defaultdict(lambda: [0, 0])
    kt_log_probs = Counter()
    children = defaultdict(set)

    def iter_bit_contexts(ngram: bytes):
        bits = f"{ngram[-1]:08b}"
        for bit_index in range(8):
            yield [
                (ngram[start:-1], bits[:bit_index]) for start in range(depth + 1)
            ], int(bits[bit_index])

    for path, bit in (
        step
        for text in train_texts
        for ngram in extract_ngrams(text, depth + 1)
        for step in iter_bit_contexts(ngram)
    ):
        for node, child in zip(path, [None, *path]):
            kt_log_probs[node] += math.log(
                (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
            )
            counts[node][bit] += 1
            children[node] |= {child} - {None}

    @cache
    def weighted_log_prob(node) -> float:
        if not children[node]:
            return kt_log_probs[node]
        low, high = sorted(
            [kt_log_probs[node], sum(map(weighted_log_prob, children[node]))]
        )
        return high + math.log((1 + math.exp(low - high)) / 2)

    @cache
    def probability(ngram: bytes) -> float:
        byte_prob = 1.0
        for path, bit in iter_bit_contexts(ngram):
            bit_prob = 0.0
            for node in path:
                weight = (
                    math.exp(kt_log_probs[node] - weighted_log_prob(node)) / 2
                    if children[node]
                    else 1
                )
                bit_prob = (
                    weight * (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                    + (1 - weight) * bit_prob
                )
            byte_prob *= bit_prob
        return byte_prob

    return probability


def compute_log_probability(model, data: bytes, order: int) -> float:
    return sum(math.log10(model(ngram)) for ngram in extract_ngrams(data, order))


@pytest.mark.parametrize("context", [b"th", b"zq", b"\xff\xff"])
def test_reference_next_byte_probabilities_sum_to_one(context):
    train_texts = [text.encode() for text in TEXTS[:5]]
    for model in (kneser_ney(train_texts, 3), fit_context_tree(train_texts, 2)):
        assert sum(
            model(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


def test_estimate_discounts_uses_counts_of_counts_or_falls_back():
    assert estimate_discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 5 / 3))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_kneser_ney_scores_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch
):
    docs_df = documents(spark, enumerate(TEXTS))
    encoded = [(text or "").encode() for text in TEXTS]
    model = fit_kneser_ney(docs_df.filter("doc_id % 2 = 1"), order=4)
    reference = kneser_ney(encoded[1::2], 4)
    expected = [
        (index, compute_log_probability(reference, data, 4), len(data) + 1)
        for index, data in enumerate(encoded)
    ]
    for max_resident_keys in (1 << 20, 100, 0):
        monkeypatch.setattr("martloom.llm.weights.MAX_RESIDENT_KEYS", max_resident_keys)
        assert_rows_equal(
            with_scores(docs_df, {"fit": model}).select(
                "doc_id", "fit.score", "fit.units"
            ),
            expected,
        )


def test_context_tree_and_unigram_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr("martloom.llm.weights.MAX_RESIDENT_KEYS", 50)
    monkeypatch.setattr("martloom.llm.weights.MAX_BUFFERED_COUNTS", 50)
    lowercased = [(text or "").encode().lower() for text in TEXTS]
    train_texts = [data for index, data in enumerate(lowercased) if index % 3 != 1]
    tree = fit_context_tree(train_texts, 2)
    word_counts = Counter(
        word for data in train_texts for word in [*data.split(), None]
    )
    total = word_counts.total()
    scored_rows = collect_sorted_rows(
        score_texts(documents(spark, enumerate(TEXTS)), col("doc_id") % 3 == 1, depth=2)
    )
    for index, (actual, data) in enumerate(zip(scored_rows, lowercased, strict=True)):
        counts = [word_counts[word] for word in [*data.split(), None]]
        unigram_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(word_counts) + 1)))
            for count in counts
        )
        tree_score = compute_log_probability(tree, data, 3)
        assert actual[:5] == (
            index,
            index % 3 == 1,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert actual[5:] == pytest.approx(
            (unigram_score, tree_score, -tree_score / math.log10(2) / (len(data) + 1)),
            rel=1e-7,
        )


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    good_docs = [
        (generate_text(seed, lang=lang), lang)
        for seed in range(60)
        for lang in ("en", "fi")
    ]
    # Synthetic low-quality text: noise and all-caps text exceed the maximum perplexity; filler is below the minimum.
    bad_docs = {
        "noise": generate_text(1).replace(" ", "$$$ "),
        "shouting": generate_text(2).upper(),
        "filler": " ".join("ssa" * count for count in range(1, 40)),
        "short": generate_text(3, 19),
        "repetitive": generate_text(4, 24) * 3,
    }
    boilerplate_docs = [(f"{'ssa' * 200} {seed}", "fi") for seed in range(5)]
    rows = [
        (index, *row)
        for index, row in enumerate(
            [
                *boilerplate_docs,
                *good_docs,
                *((text, "en") for text in bad_docs.values()),
            ]
        )
    ]
    docs_df = documents(spark, rows, ", lang string")
    label_rows = [*((index, 1) for index in range(100)), (125, 0), (126, None)]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, quality int")
    results = (
        evaluate_quality(
            docs_df, fit_reference_model(docs_df, labels_df), QualityRules()
        )
        .orderBy("document")
        .collect()
    )
    rejected = dict(zip(bad_docs, results[-len(bad_docs) :]))
    assert all(
        row.kept for row in results[len(boilerplate_docs) : -len(bad_docs)]
    ) and not any(row.kept for row in rejected.values())
    assert [name for name, row in rejected.items() if row.base_failed] == [
        "short",
        "repetitive",
    ]
    assert [
        name for name, row in rejected.items() if row.perplexity > row.max_perplexity
    ] == ["noise", "shouting"]
    assert [
        name for name, row in rejected.items() if row.perplexity < row.min_perplexity
    ] == ["filler"]
    upper_bounds = {(row.lang, row.max_perplexity) for row in results}
    assert len(upper_bounds) == len({upper for _, upper in upper_bounds}) == 2
