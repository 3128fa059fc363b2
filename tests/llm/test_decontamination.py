"""Test that the sketch-based search returns the same document-item pairs as a brute-force comparison."""

from __future__ import annotations

import random

import pytest
import regex

from martloom.llm.decontamination import find_leaks, flag_contaminated
from martloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan

BOILERPLATE_PHRASE = "which of the following answers is the right one"
BENCHMARK_ITEMS = [
    *(generate_text(100 + size, size) for size in (5, 6, 9, 15, 19, 36, 67, 140)),
    *(f"{BOILERPLATE_PHRASE} {generate_text(seed, 12)}" for seed in range(300, 306)),
    "Zanzibar, quokka",
    "",
    None,
]


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def compute_containment(item: str | None, text: str | None) -> float:
    item_ngrams, doc_ngrams = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (value or "").lower())
        for value in (item, text)
    )
    width = min(len(item_ngrams), 5)
    item_ngrams, doc_ngrams = (
        set(zip(*(words[offset:] for offset in range(width))))
        for words in (item_ngrams, doc_ngrams)
    )
    return len(item_ngrams & doc_ngrams) / max(len(item_ngrams), 1)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_find_leaks_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        BOILERPLATE_PHRASE,
        "ZANZIBAR QUOKKA",
        "quokka zanzibar",
        f"{generate_text(0, 20_000)} {BENCHMARK_ITEMS[3]}",
    ]
    for seed in range(150):
        item = make_near_duplicate(
            rng.choice(BENCHMARK_ITEMS[:-3]), seed, rng.choice([0, 0, 1, 2])
        )
        texts.append(
            f"{generate_text(seed, 30)} {item[: int(len(item) * rng.uniform(0.6, 1.3))].upper()} {generate_text(-seed, 9)}"
        )
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        threshold,
    )
    pairs = [
        (d, i, compute_containment(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert_rows_equal(
        leaks_df.select("document.doc_id", "item_id", "containment"),
        [p for p in pairs if p[2] >= threshold],
    )
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_flag_contaminated_reports_best_match_and_deduplicates_items(spark):
    first = generate_text(1, 24)
    second = generate_text(2, 24)
    benchmark_df = create_benchmark_df(
        spark, [(7, first), (7, first), (9, first.upper()), (None, first), (3, second)]
    )
    rows = [
        (1, f"{first} {second}"),
        (2, f"{first} {second.rpartition(' ')[0]}"),
        (3, generate_text(3)),
    ]
    expected = [(1, True, 2, 3, 1.0), (2, True, 2, 7, 1.0), (3, False, 0, None, 0.0)]
    assert_rows_equal(flag_contaminated(documents(spark, rows), benchmark_df), expected)
