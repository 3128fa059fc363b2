"""Test key pre-filtering for joins whose lookup table is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length

from martloom.llm.documents import distinct_texts, document_key, join_on_expression
from martloom.llm.key_filter import split_by_keys
from martloom.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, get_physical_plan

ROWS = [
    *((doc_id, f"text {doc_id % 200}", "own") for doc_id in range(300)),
    *((None, text, None) for text in EDGE_CASE_TEXTS),
    *[(7, "text 7", "again")] * 3,
]


@pytest.fixture
def few_bytes(monkeypatch):
    monkeypatch.setattr("martloom.llm.documents.MAX_BROADCAST_BYTES", 4096)


@pytest.mark.parametrize(
    ("max_bytes", "most_suspected"), [(1 << 20, 0.01), (8192, 0.25)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_suspected
):
    df = spark.range(100_000)
    candidates_df, unmatched_df = split_by_keys(
        df, df.filter("id % 5 = 0"), "id", max_bytes
    )
    assert unmatched_df.filter("id % 5 = 0").isEmpty()
    assert (
        100_000 - unmatched_df.count()
        == candidates_df.count()
        < 20_000 + most_suspected * 80_000
    )


@pytest.mark.parametrize(
    ("max_bytes", "kind"), [(0, "bigint"), (4096, "bigint"), (1 << 20, "int")]
)
def test_all_rows_are_candidates_when_filter_is_not_applicable(spark, max_bytes, kind):
    df = spark.range(20_000)
    candidates_df, unmatched_df = split_by_keys(
        df, df.select(col("id").cast(kind)), "id", max_bytes
    )
    assert (candidates_df.count(), unmatched_df.count()) == (20_000, 0)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_prefiltered_join_matches_regular_join(spark, few_bytes, how):
    docs_df = materialize(documents(spark, ROWS, ", place string"))
    subset_df = docs_df.filter("doc_id % 2 = 1 OR text IS NULL OR text = 'x'")
    lookup_df = materialize(
        subset_df.select(
            document_key().alias("document"), length("text").alias("note")
        ).distinct()
    )
    joined_df = join_on_expression(docs_df, document_key(), lookup_df, how)
    assert "bitmap" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df,
        docs_df.join(lookup_df, document_key() == col("document"), how)
        .drop("document")
        .collect(),
    )


def test_distinct_texts_deduplicates_when_duplicates_exceed_broadcast_limit(
    spark, few_bytes
):
    distinct_df = distinct_texts(materialize(documents(spark, ROWS, ", place string")))
    assert "bitmap" in get_physical_plan(distinct_df)
    assert_rows_equal(
        distinct_df.select("text"), {(text or "",) for _, text, _ in ROWS}
    )
