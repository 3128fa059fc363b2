"""Test that heavily duplicated texts do not skew the baseline used by the quality rules."""

from __future__ import annotations

import re

from pyspark.sql.functions import col, lit

from martloom.llm.perplexity import fit_reference_model, evaluate_quality
from martloom.llm.wordings import find_first_occurrences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, capture_executed_plans


def test_keeps_only_first_occurrence_of_exact_and_near_duplicates(spark):
    footer = generate_text(900, 10)
    unrelated = [(seed, f"{generate_text(seed)}\n{footer}") for seed in range(40)]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, start=50))
    near_duplicates = [
        (100 + seed, make_near_duplicate(generate_text(100, 200), seed, 2))
        for seed in range(200)
    ]
    exact_duplicates = [
        (400, generate_text(400)),
        (400, generate_text(400)),
        (401, generate_text(400).upper()),
        (None, generate_text(402)),
    ]
    result_df = find_first_occurrences(
        documents(spark, [*near_duplicates, *exact_duplicates, *edge_cases, *unrelated])
    ).select("document.doc_id")
    expected = [
        *range(40),
        *(doc_id for doc_id, text in edge_cases if split_words(text)),
        100,
        400,
        None,
    ]
    assert_rows_equal(result_df, [[doc_id] for doc_id in expected])


def test_empty_input_and_blank_texts_return_no_rows(spark):
    assert find_first_occurrences(documents(spark, [])).isEmpty()
    assert find_first_occurrences(documents(spark, [(1, None), (2, " ")])).isEmpty()


def test_heavy_near_duplication_does_not_change_quality_verdicts(spark):
    good_texts = [
        *(generate_text(seed) for seed in range(100)),
        *(make_near_duplicate(generate_text(500), seed, 1) for seed in range(300)),
    ]
    # Synthetic low-quality texts that outnumber all other texts in the same language.
    bad_texts = [
        make_near_duplicate(generate_text(501).upper(), seed, 1) for seed in range(500)
    ]
    docs_df = documents(
        spark,
        [(index, text, "en") for index, text in enumerate([*good_texts, *bad_texts])],
        ", lang string",
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") < len(good_texts)).cast("int").alias("quality")
    )
    verdicts_df = evaluate_quality(docs_df, fit_reference_model(docs_df, labels_df))
    assert_rows_equal(
        verdicts_df.filter("kept").select("document.doc_id"),
        [[index] for index in range(len(good_texts))],
    )


def test_quality_rules_use_at_most_one_python_worker_per_task(spark):
    docs_df = documents(
        spark, [(seed, generate_text(seed), "en") for seed in range(5)], ", lang string"
    )
    labels_df = docs_df.select("doc_id", lit(1).alias("quality"))
    plans = capture_executed_plans(
        spark,
        lambda: evaluate_quality(
            docs_df, fit_reference_model(docs_df, labels_df)
        ).collect(),
    )
    plan_trees = [
        plan.split("\n\n")[0].split("== Initial Plan ==")[0] for plan, _ in plans
    ]
    python_operator_counts = [
        len(re.findall("ArrowEvalPython|InArrow", tree)) for tree in plan_trees
    ]
    assert [count for count in python_operator_counts if count] == [1, 1, 1]
