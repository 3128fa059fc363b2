"""Test the plans and the corpus pipeline on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from martloom.llm import plans, statements
from martloom.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    create_session_without_broadcast,
)
from tests.support import sort_rows

REPORTS = [
    plans.near_duplicate_groups,
    plans.language_model_scores,
    plans.quality_verdicts,
    plans.deduplicated_lines,
    plans.benchmark_leaks,
    plans.licence_findings,
    plans.shard_manifest,
    plans.quality_scores,
]
SAMPLED_REPORTS = [
    plans.quality_verdicts,
    plans.deduplicated_lines,
    plans.quality_scores,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "document digest key count hash words lines kept score shard size row _row _salt _group offset".split()
FOOTER = generate_text(900, 10)
ITEM = generate_text(901, 30).replace("\n", " ")
ROWS = [
    *((seed, f"{generate_text(seed)}\n{FOOTER}", "en") for seed in range(30)),
    *((100 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(40, generate_text(40), "en")] * 3,
    (41, generate_text(41), "en"),
    (41, generate_text(42), "en"),
    (None, generate_text(43), None),
    (50, generate_text(50, 400), "en"),
    (51, make_near_duplicate(generate_text(50, 400), 1, 1), "en"),
    (60, f"{generate_text(60)} {ITEM}", "en"),
    (61, generate_text(61).upper().replace(" ", "!! "), "en"),
    (2**62, generate_text(62, 30_000), "en"),
]


def write_corpus(data_dir: Path, row_slice: slice) -> str:
    doc_ids, texts, langs = map(list, zip(*ROWS))
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": langs,
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, langs),
        },
        "labels": {
            "doc_id": [*range(30), 3, 61, 104, None],
            "quality": [*[1] * 31, 0, None, 1],
        },
        "benchmark": {"item_id": [1, 1, None], "text": [ITEM, ITEM, None]},
    }
    for name, columns in tables.items():
        parquet.write_table(pa.table(columns)[row_slice], data_dir / f"{name}.parquet")
    return str(data_dir)


def stage_outputs(spark, data_dir: str) -> list[list]:
    docs_df = plans.read_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())
    return outputs


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    """Execute all runs concurrently and return their futures. The edge-case corpus uses large-table code paths."""
    edge_case_args = create_session_without_broadcast(spark), write_corpus(
        tmp_path_factory.mktemp("corpus"), slice(None)
    )
    empty_args = spark, write_corpus(tmp_path_factory.mktemp("corpus"), slice(0))
    dataset_args = {
        "awkward": edge_case_args,
        "empty": empty_args,
        "sample": (spark, sample_dir),
    }
    runs = [
        (corpus_pipeline.run, "empty"),
        *((plan, "sample") for plan in SAMPLED_REPORTS),
    ]
    runs += [
        (plan, name)
        for plan in [*REPORTS, plans.packed_pieces]
        for name in ("awkward", "empty")
    ]
    with ThreadPoolExecutor(7) as pool:
        futures = {"stages": pool.submit(stage_outputs, *edge_case_args)}
        return futures | {
            run: pool.submit(
                lambda plan, name: plan(*dataset_args[name]).collect(), *run
            )
            for run in runs
        }


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(statement).fetchall())


@pytest.mark.parametrize("plan", REPORTS)
def test_report_returns_one_row_per_edge_case_row(results, plan):
    assert sort_rows(row[:1] for row in results[plan, "awkward"].result()) == sort_rows(
        row[:1] for row in ROWS
    )


def test_packing_includes_every_edge_case_row(results):
    chunks = results[plans.packed_pieces, "awkward"].result()
    assert sort_rows(chunk[:1] for chunk in chunks if chunk.start == 0) == sort_rows(
        row[:1] for row in ROWS
    )


@pytest.mark.parametrize("plan", [*REPORTS, plans.packed_pieces, corpus_pipeline.run])
def test_empty_input_returns_no_rows(results, plan):
    assert results[plan, "empty"].result() == []


def test_each_stage_removes_only_expected_rows_and_lines(results):
    filtered, line_deduped, doc_deduped, decontaminated, chunks = results[
        "stages"
    ].result()
    retained_ids = [*range(30), 40, 41, 41, 50, 2**62, None]

    def assert_ids(rows, *extra_ids):
        assert sort_rows(row[:1] for row in rows) == sort_rows(
            [doc_id] for doc_id in [*retained_ids, *extra_ids]
        )

    assert_ids(filtered, 40, 40, 51, 60)
    assert_ids(line_deduped, 40, 40, 51, 60)
    assert_ids(doc_deduped, 60)
    assert_ids(decontaminated)
    assert_ids([chunk for chunk in chunks if chunk.start == 0])
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [29]
    for row in (*filtered, *line_deduped, *doc_deduped, *decontaminated):
        assert list(row.asDict().items())[2:] == [
            (name, row.lang) for name in ["lang", *CONFLICTING_COLUMN_NAMES]
        ]


def test_line_counts_and_base_rules_match_reference_sql(results, sample_dir):
    lines, verdicts = (
        results[plan, "sample"].result()
        for plan in (plans.deduplicated_lines, plans.quality_verdicts)
    )
    assert sort_rows(lines) == fetch_sql_rows(
        sample_dir, statements.DEDUPLICATED_LINES_SQL
    )
    assert sort_rows((row.doc_id, *row[2:8]) for row in verdicts) == fetch_sql_rows(
        sample_dir, statements.BASE_RULES_SQL
    )


def test_quality_bands_keep_good_documents_and_reject_bad_ones(results, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    eligible_rows = [
        row
        for row in results[plans.quality_verdicts, "sample"].result()
        if not row.base_failed
    ]

    def compute_pass_rate(label: int | None) -> float:
        kept_flags = [
            row.kept for row in eligible_rows if labels.get(row.doc_id) == label
        ]
        return sum(kept_flags) / len(kept_flags)

    assert (
        compute_pass_rate(1) > 0.99
        and compute_pass_rate(0) < 0.1
        and compute_pass_rate(None) > 0.85
    )


def test_classifier_accuracy_on_held_out_documents(results, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    scores = results[plans.quality_scores, "sample"].result()
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) > 0.95 * len(correct) > 50
