"""Test line deduplication against a Python reference, and that sorted runs survive restarts and are not shuffled."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

import pytest

from martloom.llm.line_dedup import drop_repeated_lines
from martloom.llm.sorted_runs import RUN_SCHEMA, SortedRuns
from martloom.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_rows_equal,
    failing_rows,
    get_physical_plan,
    collect_sorted_rows,
)

LINES = [
    *(generate_text(seed, 8) for seed in range(60)),
    *[
        "x" * 19,
        "é" * 20,
        "É" * 20,
        "A notice in Any Case, é",
        "\t a NOTICE in any case, é\r",
        "",
    ]
    * 2,
]


def normalize_line(line: str) -> str:
    return line.strip(string.whitespace).encode().lower().decode()


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (5, 3)])
def test_keeps_repeated_line_only_in_document_with_highest_id(
    spark, batches, min_documents
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(LINES, k=rng.randint(1, 6))) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (21, texts[22]), (None, texts[30])]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(-1 if doc_id is None else doc_id)

    def should_keep_line(doc_id: int | None, key: str) -> bool:
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < min_documents
            or max(doc_ids_by_line[key]) == doc_id
        )

    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        deduped_text = text and "\n".join(
            line
            for line in text.split("\n")
            if should_keep_line(doc_id, normalize_line(line))
        )
        return doc_id, deduped_text, len(deduped_text or "")

    docs_df = documents(
        spark, [(*row, len(row[1] or "")) for row in rows], ", n_chars bigint"
    )
    result_df = drop_repeated_lines(
        docs_df, batches=batches, min_documents=min_documents
    )
    assert_rows_equal(result_df, [make_expected_row(*row) for row in rows])


def test_sorted_runs_deduplicate_hashes_across_compactions_restarts_and_failures(
    spark, tmp_path
):
    def make_batch(batch_id: int):
        return create_small_dataframe(
            spark,
            [(bytes([value]), batch_id) for value in range(2 * batch_id + 2)],
            RUN_SCHEMA,
        )

    def open_runs() -> SortedRuns:
        return SortedRuns(spark, str(tmp_path / "it's runs"), buckets=3, fanout=2)

    with pytest.raises(Exception, match="lost"):
        open_runs().add(0, failing_rows(make_batch(0).repartition(2)))
    with pytest.raises(ValueError, match="not been added"):
        open_runs().add(1, make_batch(1))
    for batch_id in (0, 1, 2, 3, 4, 2):
        expected = [
            (bytes([value]), batch_id) for value in (2 * batch_id, 2 * batch_id + 1)
        ]
        assert (
            collect_sorted_rows(open_runs().add(batch_id, make_batch(batch_id)))
            == expected
        )

    assert open_runs().current_runs(5) == [(2, 0), (0, 4)]
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(open_runs().unseen(5, make_batch(5))),
        re.MULTILINE,
    )
    assert (operators.count("SortMergeJoin"), operators.count("Exchange")) == (2, 1)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
