"""Test that sequence packing preserves all tokens and matches first-fit decreasing placement."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martloom.llm.packing import (
    assemble_sequences,
    first_fit,
    estimate_group_count,
    pack_chunks,
)
from martloom.llm.tokens import CachingEncoder, tokenize_and_chunk
from martloom.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aZs'.,<|1 \n\t\x1c\x00éΣİ̸́ ",
    "'ll",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder() -> CachingEncoder:
    return CachingEncoder(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encode_by_word_matches_full_text_encoding(encoder, texts):
    expected = encoder.encode(pa.array(texts))
    actual = encoder.encode_by_word(pa.array(texts))
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(loads) if load + length <= 20
        )
        expected.append((bin_index, loads[bin_index]))
        loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_first_fit_rejects_chunk_longer_than_sequence():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([21], 20)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr("martloom.llm.tokens.MAX_REMEMBERED_BYTES", 100)
    monkeypatch.setattr("martloom.llm.packing.GROUP_DOCUMENTS", 100)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 90) for seed in range(250))]
        ),
        (None, "no id"),
        (4, "x"),
    ]
    docs_df = documents(spark, rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    chunks_df = materialize(
        tokenize_and_chunk(docs_df, get_tokenizer_path(name), 64, 1, by_word)
    )
    packed_df = materialize(pack_chunks(chunks_df, 64, estimate_group_count(docs_df)))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    token_ids = {
        seq_id: np.frombuffer(row.ids, "<u4").tolist()
        for seq_id, row in sequences.items()
    }

    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            token_ids[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, len(tokens), tokens[i : i + 64])
        for doc_id, tokens in encoded
        for i in range(0, len(tokens), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(
        token_ids[seq_id][sum(row.lengths) :] == [7] * (64 - sum(row.lengths))
        for seq_id, row in sequences.items()
    )
    assert 64 * len(sequences) < 1.01 * sum(len(tokens) for _, tokens in encoded)
    assert collect_sorted_rows(
        pack_chunks(chunks_df.repartition(5), 64, 3)
    ) == collect_sorted_rows(packed_df)
