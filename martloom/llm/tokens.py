"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from martloom.llm.documents import text_or_empty
from martloom.llm.kernels import (
    RaggedArray,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    iter_batch_slices,
    unpack_binary,
)
from martloom.llm.memory import limit_arrow_batch_size, release_memory

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
TOKEN_ID_DTYPE = np.dtype("<u4")

# The tokenizer uses roughly 100 times its input size in memory.
ENCODE_BATCH_BYTES = 1 << 16
MAX_REMEMBERED_BYTES = 48 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split into chunks of at most ``max_length`` tokens.

    Each chunk has a ``doc_id``, its token offset (``start``), its ``length``, the document's token count
    (``doc_tokens``) and its ``ids`` packed as little-endian uint32. An empty text produces one chunk
    containing only ``eos_token_id``. Duplicate rows are chunked independently.

    ``tokenizer_path`` is a ``tokenizers`` definition file on the driver. Set ``by_word`` only if the tokenizer
    lowercases, drops whitespace, and splits on whitespace and wherever punctuation follows a letter.
    Each distinct word is then encoded once, which produces the same ids several times faster.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_state = sc.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in batches:
            yield _build_chunk_batch(
                batch["doc_id"], encode(batch["text"]), max_length, eos_token_id
            )
            release_memory()

    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(tokenize_partition, CHUNK_SCHEMA)


class CachingEncoder:
    """A tokenizer with a size-limited word cache. It does not pad, truncate or add special tokens."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, so a thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        values, sizes = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for batch_slice in iter_batch_slices(texts, ENCODE_BATCH_BYTES):
            strings = [
                text.decode(errors="replace")
                for text in texts[batch_slice].cast(pa.binary()).to_numpy(False)
            ]
            token_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(token_ids), TOKEN_ID_DTYPE))
            sizes += map(len, token_ids)
        return RaggedArray(np.concatenate(values), sizes_to_offsets(sizes))

    def encode_by_word(self, texts: pa.Array) -> RaggedArray:
        lowercased = pc.ascii_lower(texts)
        # The tokenizer matches added tokens first, so texts that may contain one must not be split.
        skip_split = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            skip_split |= pc.match_substring(
                lowercased, token.content.encode().lower()
            ).to_numpy(False)
        words, offsets = _words(pc.if_else(skip_split, texts, lowercased), skip_split)
        dict_encoded = words.dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(
            token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[offsets]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct ``words``, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        values, offsets = self.encode(cache_misses)
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, values)]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _words(texts: pa.Array, skip_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all words and their per-text offsets. A text flagged in ``skip_split`` is treated as one word."""
    data, text_offsets = unpack_binary(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:] = ~is_word_byte
    letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    is_word_start[letter_run_ends] = np.isin(
        data[letter_run_ends], list(string.punctuation.encode())
    )
    for start, end in zip(text_offsets[:-1][skip_split], text_offsets[1:][skip_split]):
        is_word_byte[start:end], is_word_start[start:end] = True, False
    is_word_start[text_offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    return pack_binary(word_bytes, word_offsets), np.searchsorted(
        np.flatnonzero(is_word_start), text_offsets
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: RaggedArray, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(token_ids.bounds).astype(np.int64) + 1
    chunk_offsets = sizes_to_offsets(-(-doc_tokens // max_length))
    doc_indices = offsets_to_segment_ids(chunk_offsets)
    start = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pack_binary(
                np.insert(token_ids.values, token_ids.bounds[1:], eos_token_id),
                sizes_to_offsets(length),
            ),
        }
    )
