"""Character, word and line statistics used by the quality rules and the classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from martloom.llm import kernels
from martloom.llm.kernels import RaggedArray

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Byte values counted for each character class. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
COUNTED_BYTES = {
    "word_chars": bytes(
        b for b in range(256) if chr(b) not in string.whitespace and b >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:!?",
}
STATISTICS = (
    "n_words",
    *COUNTED_BYTES,
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``n_short_words`` (at most three bytes);
    - ``word_chars`` (code points in words) and the other character classes in ``COUNTED_BYTES``;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line).
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_batch_statistics(texts[batch_slice])
                for batch_slice in kernels.iter_batch_slices(texts)
            ]
        )

    return arrow_udf(
        compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def compute_batch_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``text_statistics`` for a small batch of texts."""
    utf8 = kernels.unpack_binary(texts)
    text_bytes = np.split(utf8.values, utf8.bounds[1:-1])
    histograms = np.array([np.bincount(data, minlength=256) for data in text_bytes])
    lines_by_text = [
        [line for line in data.tobytes().split(b"\n") if line.strip()]
        for data in text_bytes
    ]
    starts, ends, offsets = kernels.word_spans(utf8)
    words = RaggedArray(kernels.span_hashes(utf8.values, starts, ends), offsets)
    counts = {
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in COUNTED_BYTES.items()
        },
        "n_words": np.diff(offsets),
        "n_short_words": kernels.segment_sums(
            ends - starts <= SHORT_WORD_BYTES, offsets
        ),
        "n_distinct_words": [
            np.count_nonzero(kernels.run_start_mask(np.sort(hashes)))
            for hashes in np.split(words.values, offsets[1:-1])
        ],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], STATISTICS
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    hashes, is_full_window = kernels.window_hashes(words, REPEAT_WINDOW)
    window_starts = np.flatnonzero(is_full_window)
    # Salt each hash with the text index so identical windows in different texts do not match.
    window_keys = (
        hashes + kernels.offsets_to_segment_ids(words.bounds).view(np.uint64)
    )[window_starts]
    sorted_keys = np.sort(window_keys)
    duplicate_keys = np.unique(
        sorted_keys[~kernels.run_start_mask(sorted_keys)], return_counts=True
    )[0]
    is_repeated = np.zeros(len(hashes), bool)
    if len(duplicate_keys):
        duplicate_starts = window_starts[
            duplicate_keys.take(
                np.searchsorted(duplicate_keys, window_keys), mode="clip"
            )
            == window_keys
        ]
        for offset in range(REPEAT_WINDOW):
            is_repeated[duplicate_starts + offset] = True
    return kernels.segment_sums(is_repeated, words.bounds)
