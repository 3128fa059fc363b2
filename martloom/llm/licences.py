"""Detect licences by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, comment markers, copyright lines and
spelling. After normalisation they have the same digest, so a single hash join identifies them. There
is no fuzzy matching: a licence with a changed word has different terms and is not recognised.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
)

from martloom.llm.documents import (
    digest,
    document_key,
    join_materialized,
    repeat_rows,
    text_or_empty,
)
from martloom.session import materialize

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "whilst": "while",
    "wilful": "willful",
}

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|&"
# Require a copyright symbol or a year, so that licence text wrapped just before "copyright notice" does not match.
COPYRIGHT_LINE_PATTERN = r"^[^\p{L}\p{N}]*?(copyright[\s:]*(\(c\)|©|[\[<]?(\d{4}|yyyy|year)\b)|©|\(c\)\s*\d{4})"


def scan_licences(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the hex ``canonical_digest`` of its text, and its matches among the
    ``(licence, text)`` rows of ``catalog``.

    ``whole_text_licence`` is the licence matching the entire text. The sorted ``licences`` array also includes
    those matching an entire paragraph or line, such as a notice below an article; ``has_licence`` is true if
    it is non-empty. Texts without words and null licence names never match. If the same text is listed
    under several names, the first in alphabetical order is used.
    """
    licence_texts = _with_canonical_lines(
        catalog.dropna(subset="licence"), col("licence")
    )
    licence_digests = materialize(
        licence_texts.filter(_join_lines(col("lines")) != "")
        .groupBy(digest(_join_lines(col("lines"))).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    paragraphs = F.filter(
        split(array_join("lines", "\n"), "\n\n"),
        lambda paragraph: paragraph.contains("\n"),
    )
    segments = concat(
        array(_join_lines(col("lines"))),
        transform(paragraphs, lambda paragraph: _join_lines(split(paragraph, "\n"))),
        col("lines"),
    )
    segment_digests = (
        _with_canonical_lines(documents, document_key().alias("document"))
        .select("document", posexplode(segments))
        .select(
            "document",
            (col("pos") == 0).alias("whole"),
            digest(col("col")).alias("digest"),
        )
    )
    is_whole_text = col("whole")
    matches = (
        join_materialized(
            segment_digests, licence_digests, "digest", "left", octet_length("licence")
        )
        .filter(is_whole_text | col("licence").isNotNull())
        .groupBy("document")
        .agg(
            count_if(is_whole_text).alias("rows"),
            F.max(when(is_whole_text, lower(F.hex("digest")))).alias(
                "canonical_digest"
            ),
            F.max(when(is_whole_text, col("licence"))).alias("whole_text_licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )
    return repeat_rows(matches, "rows").select(
        "document.doc_id",
        "canonical_digest",
        "whole_text_licence",
        "licences",
        (size("licences") > 0).alias("has_licence"),
    )


def _with_canonical_lines(texts: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and the non-copyright ``lines``, normalised to lowercase words in canonical spelling."""
    spelling_map = create_map(
        *map(lit, chain.from_iterable(CANONICAL_SPELLINGS.items()))
    )

    def canonicalize_line(line: Column) -> Column:
        words = regexp_extract_all(line, lit(WORD_PATTERN), 0)
        normalized = transform(
            words,
            lambda word: when(
                word.isin(*CANONICAL_SPELLINGS), spelling_map[word]
            ).otherwise(word),
        )
        return array_join(normalized, " ")

    lines = F.filter(
        split(lower(text_or_empty()), "\n"),
        lambda line: ~line.rlike(COPYRIGHT_LINE_PATTERN),
    )
    return texts.select(key, transform(lines, canonicalize_line).alias("lines"))


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(lines, ""), " ")
