"""Document keys, and join helpers that avoid shuffling document text.

Operators compute their results on narrow tables that carry the ``document`` key instead of the text.
The results are then joined back: by broadcast if their measured size allows, and otherwise by shuffling
only the rows that pass a pre-filter built from the result keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from martloom.llm.key_filter import split_by_keys
from martloom.operators.joins import salted_join
from martloom.session import materialize

# Broadcasting avoids shuffling the corpus, which justifies exceeding Spark's default threshold of 10 MB.
MAX_BROADCAST_BYTES = 64 << 20
NARROW_ROW_BYTES = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash. 64 bits would collide among a trillion lines."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Return the ``(doc_id, digest)`` key of a document. The struct is never null, so null ids match in joins."""
    return struct("doc_id", digest(text_or_empty()).alias("digest"))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def is_broadcastable(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Return whether a materialized DataFrame fits the broadcast threshold, estimating each row as
    ``NARROW_ROW_BYTES + extra_bytes``."""
    threshold = _get_broadcast_threshold(df)
    size = F.sum(lit(extra_bytes).cast("bigint") + NARROW_ROW_BYTES)
    return threshold > 0 and (df.agg(size).first()[0] or 0) <= threshold


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join to a materialized ``lookup_df``, broadcasting it if ``is_broadcastable`` and salting hot keys otherwise."""
    if is_broadcastable(lookup_df, extra_bytes):
        return df.join(broadcast(lookup_df), key, how)
    return _shuffle_join(df, lookup_df, key, how)


def join_on_expression(
    df: DataFrame,
    key_expr: Column,
    lookup_df: DataFrame,
    how: str,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join like ``join_materialized``, matching ``key_expr`` against the first column of ``lookup_df``.

    Intended for a wide ``df`` that is cheaper to scan twice than to shuffle: rows that cannot match
    bypass the shuffle.
    """
    key = temp_column_name()
    df = df.withColumn(key, key_expr)
    keyed_lookup = lookup_df.withColumnRenamed(lookup_df.columns[0], key)
    if is_broadcastable(lookup_df, extra_bytes):
        return df.join(broadcast(keyed_lookup), key, how).drop(key)
    candidates, unmatched = split_by_keys(
        df, keyed_lookup, key, _get_broadcast_threshold(lookup_df)
    )
    joined = _shuffle_join(candidates, keyed_lookup, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    ).drop(key)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is not in ``excluded.document``, unchanged."""
    return join_on_expression(
        documents,
        document_key(),
        materialize(excluded.select("document").distinct()),
        "anti",
    )


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Return one ``(digest, text)`` row per distinct text. Only texts that may be duplicates are shuffled."""
    texts = documents.select(
        digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    duplicate_keys = materialize(
        texts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if not is_broadcastable(duplicate_keys):
        candidates, unique = split_by_keys(
            texts, duplicate_keys, "digest", _get_broadcast_threshold(duplicate_keys)
        )
        return unique.unionByName(candidates.dropDuplicates(["digest"]))
    unique, duplicates = (
        texts.join(broadcast(duplicate_keys), "digest", how) for how in ("anti", "semi")
    )
    # Materializing and re-reading the few deduplicated rows compacts them into well-filled partitions.
    return unique.unionByName(materialize(duplicates.dropDuplicates(["digest"])))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, undoing a group-by count. Exploding in two stages keeps arrays small."""
    block_size = 1 << 16
    blocks = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, lit(block_size)))
    )
    rows_in_block = least(col(count_col) - col("_done"), lit(block_size))
    return blocks.withColumn("_copy", explode(sequence(lit(1), rows_in_block))).drop(
        "_done", "_copy", count_col
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    """Return ``MAX_BROADCAST_BYTES``, or 0 if the session has automatic broadcast joins disabled."""
    is_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return 0 if is_disabled else MAX_BROADCAST_BYTES


def _shuffle_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    return salted_join(
        df,
        lookup_df,
        [key],
        how,
        [name for name in ("doc_id", "url") if name in df.columns],
    )
