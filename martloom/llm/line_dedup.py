"""Remove lines shared by many documents, such as menus, footers and notices.

Documents are processed in batches. A batch's line hashes are anti-joined with the sorted runs of all earlier
batches. Each remaining hash is new, and its owner is the batch's highest ``doc_id`` with that line. Every
occurrence outside the owner is a duplicate. Only the duplicates, which are few, are needed for the removal
step: a line occurs in ``n`` documents if and only if its duplicates occur in ``n - 1``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from martloom.llm.documents import (
    digest,
    document_key,
    join_on_expression,
    join_materialized,
    text_or_empty,
    temp_column_name,
)
from martloom.llm.sorted_runs import SortedRuns
from martloom.operators.nested import union_all
from martloom.session import materialize, new_scratch_path
from martloom.sources.storage import escape_glob

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def deduplicate_lines(
    documents: DataFrame,
    name: str,
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Add a struct column ``name`` with the deduplicated ``text``, the original ``n_lines``, and ``n_dropped``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key of at least ``min_length`` code points that occurs under at least ``min_documents`` distinct ids is
    kept only under the highest id, with all its occurrences there. A null id sorts lowest, and an
    empty text counts as one empty line. The result does not depend on ``batches``.
    """
    spark = documents.sparkSession
    runs = SortedRuns(spark, new_scratch_path(spark, "lines"))
    lines = materialize(hash_lines(documents, min_length))
    duplicates = [
        find_duplicate_lines(runs, i, batch)
        for i, batch in enumerate(_iter_batches_by_id_desc(lines, batches))
    ]
    return remove_duplicate_lines(documents, union_all(duplicates), name, min_documents)


def drop_repeated_lines(documents: DataFrame, **options: int) -> DataFrame:
    """Replace each row's text with the output of ``deduplicate_lines``, updating ``n_chars`` if present."""
    temp_col = temp_column_name()
    result = col(temp_col)
    new_values = {"text": result.text, "n_chars": length(result.text)}
    updates = {
        column: when(result.n_dropped > 0, new_values[column].cast(dtype)).otherwise(
            col(column)
        )
        for column, dtype in documents.dtypes
        if column in new_values
    }
    return (
        deduplicate_lines(documents, temp_col, **options)
        .withColumns(updates)
        .drop(temp_col)
    )


def hash_lines(documents: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``(document, line, hash)`` for each line whose key meets ``min_length``; ``line`` is zero-based."""
    trimmed = btrim(col("content"), lit(string.whitespace))
    key = col("key")
    # Spark's lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = when(length(key) == octet_length(key), lower(key)).otherwise(
        translate(key, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        documents.select(document_key().alias("document"), "text")
        .select(
            "document",
            posexplode(split(text_or_empty(), "\n")).alias("line", "content"),
        )
        .withColumn("key", trimmed)
        .filter(length(key) >= min_length)
        .select("document", "line", digest(lowercased).alias("hash"))
    )


def find_duplicate_lines(
    runs: SortedRuns, batch_id: int, lines: DataFrame
) -> DataFrame:
    """Add a batch of ``hash_lines`` output to the runs and return the lines owned by another id.

    The result is persisted alongside the runs, so replaying a batch returns the same lines without recomputation.
    """
    doc_id = col("document.doc_id").cast("bigint")
    new_hashes = runs.add(
        batch_id, lines.groupBy("hash").agg(F.max(doc_id).alias("owner"))
    )
    owners = new_hashes.select(struct("hash", "owner").alias("claim"))
    duplicates = lines.join(
        owners, struct("hash", doc_id.alias("owner")) == col("claim"), "anti"
    )
    path = runs.once(f"repeats/{batch_id}", duplicates.write.parquet)
    return lines.sparkSession.read.schema(lines.schema).parquet(escape_glob(path))


def remove_duplicate_lines(
    documents: DataFrame,
    duplicates: DataFrame,
    name: str,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove the ``duplicates`` of all batches so far from any subset of their documents; see ``deduplicate_lines``."""
    doc_counts = (
        duplicates.select("hash", "document.doc_id").distinct().groupBy("hash").count()
    )
    frequent_hashes = materialize(
        doc_counts.filter(col("count") + 1 >= min_documents).select("hash")
    )
    lines_to_drop = materialize(
        join_materialized(duplicates, frequent_hashes, "hash", "semi")
        .groupBy("document")
        .agg(collect_set("line").alias(name))
    )
    joined = join_on_expression(
        documents, document_key(), lines_to_drop, "left", 4 * size(name)
    )
    split_text = struct(
        split(text_or_empty(), "\n").alias("lines"),
        coalesce(name, array()).alias("dropped"),
    )
    return joined.withColumn(name, explode(array(split_text))).withColumn(
        name, _build_dedup_result(col(name))
    )


def _build_dedup_result(split_text: Column) -> Column:
    kept_indices = array_except(
        sequence(lit(0), size(split_text.lines) - 1), split_text.dropped
    )
    return struct(
        array_join(transform(kept_indices, lambda i: split_text.lines[i]), "\n").alias(
            "text"
        ),
        size(split_text.lines).cast("bigint").alias("n_lines"),
        size(split_text.dropped).cast("bigint").alias("n_dropped"),
    )


def _iter_batches_by_id_desc(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split ``lines`` into roughly equal batches by id range, yielded in descending order with null ids last."""
    doc_id = col("document.doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.agg(percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or []), reverse=True):
        yield lines.filter(doc_id > boundary)
        lines = lines.filter((doc_id <= boundary) | doc_id.isNull())
    yield lines
