"""Benchmark contamination detection for training documents, using only built-in Spark functions.

A document contains a benchmark item if it has most of the item's word shingles. Jaccard similarity
is near zero for long documents, so containment is used instead:

1. Items are bucketed by size, in powers of two. Each gets a bottom-k MinHash sketch, with ``k`` set by
   its bucket: two more than the number of missing shingles allowed for the bucket's largest item.
2. A document's sketch is all its shingle hashes up to the maximum hash in any item sketch, so it grows
   with the document. Document and item sketches are joined on the hash.
3. A pair is a candidate if the document is long enough for the item and the number of missing sketch
   hashes is within the item's allowance. Every contaminated pair passes, so there are no false negatives.
4. Candidates are verified by exact containment, comparing shingles as strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    struct,
    xxhash64,
)

from martloom.llm.documents import (
    digest,
    document_key,
    join_on_expression,
    join_materialized,
    text_or_empty,
    exclude_documents,
)
from martloom.operators.joins import lookup_join
from martloom.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
EXTRA_SKETCH_HASHES = 2


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``(document, item_id, containment)`` wherever a document contains at least the fraction
    ``threshold`` of the distinct ``width``-word shingles of an ``(item_id, text)`` row of ``benchmark``.

    Words are lowercased runs of letters and digits. An item shorter than a shingle is matched as a single
    phrase, and an item with no words never matches. Items with the same word sequence are deduplicated,
    keeping the lowest id.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    item_shingles = materialize(_build_item_shingles(benchmark, threshold, width))
    sketches = materialize(_build_sketches(item_shingles, threshold))
    widths, max_hash = sketches.agg(collect_set("width"), F.max("hash")).first()
    widths = sorted(widths) or [width]
    texts = documents.select(document_key().alias("document"), "text")

    hashes = _explode_shingles(texts, widths).select(
        "document", "n_words", xxhash64("shingle").alias("hash")
    )
    candidates = materialize(
        join_materialized(
            hashes.filter(col("hash") <= lit(max_hash)), sketches, "hash", "inner"
        )
        .filter(col("n_words") >= col("needed") + col("width") - 1)
        .groupBy("document", "item", "required_hits")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= col("required_hits"))
        .select("document", "item")
    )

    candidate_docs = join_on_expression(
        texts, col("document"), candidates.select("document").distinct(), "semi"
    )
    doc_shingles = _explode_shingles(candidate_docs, widths).select(
        "document", "shingle"
    )
    extra_bytes = octet_length("shingle")
    matches = join_materialized(
        doc_shingles,
        item_shingles.select("shingle").distinct(),
        "shingle",
        "semi",
        extra_bytes,
    )
    return (
        join_materialized(candidates, item_shingles, "item", "inner", extra_bytes)
        .join(matches.distinct(), ["document", "shingle"], "semi")
        .groupBy("document", "item", "item_id", "size", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select(
            "document", "item_id", (col("count") / col("size")).alias("containment")
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and match count ``n_items``, with the ``item_id`` and
    ``containment`` of its best match (ties go to the lowest id; null and 0 if nothing matches).
    """
    top_id = F.min(struct(-col("containment"), isnull("item_id"), "item_id")).item_id
    leaks = find_leaks(documents, benchmark, threshold, width).groupBy("document")
    summary = leaks.agg(
        count("*").alias("n_items"),
        top_id.alias("item_id"),
        F.max("containment").alias("containment"),
    )
    return join_on_expression(
        documents.select("doc_id", "text"), document_key(), materialize(summary), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the rows of ``documents`` that contain no benchmark item."""
    return exclude_documents(
        documents, find_leaks(documents, benchmark, threshold, width)
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace ``text`` with ``n_words`` and one ``shingle`` row per width and word position (``place``). Shingles
    near the end have fewer words. Zipping shifted arrays keeps the cost linear in the text length.
    """
    field_names = [f"word_{offset}" for offset in range(max(widths))]
    shifted = [
        F.slice("words", offset + 1, size("words"))
        for offset in range(len(field_names))
    ]
    passthrough_cols = [name for name in texts.columns if name != "text"]
    zipped = arrays_zip(
        *[column.alias(name) for column, name in zip(shifted, field_names)]
    )
    shingles = [
        concat_ws(" ", *[col("run")[name] for name in field_names[:width]])
        for width in widths
    ]
    return (
        texts.select(*passthrough_cols, _words().alias("words"))
        .select(*passthrough_cols, "words", size("words").alias("n_words"))
        .select(*passthrough_cols, "n_words", posexplode(zipped).alias("place", "run"))
        .select(
            *passthrough_cols,
            "n_words",
            "place",
            explode(array(*shingles)).alias("shingle"),
        )
    )


def _min_required_matches(num_shingles: Column, threshold: float) -> Column:
    """Return the minimum shingle count that meets the threshold. Rounding first guards against
    floating-point error, so that 0.8 * 15 cannot exceed 12."""
    return ceil(F.round(num_shingles * threshold, 6))


def _build_item_shingles(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each distinct ``item``'s distinct shingles, their count (``size``) and the matches ``needed``."""
    items = benchmark.groupBy(digest(array_join(_words(), " ")).alias("item")).agg(
        F.min("item_id").alias("item_id"), F.min("text").alias("text")
    )
    return (
        _explode_shingles(items, [width])
        .filter((col("place") == 0) | (col("place") + width <= col("n_words")))
        .select(
            "item", "item_id", least("n_words", lit(width)).alias("width"), "shingle"
        )
        .repartition("item")
        .distinct()
        .withColumn("size", count("*").over(Window.partitionBy("item")))
        .withColumn("needed", _min_required_matches(col("size"), threshold))
    )


def _build_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Build each item's bottom-k sketch. Shingles shared by several items rank last; otherwise a benchmark's
    boilerplate phrase would make all its items candidates for every document containing that phrase.
    """
    shingle_counts = item_shingles.groupBy("shingle").agg(count("*").alias("items"))
    bucket_max_size = F.pow(2, length(F.bin("size"))).cast("bigint") - 1
    k = least(
        "size",
        bucket_max_size
        - _min_required_matches(bucket_max_size, threshold)
        + EXTRA_SKETCH_HASHES,
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("items", "hash"))
    return (
        lookup_join(item_shingles, shingle_counts, ["shingle"], "inner")
        .withColumn("hash", xxhash64("shingle"))
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select(
            "hash",
            "item",
            "width",
            "needed",
            (k - col("size") + col("needed")).alias("required_hits"),
        )
    )
