"""Near-duplicate filtering, so that repeated text counts only once in corpus statistics.

Each text gets several MinHash fingerprints over its word shingles. Near-duplicates share most of their
fingerprints, so a single aggregation by fingerprint finds them. No pairwise comparison is needed, and
common fingerprints are partially aggregated before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode

from martloom.llm import kernels
from martloom.llm.documents import document_key, text_or_empty
from martloom.llm.memory import limit_arrow_batch_size

SHINGLE_WIDTH = 5
NUM_FINGERPRINTS = 16


def text_fingerprints(text: Column, count: int) -> Column:
    """Return ``count`` MinHash fingerprints, or an empty array if the text has no words. Ignores ASCII case."""
    multipliers = kernels.mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

    def fingerprint_slice(texts: pa.Array) -> pa.Array:
        shingles, offsets = kernels.shingle_hashes(
            kernels.word_hashes(pc.ascii_lower(texts)), SHINGLE_WIDTH
        )
        has_words = np.diff(offsets) > 0
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1][has_words])
            for multiplier in multipliers
        ]
        fingerprints = np.column_stack(min_hashes).ravel().view(np.int64)
        return pa.ListArray.from_arrays(
            kernels.sizes_to_offsets(has_words * count), fingerprints
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                fingerprint_slice(texts[batch_slice])
                for batch_slice in kernels.iter_batch_slices(texts)
            ]
        )

    return arrow_udf(fingerprint_batch, "array<bigint>")(text)


def find_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each ``document`` that is the first occurrence, in id order, of more than half of its fingerprints.

    Excluded documents largely duplicate earlier ones or have no words. Null ids sort first here.
    """
    # Explode the expression directly: for a named column, Spark first filters out empty arrays. That would run the UDF
    # twice, in two Python workers per task, and the extra workers would stay alive and hold memory in all later jobs.
    return (
        limit_arrow_batch_size(documents)
        .select(document_key().alias("document"), "text")
        .select(
            "document",
            explode(text_fingerprints(text_or_empty(), NUM_FINGERPRINTS)).alias("mark"),
        )
        .groupBy("mark")
        .agg(F.min("document").alias("document"))
        .groupBy("document")
        .count()
        .filter(2 * col("count") > NUM_FINGERPRINTS)
        .select("document")
    )
