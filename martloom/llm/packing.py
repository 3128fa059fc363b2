"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. The chunks are hash-partitioned into groups of bounded
size, and each group is packed independently by first-fit decreasing (Johnson, 1973). With thousands of
chunks per group, this needs barely more padding than packing all chunks together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from martloom.llm.documents import text_or_empty
from martloom.llm.tokens import TOKEN_ID_DTYPE

GROUP_DOCUMENTS = 8192
GROUP_TEXT_BYTES = 8 << 20


def estimate_group_count(documents: DataFrame) -> int:
    """Return the number of groups needed to keep the average group within ``GROUP_DOCUMENTS`` and ``GROUP_TEXT_BYTES``."""
    num_rows, total_bytes = documents.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    return max(
        1,
        math.ceil(num_rows / GROUP_DOCUMENTS),
        math.ceil((total_bytes or 0) / GROUP_TEXT_BYTES),
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, num_groups: int, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, starting at 0 with no gaps.

    ``chunks`` is the output of ``tokenize_and_chunk``, with none longer than ``capacity``. Their ``ids`` may be
    omitted or replaced by a digest; input columns are passed through. Groups are assigned by a hash of all
    columns, so neither a huge document nor a shared id causes skew. The columns also break ties, so the
    result is deterministic for the same chunks and seed. Duplicate chunks are all packed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    columns = chunks.columns
    sort_keys = [
        ("length", "descending"),
        *[(column, "ascending") for column in columns if column != "length"],
    ]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.select(columns).sort_by(sort_keys)
        bins, offsets = first_fit(group["length"].to_numpy().tolist(), capacity)
        sequence_ids = bins * num_groups + key[0].as_py()
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType([*chunks.schema.fields])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    bucketed = chunks.withColumn(
        "_group", pmod(xxhash64(lit(seed), *columns), lit(num_groups))
    )
    return bucketed.groupBy("_group").applyInArrow(pack_group, schema.toNullable())


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in the given order, to the first bin it fits in; return the bins and offsets.

    The leaves of a tournament tree hold each bin's remaining capacity, and each internal node holds the maximum
    of its children. A top-down pass finds the first bin that fits, and a bottom-up pass updates the tree.
    """
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[index], offsets[index] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to ``capacity``, and the ordered ``doc_ids`` and
    ``lengths`` of its chunks, which a trainer uses to mask cross-document attention."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
