"""A Bloom filter over a table's keys, using built-in functions, that lets most texts skip a shuffle join.

The filter is a table of bitmaps. A single hash of a key selects a bitmap and a few bits in it, so a key
takes at most two bytes, compared with over a hundred for a broadcast row. False positives are possible,
but false negatives are not.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from martloom.session import materialize

# Spark's bitmaps have 2 ** 15 bits.
BIT_INDEX_BITS = 15
BITMAP_BITS = 1 << BIT_INDEX_BITS
NUM_PROBES = 3

# These sizes give false positive rates of about 25% and 0.5%, respectively.
MIN_BITS_PER_KEY, MAX_BITS_PER_KEY = 3, 16


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in the materialized ``lookup_df`` and the rest.

    At most ``max_bytes`` are broadcast. All rows are candidates if that is too small for a useful
    filter, or if the key columns have different types and therefore different hashes.
    """
    max_bitmaps = 8 * max_bytes // BITMAP_BITS
    same_type = dict(df.dtypes)[key] == dict(lookup_df.dtypes)[key]
    if not (
        max_bitmaps
        and same_type
        and (num_keys := lookup_df.count()) * MIN_BITS_PER_KEY
        <= max_bitmaps * BITMAP_BITS
    ):
        return df, df.limit(0)
    num_bitmaps = min(
        max_bitmaps, math.ceil((num_keys + 1) * MAX_BITS_PER_KEY / BITMAP_BITS)
    )
    hash_col, bitmap_id_col, bitmap_col = (
        f"{key}_{suffix}" for suffix in ("hash", "number", "bitmap")
    )
    bitmap_id = shiftrightunsigned(hash_col, NUM_PROBES * BIT_INDEX_BITS) % num_bitmaps
    positions = [
        shiftright(hash_col, probe * BIT_INDEX_BITS).bitwiseAND(BITMAP_BITS - 1)
        for probe in range(NUM_PROBES)
    ]
    bitmaps = materialize(
        lookup_df.select(xxhash64(key).alias(hash_col))
        .withColumn(bitmap_id_col, bitmap_id)
        .repartition(bitmap_id_col)
        .select(bitmap_id_col, explode(array(*positions)).alias("place"))
        .groupBy(bitmap_id_col)
        .agg(bitmap_construct_agg("place").alias(bitmap_col))
    )
    probed = df.withColumn(hash_col, xxhash64(key)).join(
        broadcast(bitmaps), bitmap_id == col(bitmap_id_col), "left"
    )
    may_match = reduce(
        operator.and_,
        [_is_bit_set(col(bitmap_col), position) for position in positions],
    ).eqNullSafe(True)
    candidates, unmatched = (
        probed.filter(cond).drop(hash_col, bitmap_id_col, bitmap_col)
        for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, (shiftright(position, 3) + 1).cast("int"), 1)
    return (
        bit_get(
            conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
        )
        == 1
    )
