"""Limit the memory usage of Python workers, which share executor memory with the JVM."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_ARROW_BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``MAX_ARROW_BATCH_BYTES`` and return ``df`` unchanged.

    The JVM and Python hold several copies of each batch, 64 MB by default. The limit does not affect results.
    """
    spark = df.sparkSession
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > MAX_ARROW_BATCH_BYTES
    ):
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", MAX_ARROW_BATCH_BYTES
        )
    return df


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
