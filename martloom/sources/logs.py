"""Parse the loaders' text logs into tables of loads, errors and builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, regexp_extract

from martloom.functions.text import TIMESTAMP_SECOND_PATTERN

LOAD_KEY = ["loaded_at", "file_name", "table_name", "row_count"]

LINE_PREFIX_PATTERN = rf"(?s)\A\[({TIMESTAMP_SECOND_PATTERN}(?:\.[0-9]{{6}})?)\] "

# [2026-03-02T06:00:07.120000] INGESTED file=Stock Count.parquet table=raw_stock_count rows=812
LOAD_LINE_PATTERN = (
    LINE_PREFIX_PATTERN + r"INGESTED file=(.+) table=([^ ]+) rows=([0-9]{1,18})\z"
)

# [2026-03-02T06:07:55] BUILD finished models=7 failed=0
EVENT_LINE_PATTERN = LINE_PREFIX_PATTERN + r"((?:ERROR|BUILD) .*)"
BUILD_MESSAGE_PATTERN = r"\ABUILD finished models=[0-9]+ failed=([0-9]{1,18})\z"


def parse_load_logs(log_lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column into deduplicated loads, with each load's occurrence count in ``copies``.

    Archived logs contain duplicate lines. Other messages, truncated lines and invalid timestamps are ignored.
    """
    timestamp, file_name, table_name, row_count = (
        regexp_extract("line", LOAD_LINE_PATTERN, group) for group in range(1, 5)
    )
    parsed_df = log_lines.filter(col("line").contains("] INGESTED file=")).select(
        timestamp.try_cast("timestamp_ntz").alias("loaded_at"),
        file_name.alias("file_name"),
        table_name.alias("table_name"),
        row_count.try_cast("bigint").alias("row_count"),
    )
    loads = parsed_df.filter(col("loaded_at").isNotNull())
    return loads.groupBy(*LOAD_KEY).agg(count("*").alias("copies"))


def parse_event_logs(log_lines: DataFrame) -> DataFrame:
    """Parse distinct error and build events into ``logged_at``, ``message`` and, for builds, ``failed_models``."""
    timestamp, message = (
        regexp_extract("line", EVENT_LINE_PATTERN, group) for group in (1, 2)
    )
    events = log_lines.select(
        timestamp.try_cast("timestamp_ntz").alias("logged_at"), message.alias("message")
    )
    failed_models = regexp_extract("message", BUILD_MESSAGE_PATTERN, 1).try_cast(
        "bigint"
    )
    return (
        events.filter(col("logged_at").isNotNull())
        .distinct()
        .withColumn("failed_models", failed_models)
    )
