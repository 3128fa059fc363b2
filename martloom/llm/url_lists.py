"""Point-in-time matching of web captures against URL blocklists and allowlists.

A list is a change log of timestamped entries. Each entry is valid until the next one for the same pattern,
which defines a validity interval, and an as-of join finds the intervals that cover a capture's fetch time.
A capture is not blocked by an entry that was added after the fetch or removed before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from martloom.functions.temporal import EPOCH, timestamp_ntz_literal, seconds_between
from martloom.llm.documents import join_on_expression, join_materialized
from martloom.operators.sequences import with_previous_row
from martloom.operators.versions import first_per_key
from martloom.session import materialize

# In order of precedence for entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
VERDICT_COLUMNS = ("blocked", "pattern", "category", "valid_from", "valid_to")
INTERVALS_PER_TIME_BUCKET = 8

# An optional scheme and user, the host, an optional port, and the path up to any query or fragment.
URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``(pattern, action, category, listed_at)`` to ``(pattern, action, category, valid_from, valid_to)``.

    A pattern is a host with an optional path, and also matches subdomains and subpaths. Intervals are
    half-open, ``[valid_from, valid_to)``, with a null ``valid_to`` while active. ``remove`` closes an interval
    without opening one. Entries are deduplicated, and those lacking a host, a timestamp or one of the
    ``ACTIONS`` are dropped.
    """
    labels, segments = _split_url(col("pattern"))
    action_rank = array_position(lit(list(ACTIONS)), col("action"))
    valid_entries = entries.filter(
        (size(labels) > 0) & (action_rank > 0) & col("listed_at").isNotNull()
    ).select(
        _build_pattern(labels, segments).alias("pattern"),
        "action",
        "category",
        col("listed_at").cast("timestamp_ntz").alias("valid_from"),
    )
    changes = first_per_key(
        valid_entries,
        ["pattern", "valid_from"],
        [action_rank, asc_nulls_last("category")],
    )
    changes_with_age = changes.withColumn(
        "age", -_epoch_microseconds(col("valid_from"))
    )
    return (
        with_previous_row(changes_with_age, ["pattern"], ["age"], ["valid_from"])
        .filter(col("action") != "remove")
        .select(
            "pattern",
            "action",
            "category",
            "valid_from",
            col("previous.valid_from").alias("valid_to"),
        )
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match ``captures`` by ``url`` and ``fetched_at``, adding ``blocked`` and the matched interval's
    ``pattern``, ``category``, ``valid_from`` and ``valid_to``. Existing columns with those names are replaced.

    The most specific active pattern (longest host, then longest path) takes precedence, so a path can be
    allowed on a blocked site. Case, scheme, port, query and fragment are ignored. Captures with no matching
    interval, no host or no timestamp are not blocked. All input rows are preserved.
    """
    captures = captures.drop(*VERDICT_COLUMNS)
    intervals = materialize(intervals)
    time_buckets = materialize(_build_time_buckets(intervals))
    capture_key = struct("url", col("fetched_at").cast("timestamp_ntz").alias("time"))
    fetched_at = col("capture.time")
    text_bytes = octet_length(concat_ws("", "pattern", "category"))

    candidates = _with_candidate_patterns(
        captures.select(capture_key.alias("capture")).filter(fetched_at.isNotNull()),
        intervals,
    )
    pattern_matches = join_materialized(
        candidates, time_buckets, "pattern", "inner", octet_length("pattern")
    )
    active_matches = join_materialized(
        pattern_matches.select(
            "capture", "specificity", _time_bucket_key(_time_bucket_index(fetched_at))
        ),
        materialize(_explode_by_time_bucket(intervals, time_buckets)),
        "era",
        "inner",
        text_bytes,
    ).filter(
        (col("valid_from") <= fetched_at)
        & (col("valid_to").isNull() | (fetched_at < col("valid_to")))
    )
    best_matches = first_per_key(
        active_matches, ["capture"], [desc("specificity")]
    ).select(
        "capture", (col("action") == "block").alias("blocked"), *VERDICT_COLUMNS[1:]
    )
    flagged_df = join_on_expression(
        captures,
        capture_key,
        materialize(best_matches),
        "left",
        text_bytes + octet_length("capture.url"),
    )
    return flagged_df.withColumn("blocked", coalesce("blocked", lit(False)))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (regexp_extract(lower(url), URL_PATTERN, group) for group in (1, 2))
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _with_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into every ``pattern`` that could match it, in increasing ``specificity``. Host
    and path depths are capped at the maximum in ``intervals`` to limit the fan-out of very long URLs.
    """
    max_lengths = intervals.select(
        *[F.max(size(part)) for part in _split_url(col("pattern"))]
    ).first()
    labels, segments = _split_url(col("capture.url"))
    host_lengths = sequence(lit(1), least(size("labels"), lit(max_lengths[0] or 1)))
    path_lengths = sequence(lit(0), least(size("segments"), lit(max_lengths[1] or 0)))

    def build_host_patterns(num_labels: Column) -> Column:
        host = F.slice("labels", -num_labels, num_labels)
        return transform(
            path_lengths,
            lambda depth: _build_pattern(host, F.slice("segments", 1, depth)),
        )

    return (
        captures.withColumns({"labels": labels, "segments": segments})
        .filter(size("labels") > 0)
        .select(
            "capture",
            posexplode(flatten(transform(host_lengths, build_host_patterns))).alias(
                "specificity", "pattern"
            ),
        )
    )


def _build_time_buckets(intervals: DataFrame) -> DataFrame:
    """Split each pattern's history into equal-width time buckets of a few intervals each. Captures join only
    within their bucket, which avoids a join explosion for frequently updated, heavily crawled patterns.
    """
    start = _epoch_microseconds(col("valid_from"))
    num_buckets = ceil(count("*") / INTERVALS_PER_TIME_BUCKET)
    return intervals.groupBy("pattern").agg(
        F.min(start).alias("origin"),
        ((F.max(start) - F.min(start) + 1) / num_buckets).alias("span"),
        num_buckets.alias("eras"),
    )


def _explode_by_time_bucket(intervals: DataFrame, time_buckets: DataFrame) -> DataFrame:
    """Explode each interval into one row per time bucket that it overlaps."""
    last_bucket = when(col("valid_to").isNull(), col("eras") - 1).otherwise(
        _time_bucket_index(col("valid_to"))
    )
    return (
        join_materialized(
            intervals, time_buckets, "pattern", "inner", octet_length("pattern")
        )
        .withColumn(
            "number",
            explode(sequence(_time_bucket_index(col("valid_from")), last_bucket)),
        )
        .select(_time_bucket_key(col("number")), *intervals.columns)
    )


def _time_bucket_index(timestamp: Column) -> Column:
    bucket_index = floor((_epoch_microseconds(timestamp) - col("origin")) / col("span"))
    return greatest(lit(0), least(bucket_index, col("eras") - 1))


def _time_bucket_key(bucket_index: Column) -> Column:
    return struct("pattern", bucket_index.alias("number")).alias("era")


def _epoch_microseconds(timestamp: Column) -> Column:
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )
