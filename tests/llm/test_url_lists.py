"""Test that captures are screened against the URL list as of their fetch time. All URLs are fictional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from martloom.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from martloom.session import create_small_dataframe
from tests.support import assert_rows_equal


def day_to_timestamp(day_offset: float | None) -> datetime | None:
    return (
        None
        if day_offset is None
        else datetime(2025, 1, 1) + timedelta(days=day_offset)
    )


def intervals_of(spark, entries):
    rows = [
        (pattern, action, "test", day_to_timestamp(day))
        for pattern, action, day in entries
    ]
    return build_validity_intervals(
        create_small_dataframe(
            spark,
            rows,
            "pattern string, action string, category string, listed_at timestamp_ntz",
        )
    )


def run_capture_screening(spark, entries, captures):
    rows = [(url, day_to_timestamp(day), "stale", 7) for url, day in captures]
    captures_df = create_small_dataframe(
        spark, rows, "url string, fetched_at timestamp_ntz, blocked string, capture int"
    )
    return flag_blocked_captures(captures_df, intervals_of(spark, entries))


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("Bad.Example.", "block", 10),
        ("bad.example", "block", 10),
        ("bad.example", "remove", 10),
        ("bad.example", "remove", 20),
        ("bad.example/docs/", "allow", 15),
        ("[::1]", "block", 0),
        *[
            (None, "block", 1),
            ("/", "block", 1),
            ("ok.example", "shrug", 1),
            ("ok.example", "block", None),
        ],
    ]
    cases = [
        ("https://bad.example/", 9.999, False, None),
        ("https://bad.example/", 10, True, "bad.example"),
        ("https://bad.example/", 10, True, "bad.example"),
        ("HTTP://me@WWW.BAD.example:8080/a?b#c", 19, True, "bad.example"),
        ("https://bad.example/", 20, False, None),
        ("https://bad.example/docs/1", 14, True, "bad.example"),
        ("https://m.bad.example//docs/1", 15, False, "bad.example/docs"),
        ("https://bad.example/docs2", 15, True, "bad.example"),
        ("https://notbad.example/bad.example?bad.example", 15, False, None),
        ("https://bad.example@ok.example", 15, False, None),
        (f"{'a.' * 3000}bad.example{'/b' * 3000}", 15, True, "bad.example"),
        ("http://[::1]:80/", 9000, True, "[::1]"),
        *[
            (None, 15, False, None),
            ("", 15, False, None),
            ("bad.example", None, False, None),
        ],
    ]
    result_df = run_capture_screening(spark, entries, [case[:2] for case in cases])
    expected = [
        (url, day_to_timestamp(day), 7, *verdict) for url, day, *verdict in cases
    ]
    assert_rows_equal(
        result_df.select("url", "fetched_at", "capture", "blocked", "pattern"), expected
    )


def test_screening_with_frequent_updates_matches_history_replay(spark, as_if_large):
    rng = random.Random(3)
    patterns = ["site.example", "site.example/a", "m.site.example"]
    entries = [
        (rng.choices(patterns, [8, 1, 1])[0], rng.choice(ACTIONS), rng.randrange(200))
        for _ in range(300)
    ]
    match_counts = {
        "site.example": 1,
        "site.example/a/b": 2,
        "m.site.example/a": 3,
        "else.example": 0,
    }
    captures = [
        (rng.choice(list(match_counts)), rng.randrange(-10, 420) / 2)
        for _ in range(600)
    ]

    def is_blocked(url: str, day: float) -> bool:
        history = sorted(
            entries, key=lambda entry: (entry[2], -ACTIONS.index(entry[1]))
        )
        state = {
            pattern: action
            for pattern, action, listed_day in history
            if listed_day <= day
        }
        active_actions = [
            state[pattern]
            for pattern in patterns[: match_counts[url]]
            if state.get(pattern, "remove") != "remove"
        ]
        return active_actions[-1:] == ["block"]

    expected = [
        (url, day_to_timestamp(day), is_blocked(url, day)) for url, day in captures
    ]
    assert_rows_equal(
        run_capture_screening(spark, entries, captures).select(
            "url", "fetched_at", "blocked"
        ),
        expected,
    )


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    assert_rows_equal(
        run_capture_screening(spark, [], [("a.example", 1)]).select("blocked"),
        [(False,)],
    )
    assert run_capture_screening(spark, [("a.example", "block", 1)], []).isEmpty()
