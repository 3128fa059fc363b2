"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from martloom.functions import (
    bands,
    json_text,
    labels,
    numbers,
    temporal,
    text,
    weather,
)
from martloom.session import create_small_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(function, data_type, cases):
        inputs = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        results = [row[0] for row in inputs.select(function(col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_round_half_away_from_zero_uses_binary_value(check):
    cases = {
        1.005: 1.0,
        0.285: 0.28,
        0.125: 0.13,
        -0.125: -0.13,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numbers.round_half_away(value, 2), "double", cases)


def test_rounding_never_returns_negative_zero(check):
    check(
        lambda value: numbers.round_half_away(value, 1).cast("string"),
        "double",
        {-0.04: "0.0"},
    )


def test_exact_ratio_rounds_half_up(check):
    check(
        lambda n: numbers.exact_ratio(lit(23), n, 1),
        "bigint",
        {20: 1.2, 3: 7.7, 0: 0.0},
    )


@pytest.mark.parametrize(
    ("band", "cases"),
    [
        (
            bands.temperature_category,
            {
                -0.1: "freezing",
                0: "cold",
                10: "mild",
                20: "warm",
                30: "hot",
                None: "hot",
            },
        ),
        (
            bands.precipitation_category,
            {
                0: "dry",
                2: "light_precipitation",
                10: "moderate_precipitation",
                None: "dry",
            },
        ),
        (
            bands.wind_category,
            {
                4.9: "calm",
                5: "light",
                20: "moderate",
                40: "strong",
                None: "very_strong",
            },
        ),
        (
            bands.precipitation_intensity,
            {0: "none", 5: "low", 5.1: "high", None: "none"},
        ),
        (bands.comfort_zone, {70: "Good", 30: "Moderate", 29.9: "Poor", None: "Poor"}),
        (
            bands.delay_category,
            {2: "on_time", 5: "slight_delay", 6: "significant_delay", None: None},
        ),
        (
            bands.time_of_day,
            {5: "night", 6: "morning_rush", 14: "midday", 18: "evening_rush"},
        ),
        (
            bands.customer_segment,
            {None: "No Orders", 0: "VIP", 1: "New", 5: "Regular", 6: "VIP"},
        ),
    ],
)
def test_band_boundaries(check, band, cases):
    check(band, "double", cases)


def test_comfort_score_is_not_clamped(check):
    cases = {-0.8: 40.8, 45.0: 109.5, -40.0: -18.0, None: None}
    check(
        lambda mean_temp: weather.comfort_score(mean_temp, lit(0.2), lit(23.4)),
        "double",
        cases,
    )


def test_week_starts_on_sunday(check):
    check(
        temporal.day_of_week,
        "date",
        {date(2026, 1, 25): 0, date(2026, 1, 24): 6, None: None},
    )
    check(
        temporal.is_weekend,
        "date",
        {date(2026, 1, 25): True, date(2024, 2, 29): False, None: False},
    )


def test_ntz_timestamps_ignore_daylight_saving(check):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30)
    start = temporal.timestamp_ntz_literal(datetime(2026, 3, 8, 1, 59, 30))
    check(
        lambda end: temporal.minutes_between(start, end),
        "timestamp_ntz",
        {new_york_dst_gap: 30.5},
    )
    instants = {
        new_york_dst_gap: "2026-03-08T02:30:00Z",
        datetime(2026, 3, 8, 2, 30, 0, 120000): "2026-03-08T02:30:00.120000Z",
    }
    check(temporal.format_utc_instant, "timestamp_ntz", instants)
    check(
        temporal.parse_utc_instant,
        "string",
        {value: key for key, value in instants.items()},
    )


def test_date_parsing_is_strict(check):
    invalid = [
        "2026-3-4",
        "2026-03-04T00:00",
        " 2026-03-04",
        "2026-03-04\n",
        "2026-02-30",
        "0000-01-01",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    check(lambda value: text.parse_as(value, "date"), "string", cases)


def test_lower_case_follows_unicode_in_any_locale(spark, check):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        check(
            text.lower_case,
            "string",
            {" ÅSA.I@Example.COM": " åsa.i@example.com", "": ""},
        )
        check(text.lower_case, "string", {"İZ.ΟΔΟΣ": "iz.οδοσ", None: None})
    finally:
        locale.setDefault(original_locale)


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (labels.money_label, {"1234.5": "$1,234.50", "-3": "$-3.00", "0": "$0.00"}),
        (
            labels.short_money_label,
            {"1234.5": "$1,234.5", "-20": "$-20", "0.05": "$0.05", "0": "—"},
        ),
        (
            labels.thousands_label,
            {"1250": "$1.3k", "49.99": "$0.0k", "1234567": "$1234.6k"},
        ),
        (labels.percent_label, {"12": "12.0%", "0.25": "0.3%"}),
    ],
)
def test_amount_labels(check, label, cases):
    check(
        label,
        "decimal(38,2)",
        {Decimal(amount): expected for amount, expected in cases.items()},
    )


def test_size_labels_round_half_to_even(check):
    cases = {
        0: "0 bytes",
        1023: "1,023 bytes",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1229312: "1200.5 KB",
    }
    check(labels.size_label, "bigint", cases)


def test_is_json_requires_single_standard_json_value(check):
    valid = ["null", " 42\n", '"x"', "[]", '{"a": 1, "a": 2}', "[[1], {}]"]
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        "{} x",
        "{}\n{}",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
    ]
    cases = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys([*invalid, '"a\tb"', '"cut'], False),
    }
    check(json_text.is_json, "string", cases)


def test_json_elements_preserves_string_quotes(check):
    cases = {
        '[{"a": ["b"]}, "{}", 1, null]': ['{"a":["b"]}', '"{}"', "1", None],
        "[]": [],
    }
    check(json_text.json_elements, "string", cases)


def test_nest_json_returns_single_line_and_preserves_precision(spark):
    payload = '{\n  "n": 1.10000000000000000001,\r\n  "s": "a\\n  b"\n}'
    nested = json_text.nest_json(struct(lit("}").alias("url")), "data", lit(payload))
    line = spark.range(1).select(nested).first()[0]
    assert "\n" not in line
    parse_options = {"parse_float": Decimal}
    assert json.loads(line, **parse_options) == {
        "url": "}",
        "data": json.loads(payload, **parse_options),
    }
