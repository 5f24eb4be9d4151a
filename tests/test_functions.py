"""Test column expressions on boundary values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.functions import durations, periods
from haulhouse.functions.age_bands import CLOSED_BANDS, age_band
from haulhouse.functions.text import normalize_spelling, strip_numeric_suffix


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def timestamp_lit(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    "start, end, years, days, hours, seconds",
    [
        ("2020-12-31 23:59", "2021-01-01 00:01", 1, 1, 1, 120),
        ("2021-01-01 00:01", "2020-12-31 23:59", -1, -1, -1, -120),
        ("2021-01-01 10:00", "2021-01-01 10:59:59.9", 0, 0, 0, 3599),
        ("2021-03-14 02:30", "2021-03-14 05:30", 0, 0, 3, 10800),
    ],
)
def test_time_differences_count_boundaries_in_local_time(
    evaluate, start, end, years, days, hours, seconds
):
    diff_funcs = (
        durations.years_crossed,
        durations.days_crossed,
        durations.hours_crossed,
        durations.elapsed_seconds,
    )
    assert evaluate(
        *(func(timestamp_lit(start), timestamp_lit(end)) for func in diff_funcs)
    ) == [years, days, hours, seconds]


def test_time_buckets_have_equal_width_before_and_after_epoch(evaluate):
    times = [
        "1969-12-31 22:59:59.9",
        "1969-12-31 23:00",
        "1969-12-31 23:59:59.9",
        "1970-01-01",
        "1970-01-01 01:00",
    ]
    assert evaluate(
        *(durations.time_bucket(timestamp_lit(time), 1) for time in times)
    ) == [-2, -1, -1, 0, 1]


@pytest.mark.parametrize(
    "time, label, first, last",
    [
        ("2024-04-30 23:59", "1Q", date(2024, 1, 1), date(2024, 4, 30)),
        ("2024-05-01 00:00", "2Q", date(2024, 5, 1), date(2024, 8, 31)),
        ("2024-12-31 12:00", "3Q", date(2024, 9, 1), date(2024, 12, 31)),
    ],
)
def test_periods_span_four_months(evaluate, time, label, first, last):
    period_funcs = (
        periods.period_year,
        periods.period_label,
        periods.period_start,
        periods.period_end,
    )
    assert evaluate(
        *(func(periods.period_of(timestamp_lit(time))) for func in period_funcs)
    ) == [2024, label, first, last]


def test_age_bands(evaluate):
    ages = [F.lit(age) for age in (17, 18, 30, 31, 50, 51)]
    closed_band_labels = ["18-30", "18-30", "31-50", "31-50"]
    assert evaluate(*map(age_band, ages)) == [
        "under 18",
        *closed_band_labels,
        "over 50",
    ]
    assert evaluate(*(age_band(age, CLOSED_BANDS) for age in ages)) == [
        None,
        *closed_band_labels,
        None,
    ]


def test_strip_numeric_suffix_removes_at_most_one_character(evaluate):
    cases = {
        "Oil": "Oil",
        "Oil1": "Oil",
        "Oil12": "Oil1",
        "Oil 1": "Oil ",
        "Oil.": "Oil",
        "$": "",
        "Oil1\n": "Oil1\n",
    }
    assert evaluate(*(strip_numeric_suffix(F.lit(name)) for name in cases)) == list(
        cases.values()
    )


def test_normalize_spelling_preserves_accents_leading_spaces_and_tabs(evaluate):
    assert evaluate(
        *(normalize_spelling(F.lit(text)) for text in ("ÑU  ", " Á", "A\t"))
    ) == ["ñu", " á", "a\t"]
