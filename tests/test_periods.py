from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studytide.functions.periods import GRAINS, Calendar, period_bounds, period_start

DATE_STRATEGY = st.dates(date(2015, 1, 1), date(2025, 12, 31))


@pytest.mark.parametrize(
    "grain, day, first, last",
    [
        ("WEEK", "2020-01-01", "2019-12-29", "2020-01-04"),
        ("WEEK", "2020-01-05", "2020-01-05", "2020-01-11"),
        ("FORTNIGHT", "2020-02-15", "2020-02-01", "2020-02-15"),
        ("FORTNIGHT", "2020-02-16", "2020-02-16", "2020-02-29"),
        ("MONTH", "2021-02-28", "2021-02-01", "2021-02-28"),
        ("QUARTER", "2020-12-31", "2020-10-01", "2020-12-31"),
        ("SEMESTER", "2020-06-30", "2020-01-01", "2020-06-30"),
        ("SEMESTER", "2020-07-01", "2020-07-01", "2020-12-31"),
        ("YEAR", "2020-02-29", "2020-01-01", "2020-12-31"),
    ],
)
def test_period_bounds(grain, day, first, last):
    assert tuple(map(str, period_bounds(date.fromisoformat(day), grain))) == (
        first,
        last,
    )


@settings(deadline=None)
@given(DATE_STRATEGY, st.integers(0, 800), st.sampled_from(GRAINS))
def test_periods_are_contiguous_and_cover_end_date(start, num_days, grain):
    end = start + timedelta(num_days)
    periods = Calendar(start, end, [grain]).periods
    assert all(
        curr.period_start_date - prev.period_end_date == timedelta(1)
        for prev, curr in pairwise(periods)
    )
    if grain == "FORTNIGHT":
        assert all(start <= period.period_start_date <= end for period in periods)
    else:
        assert periods[0].period_start_date <= start <= periods[0].period_end_date
    assert (
        not periods
        or periods[-1].period_start_date <= end <= periods[-1].period_end_date
    )


@pytest.mark.parametrize("grain", [None, "DECADE", "month"])
def test_unknown_grain_falls_back_to_full_range(grain):
    start, end = date(2020, 2, 20), date(2021, 3, 1)
    assert [period[2:] for period in Calendar(start, end, [grain]).periods] == [
        (start, end)
    ]


def test_reversed_range_has_no_periods():
    assert Calendar(date(2021, 1, 2), date(2021, 1, 1), GRAINS).periods == []


def test_period_start_expression_matches_period_bounds(spark):
    days = spark.range(800).selectExpr("date_add(date'2019-12-01', int(id)) as day")
    for day, *starts in days.select(
        "day", *(period_start("day", grain) for grain in GRAINS[:-1])
    ).collect():
        assert starts == [period_bounds(day, grain)[0] for grain in GRAINS[:-1]]
