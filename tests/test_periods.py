"""Tests that drift monitoring scans only the weeks it compares, even if a series stopped updating long ago."""

import datetime as dt
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from gridmorrow.plans import sql
from gridmorrow.sources.periods import MAX_RANGES, DayRange, merge_ranges
from gridmorrow.sources.schemas import LANDED_SCHEMAS
from tests.support import at, day, append_landing_file

RUNNING, STALLED = 1, 2
LAST_DAYS = {RUNNING: "2026-01-20", STALLED: "2023-07-20"}


def days_of(own: DayRange) -> set[int]:
    return set(range(own.first.toordinal(), own.last.toordinal() + 1))


@given(
    st.lists(
        st.tuples(st.integers(1, 3000), st.integers(0, 30), st.integers(-5, 5)),
        max_size=80,
    )
)
def test_merge_ranges_covers_all_inputs_and_fills_gaps_only_above_max_ranges(specs):
    to_date = dt.date.fromordinal
    ranges = [
        DayRange(to_date(start), to_date(start + length), series_id, series_id)
        for start, length, series_id in specs
    ]
    merged = merge_ranges(ranges)
    for day_range in ranges:
        (enclosing,) = (
            candidate
            for candidate in merged
            if days_of(day_range) <= days_of(candidate)
        )
        assert enclosing.lowest_id <= day_range.lowest_id <= enclosing.highest_id
    required_days, scanned_days = (
        set().union(*map(days_of, range_list)) for range_list in (ranges, merged)
    )
    assert len(merged) == MAX_RANGES or (
        len(merged) < MAX_RANGES and scanned_days == required_days
    )


def test_merge_ranges_fills_shortest_gaps_first():
    ranges = [
        DayRange(*[dt.date.fromordinal(n * n)] * 2, 0, 0)
        for n in range(1, MAX_RANGES + 3)
    ]
    assert merge_ranges(ranges) == [
        ranges[0]._replace(last=ranges[2].last),
        *ranges[3:],
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write one load, temperature and forecast per day since 2022 for an active series and a stalled one."""
    path = tmp_path_factory.mktemp("stalled")
    start = at("2022-01-01T08:00")
    for series_id, last_day in LAST_DAYS.items():
        timestamps = [
            start + dt.timedelta(days=n) for n in range((at(last_day) - start).days + 2)
        ]
        loads = {ts: 100.0 + ts.day + ts.year % 10 for ts in timestamps}
        tables = {
            "series_config": [
                (series_id, None, "UTC", "A", start.date(), start.date())
            ],
            "weather_points": [(series_id, "p", 0.0, 0.0, 1.0)],
            "load_feed": [
                (series_id, "realtime", timestamps[-1], ts, str(loads[ts]))
                for ts in timestamps
            ],
            "weather_observed": [
                (series_id, "p", ts, ts, loads[ts] - 110) for ts in timestamps
            ],
            "backtest_forecasts": [
                (series_id, ts, ts.date(), loads[ts], 110.0, 115.0) for ts in timestamps
            ],
            "forecast_issues": [
                (series_id, ts.date(), ts, start, "v", 150.0, 150.0)
                for ts in timestamps
            ],
        }
        for name in LANDED_SCHEMAS:
            append_landing_file(path, name, tables.get(name, []))
    return str(path)


def months_in_pushed_filters(pushed_filters: str) -> set[str]:
    """Return the months covered by the date ranges in a scan's pushed filters."""
    bounds = re.findall(
        r"GreaterThanOrEqual\(\w+,(\d+-\d+-\d+)[^)]*\),\s*LessThan\(\w+,(\d+-\d+-\d+)",
        pushed_filters,
    )
    days = (days_of(DayRange(day(start), day(stop))) for start, stop in bounds)
    return {f"{dt.date.fromordinal(n):%Y-%m}" for n in set().union(*days)}
