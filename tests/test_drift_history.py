"""Tests for the retraining signal replay, using synthetic daily data."""

import datetime as dt

import pytest

from gridmorrow.operators import drift_history
from tests.support import day, make_df, collect_records, collect_rounded

SPANS_SCHEMA = "series_id long, history_start date, last_full_day date"
ERROR_SUMS_SCHEMA = (
    "series_id long, target_day date, scored boolean, error_sum double, n_errors long"
)
DRIFT_SHARES_SCHEMA = (
    "series_id long, check_day date, drift_share double, drifted_features string"
)


def days(start_date: str, count: int) -> list[dt.date]:
    return [day(start_date) + dt.timedelta(days=n) for n in range(count)]


def subtract_one_year(date: dt.date) -> dt.date:
    return dt.date(
        date.year - 1, date.month, min(date.day, 28) if date.month == 2 else date.day
    )


def test_alarms_stay_active_only_while_trigger_conditions_hold(spark):
    """Live MAPE is 3% vs. 2% a year ago on the minimum 14 days, so it alarms until one leaves the window."""
    start, end = day("2025-01-01"), day("2025-02-10")
    spans_df = make_df(
        spark,
        SPANS_SCHEMA,
        [(0, start, end), (1, end, end), (2, end, start), (3, end, end)],
    )
    unscored_row = (0, day("2025-01-15"), False, None, 0)
    live_df = make_df(
        spark,
        ERROR_SUMS_SCHEMA,
        [
            *((0, date, True, 144.0, 48) for date in days("2025-01-01", 14)),
            unscored_row,
        ],
    )
    backtest_df = make_df(
        spark,
        ERROR_SUMS_SCHEMA,
        [(0, date, True, 96.0, 48) for date in days("2023-12-01", 90)],
    )
    drift_rows = [
        (0, day("2025-01-29"), 0.5),
        (0, day("2025-01-30"), 0.49),
        (0, end, 1.0),
        (1, end, 0.5),
    ]
    history_df = drift_history.replay_retrain_signal(
        spans_df, make_df(spark, DRIFT_SHARES_SCHEMA, drift_rows), live_df, backtest_df
    )
    streaks = [
        row["alarm_days"]
        for row in collect_records(history_df, "series_id", "check_day")
    ]
    assert streaks == [0] * 13 + list(range(1, 17)) + [0] * 11 + [1] + [1] + [0]
    alarms_df = drift_history.build_alarm_periods(history_df)
    assert collect_rounded(alarms_df, " ".join(alarms_df.columns)) == [
        (0, day("2025-01-14"), day("2025-01-29"), 16, 1, 15, 0.5, 1.5, False),
        (0, end, end, 1, 1, 0, 1.0, None, True),
        (1, end, end, 1, 1, 0, 0.5, None, True),
    ]
