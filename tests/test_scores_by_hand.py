"""Test scoring and reports on small synthetic datasets against hand-calculated values."""

import datetime as dt
import math

import pytest

from gridmorrow.operators import (
    breakdowns,
    calibration,
    journal,
    journal_audits,
    scoring,
    serving,
    significance,
)
from gridmorrow.sources import catalog
from tests.support import at, day, make_df, half_hours, collect_rounded

CONFIG = [(1, None, "Europe/Paris", "A", day("2025-01-01"), day("2025-01-01"))]
DAILY_SCHEMA = """
    target_day date, mape_model_cal double, temp_minus_level double, series_id bigint,
    mape_bench_cal double, model_wins boolean, temp_daymean double
"""


def make_scored_day(
    date: str, model_cal: float, n_rows: int = 48, **overrides
) -> list[dict]:
    """Build one day of scored rows. By default the actual is 100 and the other forecasts are 2% too high."""
    values = (
        dict.fromkeys(scoring.FORECASTS, 102.0)
        | {"actual": 100.0, "model_cal": model_cal}
        | overrides
    )
    values |= {"series_id": 1, "target_day": day(date)}
    return [values | {"ts_utc": ts} for ts in half_hours(date, n_rows)]


def issued_day(
    date: str, pred: float, n_rows: int = 48, issue_time: str = "10:00", **overrides
) -> list[dict]:
    issued_at = at(f"{date}T{issue_time}") - dt.timedelta(days=1)
    issue_fields = {
        "issued_at": issued_at,
        "model_version": "v",
        "pred": pred,
        "pred_raw": 110.0,
    }
    return [
        row | issue_fields for row in make_scored_day(date, pred, n_rows, **overrides)
    ]


@pytest.fixture
def scored(spark):
    return lambda *days: make_df(spark, catalog.SCORED_BACKTEST.schema, sum(days, []))


@pytest.fixture
def issues(spark):
    return lambda *days: make_df(spark, "forecast_issues", sum(days, []))


@pytest.fixture
def daily(spark):
    return lambda *rows: make_df(
        spark,
        DAILY_SCHEMA,
        [
            (day(date), mape, temp_delta, 1, 2.0, mape < 2)
            for date, mape, temp_delta in rows
        ],
    )


@pytest.fixture
def config(spark):
    return make_df(spark, "series_config", CONFIG)


def test_scorecard_excludes_days_with_any_filled_temperature(spark, scored):
    backtest_df = scored(
        make_scored_day("2025-01-01", 150.0),
        make_scored_day("2025-01-02", 99.0, lo=90.0, hi=100.0),
    )
    schema = "series_id bigint, ts_utc timestamp, temp_fc_filled boolean, level double, lag_d7_r double"
    rows = [
        (1, ts, n == 47, 50.0, 2.0, 3.0)
        for n, ts in enumerate(half_hours("2025-01-01", 96))
    ]
    comparable_df = scoring.build_comparable_rows(
        backtest_df, make_df(spark, f"{schema}, lag_d14_r double", rows)
    )
    scorecard_df = scoring.overall_scorecard(
        scoring.aggregate_daily_totals(comparable_df), backtest_df
    )
    assert collect_rounded(
        scorecard_df, "first_day half_hours days_excluded days_won coverage bench_bias"
    ) == [(day("2025-01-02"), 48, 1, 1, 1.0, 2.0)]
    assert collect_rounded(scorecard_df, "mape_naive_d7 rmse_seasonal_d7_d14") == [
        (0.0, 25.0)
    ]


def test_errors_are_row_weighted_and_wins_exclude_partial_days_and_ties(scored):
    days = [("2024-12-31", 101.0), ("2025-01-01", 98.0), ("2025-01-02", 108.0, 24)]
    totals_df = scoring.aggregate_daily_totals(
        scored(*(make_scored_day(*args) for args in days))
    )
    assert collect_rounded(
        scoring.yearly_scorecard(totals_df),
        "period half_hours mape_model n_days days_won",
    ) == [
        ("2024", 48, 1.0, 1, 1),
        ("2025", 72, 4.0, 1, 0),
        ("all", 120, 2.8, 2, 1),
    ]
    ranked_df = scoring.forecast_accuracy(totals_df).filter("forecast LIKE '%_cal'")
    assert collect_rounded(ranked_df, "forecast mape_rank bias rmse") == [
        ("bench_cal", 1, 2.0, 2.0),
        ("model_cal", 7, 1.2, round(math.sqrt(14.8), 6)),
    ]


def test_monthly_error_averages_daily_errors_and_includes_empty_months(scored):
    days = (
        make_scored_day("2024-12-01", 101.0),
        make_scored_day("2024-12-02", 105.0, 1),
        make_scored_day("2025-02-01", 96.0),
    )
    assert collect_rounded(
        breakdowns.monthly_error(scored(*days)), "month_start n_days mape_model"
    ) == [
        (day("2024-12-01"), 2, 3.0),
        (day("2025-01-01"), 0, None),
        (day("2025-02-01"), 1, 4.0),
    ]


def test_repeated_dst_hour_is_counted_twice(scored, config):
    by_hour_df = breakdowns.error_by_hour(
        scored(make_scored_day("2025-10-26", 103.0, 5)), config
    )
    assert collect_rounded(by_hour_df, "local_hour n_rows mape_model") == [
        (2, 4, 3.0),
        (3, 1, 3.0),
    ]


def test_null_interval_counts_against_live_coverage_only(scored, issues):
    intervals = [{"lo": 100.0, "hi": 104.0}, {"lo": 101.0, "hi": 103.0}, {}]
    backtest_df = scored(
        *(make_scored_day("2025-01-01", 102.0, 1, **bounds) for bounds in intervals)
    )
    live_df = issues(
        *(issued_day("2025-01-01", 102.0, 1, **bounds) for bounds in intervals)
    )
    assert collect_rounded(
        breakdowns.interval_coverage(backtest_df, live_df),
        "origin n_rows n_below coverage",
    ) == [
        ("backtest", 2, 1, 0.5),
        ("live", 3, 1, 0.333333),
    ]


def test_day_type_precedence_is_holiday_then_bridge_then_christmas(spark, daily):
    special_days = [
        (1, day("2025-12-25"), "Noël", True, False),
        (1, day("2025-12-26"), None, False, True),
    ]
    calendar_df = make_df(spark, catalog.CALENDAR.schema, special_days)
    errors_df = daily(
        *(
            (f"2025-12-{date}", error, 0.0)
            for date, error in [(23, 1), (25, 9), (26, 9), (27, 5)]
        )
    )
    assert collect_rounded(
        breakdowns.error_by_day_type(errors_df, calendar_df), "day_type n_days days_won"
    ) == [
        ("bridge", 1, 0),
        ("christmas", 1, 0),
        ("holiday", 1, 0),
        ("ordinary", 1, 1),
        ("weekday", 3, 1),
        ("weekend", 1, 0),
    ]
    worst_days_df = breakdowns.worst_days(errors_df, calendar_df, count=2)
    assert collect_rounded(worst_days_df, "day_rank holiday_name is_bridge") == [
        (1, "Noël", False),
        (2, None, True),
    ]


def test_temperature_delta_on_boundary_falls_in_outer_band(daily):
    errors_df = daily(
        *(
            ("2025-01-01", n, temp_delta)
            for n, temp_delta in enumerate([-5, -2, 1.99, 2, 5, None])
        )
    )
    bands = [
        band
        for _, band in collect_rounded(
            breakdowns.cold_snap_errors(errors_df), "mape_model band"
        )
    ]
    assert bands == ["cold_snap", "colder", "steady", "warmer", "warm_spell", "unknown"]


def test_dst_breakdown_covers_eight_days_after_transition(daily, config):
    dates = ["2025-03-30", "2025-03-31", "2025-04-07", "2025-04-08", "2025-10-26"]
    errors_df = breakdowns.clock_change_errors(
        daily(*((date, n, 0) for n, date in enumerate(dates))), config
    )
    day_types = [
        day_type for _, day_type in collect_rounded(errors_df, "mape_model day_type")
    ]
    assert day_types == ["short_day", "day_after", "week_after", "other", "long_day"]


def test_quarter_starts_at_local_midnight(spark, config):
    loads = zip(
        half_hours("2025-03-31T21:30", 3), (100.0, 100.0, 0.0), (97.0, 104.0, 5.0)
    )
    staged_df = make_df(
        spark,
        catalog.CONSUMPTION.schema,
        [(1, *row, None, "realtime") for row in loads],
    )
    assert collect_rounded(
        breakdowns.quarterly_bias(staged_df, config), "quarter_start n_rows bias"
    ) == [
        (day("2025-01-01"), 1, -3.0),
        (day("2025-04-01"), 1, 4.0),
    ]


def test_perfect_weather_cost_requires_both_predictions(spark):
    rows = make_scored_day("2025-01-01", 0.0, 2, model=105.0, temp_obs=3.0, temp_fc=1.5)
    rows += make_scored_day(
        "2025-01-02", 0.0, 1, model=190.0, model_perfect_weather=None
    )
    backtest_df = make_df(
        spark,
        f"{catalog.SCORED_BACKTEST.schema}, temp_obs double, temp_fc double",
        rows,
    )
    assert collect_rounded(
        breakdowns.perfect_weather_cost(backtest_df), "n_rows weather_cost temp_mae"
    ) == [(2, 3.0, 1.5)]


def test_peak_errors_report_magnitude_and_timing(scored):
    rows = make_scored_day("2025-01-01", 100.0)
    rows[10]["actual"], rows[13]["model_cal"], rows[20]["model_cal"] = (
        200.0,
        210.0,
        210.0,
    )
    errors_df = breakdowns.peak_errors(
        scored(rows, make_scored_day("2025-01-02", 100.0, 45))
    )
    columns = "model_error_pct model_minutes_late bench_error_pct bench_minutes_late"
    assert collect_rounded(errors_df, columns) == [(5.0, 90, -49.0, -300)]


def test_significance_uses_calendar_day_lags(spark):
    every_other_day = [(1, 2 * n, (-1.0) ** n - 0.5) for n in range(14)]
    rows = [
        *every_other_day,
        *((2, n, 1.0) for n in range(14)),
        *((3, n, 1.0) for n in range(13)),
    ]
    rows += [(4, 8 * n, (-1.0) ** n - 0.5) for n in range(14)]
    dated_rows = [
        (series_id, day("2025-01-01") + dt.timedelta(days=n), "mape", diff)
        for series_id, n, diff in rows
    ]
    differences_df = make_df(
        spark,
        "series_id bigint, target_day date, loss string, difference double",
        dated_rows,
    )
    weighted_autocov_sum = 14 + 2 * (-13 * 6 / 8 + 12 * 4 / 8 - 11 * 2 / 8)
    assert collect_rounded(
        significance.compute_significance(differences_df),
        "series_id mean_diff std_error verdict",
    ) == [
        (1, -0.5, round(math.sqrt(weighted_autocov_sum) / 14, 6), "model"),
        (2, 1.0, 0.0, "bench"),
        (3, 1.0, None, "too_few"),
        (4, -0.5, round(math.sqrt(14) / 14, 6), "tie"),
    ]


def test_daily_loss_differences_exclude_incomplete_days(scored):
    backtest_df = scored(
        make_scored_day("2025-01-01", 97.0, 46), make_scored_day("2025-01-02", 97.0, 45)
    )
    assert collect_rounded(
        significance.daily_loss_differences(backtest_df), "loss difference"
    ) == [("mape", 1), ("mse", 5)]


def test_live_scores_weight_days_equally_and_require_46_rows(issues):
    days = [
        ("2025-01-01", 101.0, 48),
        ("2025-01-02", 105.0, 46),
        ("2025-01-03", 150.0, 45),
    ]
    scores_df = journal.live_daily_scores(issues(*(issued_day(*args) for args in days)))
    assert collect_rounded(scores_df, "mape_model mape_bench coverage model_wins") == [
        (1, 2, 0, True),
        (5, 2, 0, False),
    ]
    assert collect_rounded(
        journal.live_summary(scores_df), "n_days mape_model win_rate"
    ) == [(2, 3.0, 0.5)]


def test_scored_live_row_replaces_entire_backtest_day(scored, issues):
    backtest_df = scored(
        make_scored_day("2025-01-01", 1.0, 2), make_scored_day("2025-01-02", 2.0, 2)
    )
    live_df = issues(
        issued_day("2025-01-01", 3.0, 1), issued_day("2025-01-02", 4.0, 1, actual=None)
    )
    history_df = calibration.build_error_history(live_df, backtest_df)
    assert collect_rounded(history_df, "origin pred") == [
        ("backtest", 2.0),
        ("backtest", 2.0),
        ("live", 3.0),
    ]


def test_live_calibration_respects_two_day_lag_and_window_bounds(spark):
    target_day = day("2025-06-30")
    preds_by_age = {1: 900.0, 2: 101.0, 29: 103.0, 30: 105.0, 57: 110.0, 58: 900.0}
    rows = [
        (1, target_day - dt.timedelta(days=age), 100.0, pred, pred)
        for age, pred in preds_by_age.items()
    ]
    key_schema = "series_id bigint, target_day date"
    history_df = make_df(
        spark, f"{key_schema}, actual double, pred_raw double, pred double", rows
    )
    targets_df = make_df(spark, key_schema, [(1, target_day), (2, target_day)])
    assert collect_rounded(
        calibration.live_calibration(history_df, targets_df),
        "series_id bias n_width half_width",
    ) == [
        (1, 0.02, 4, 0.07),
        (2, 0.0, 0, None),
    ]


def test_serving_returns_peak_document_and_health_for_issued_day(spark, issues, config):
    rows = issued_day("2025-07-01", 100.04, 3)
    rows[1]["pred"] = rows[2]["pred"] = 120.26
    forecasts_df = issues(rows[::-1])
    assert collect_rounded(
        serving.get_daily_peaks(forecasts_df, config), "peak_local peak_pred"
    ) == [("02:30", 120.26)]
    (document,) = serving.forecast_documents(forecasts_df).collect()
    assert [slot.pred for slot in document.slots] == [100.0, 120.3, 120.3]
    assert document.slots[0].ts_utc == "2025-07-01T00:00:00+00:00"
    health_df = serving.service_health(
        config, make_df(spark, catalog.CHAMPIONS.schema, []), forecasts_df
    )
    assert collect_rounded(health_df, "days_issued model_version service_status") == [
        (1, None, "degraded")
    ]


def test_forecast_issued_exactly_at_cutoff_is_on_time(issues, config):
    days = [
        ("2025-01-01", 101.0, 48, "11:00"),
        ("2025-01-02", 101.0, 48, "11:01"),
        ("2025-01-04", 101.0, 47),
    ]
    forecasts_df = issues(*(issued_day(*args) for args in days))
    audit_df = journal_audits.issue_punctuality(forecasts_df, config, day("2025-01-05"))
    statuses = [status for _, status in collect_rounded(audit_df, "target_day status")]
    assert statuses == ["on_time", "late", "missed", "incomplete", "missed"]
    by_version_df = journal_audits.error_by_version(forecasts_df)
    assert collect_rounded(
        by_version_df, "n_rows mape_raw mape_published mape_bench_raw"
    ) == [(143, 10, 1, 2)]
