import datetime as dt
import math
import random

import numpy as np
import pytest

from gridmorrow.operators import blocks, breakdowns, calibration, scoring
from gridmorrow.plans import reading
from tests.support import (
    assert_same_rows,
    at,
    sample_data_folder,
    day,
    make_df,
    collect_records,
    values,
)

FIRST_DAY = day("2025-01-01")


def predictions(spark, forecast_fn, days=range(100)):
    """Build six rows per day, each with an actual of 100 and a forecast of ``forecast_fn(day_index)``."""
    rows = []
    for day_index in days:
        for hour in range(6):
            ts = at(FIRST_DAY.isoformat()) + dt.timedelta(days=day_index, hours=hour)
            rows.append((1, ts, ts.date(), 100.0, 100.0, forecast_fn(day_index)))
    return make_df(spark, "backtest_forecasts", rows)


def make_drifting_rows(shock_start=math.inf):
    """Return a forecast function with a drifting bias, so any day entering a window shifts its quantiles."""
    rng = random.Random(0)
    return (
        lambda day_index: 90
        + day_index / 4
        + rng.random()
        - (60 if day_index >= shock_start else 0)
    )


def test_constant_bias_is_corrected_after_14_days_of_history(spark):
    corrected_df = calibration.correct_bias(
        predictions(spark, lambda _: 97.5, range(20)), "model"
    )
    assert values(corrected_df, "model_cal", "ts_utc") == pytest.approx(
        [97.5] * 15 * 6 + [100] * 5 * 6
    )


def test_days_with_null_errors_count_toward_warm_up(spark):
    df = predictions(
        spark, lambda day_index: 110.0 if day_index in (0, 15) else None, range(16)
    )
    assert (
        values(calibration.correct_bias(df, "model"), "model_bias", "ts_utc")[-1] == 0.1
    )


def test_calibration_window_ends_two_days_before_target_day(spark):
    def get_day_70_calibration(shock_start):
        replay_df = calibration.replay_live_calibration(
            predictions(spark, make_drifting_rows(shock_start))
        )
        row = collect_records(replay_df, "target_day")[70]
        return np.array([row["bias"], row["half_width"]])

    baseline = get_day_70_calibration(math.inf)
    assert all(get_day_70_calibration(69) == baseline)
    assert all(get_day_70_calibration(68) != baseline)


def test_calibration_is_independent_of_block_size(spark, monkeypatch):
    df = predictions(spark, make_drifting_rows(), [n for n in range(200) if n % 11])
    expected = calibration.conformal_half_widths(df).toArrow()
    monkeypatch.setattr(blocks, "BLOCK_DAYS", 30)
    assert_same_rows(calibration.conformal_half_widths(df), expected)


def assert_rank_within(estimate, errors, q, rank_error):
    sorted_errors, n = np.sort(errors), len(errors)
    low = math.floor((q - rank_error) * n)
    high = math.ceil((q + rank_error) * n) + 1
    assert (
        sorted_errors[max(low, 1) - 1] - 1e-12
        <= estimate
        <= sorted_errors[min(high, n) - 1] + 1e-12
    )


@pytest.fixture
def sample(spark):
    return reading(spark, sample_data_folder("sf0.01")).landing.read(
        "backtest_forecasts"
    )


def test_approx_half_widths_are_within_rank_error_bound(sample):
    key_cols = ["series_id", "target_day"]
    pdf = (
        calibration.correct_bias(sample, "model")
        .where("actual != 0")
        .toArrow()
        .to_pandas()
    )
    pdf["error"] = (pdf.model_cal / pdf.actual - 1).abs()
    pdf["number"] = [date.toordinal() for date in pdf.target_day]
    exact_rows = collect_records(calibration.conformal_half_widths(sample), *key_cols)
    approx_rows = collect_records(
        calibration.approx_conformal_half_widths(sample), *key_cols
    )
    for exact, approx in zip(exact_rows, approx_rows, strict=True):
        half_width = approx.pop("half_width")
        assert (exact.pop("half_width") is None) == (half_width is None)
        assert exact == approx
        if half_width is not None:
            age_days = exact["target_day"].toordinal() - pdf.number
            window_errors = pdf.error[
                (pdf.series_id == exact["series_id"]) & age_days.between(2, 57)
            ]
            assert_rank_within(half_width, window_errors.dropna(), 0.8, 0.01)


def test_fleet_quantiles_are_within_rank_error_bound(sample):
    pdf = sample.where("actual != 0").toArrow().to_pandas()
    pdf["month"] = [date.replace(day=1) for date in pdf.target_day]
    estimates = collect_records(breakdowns.fleet_error_quantiles(sample.repartition(5)))
    assert len(estimates) == pdf.month.nunique() * 2 * 4
    for row in estimates:
        month_pdf = pdf[pdf.month == row["month_start"]]
        errors = (
            100
            * (month_pdf[row["forecast"]] - month_pdf.actual).abs()
            / month_pdf.actual.abs()
        ).dropna()
        assert row["n_errors"] == len(errors)
        assert_rank_within(row["error_pct"], errors, row["pct"] / 100, 0.002)


def test_daily_errors_require_46_common_rows_and_count_ties_as_losses(spark):
    columns = ("actual", "lo", "hi", *scoring.FORECASTS)
    schema = "series_id bigint, target_day date, " + ", ".join(
        f"{name} double" for name in columns
    )

    def make_rows(date, count, **overrides):
        row = {
            "series_id": 1,
            "target_day": day(date),
            **dict.fromkeys(columns, 110.0),
            "actual": 100.0,
        }
        return [row | overrides] * count

    scored_rows = [
        *make_rows("2025-01-01", 46, model_cal=105.0),
        *make_rows("2025-01-01", 2, model_cal=900.0, naive_d7=None),
        *make_rows("2025-01-02", 48),
        *make_rows("2025-01-03", 45, model_cal=100.0),
        *make_rows("2025-01-03", 3, actual=0.0),
    ]
    daily_df = scoring.daily_errors(
        scoring.aggregate_daily_totals(make_df(spark, schema, scored_rows))
    )
    result = [
        (row["mape_model_cal"], row["model_wins"])
        for row in collect_records(daily_df, "target_day")
    ]
    assert result == [(5, True), (10, False)]
