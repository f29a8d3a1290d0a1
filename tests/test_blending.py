import datetime as dt

import pytest

from gridmorrow.operators.blending import blend_forecasts, score_blend
from tests.support import at, make_df, collect_rounded, values

SCHEMA = """
    series_id bigint, ts_utc timestamp, target_day date, actual double, model_cal double, bench_cal double
"""


def run_blend(spark, daily_values: list[tuple]):
    """Blend forecasts given one (actual, model, benchmark) tuple per day."""
    timestamps = (
        at("2025-01-01T12:00") + dt.timedelta(days=n) for n in range(len(daily_values))
    )
    rows = [
        (1, ts, ts.date(), *measures) for ts, measures in zip(timestamps, daily_values)
    ]
    return blend_forecasts(make_df(spark, SCHEMA, rows))


def test_opposite_errors_cancel_after_14_days_of_history(spark):
    blended_df = run_blend(spark, [(100.0, 101.0, 97.0)] * 60)
    result = [
        row[1:] for row in collect_rounded(blended_df, "target_day n_days weight blend")
    ]
    assert result[:15] == [(max(n - 1, 0), 0.5, 99) for n in range(15)]
    assert result[15:] == [(min(n - 1, 56), 0.75, 100) for n in range(15, 60)]
    scores = collect_rounded(
        score_blend(blended_df),
        "half_hours mape_blend mape_model mape_bench beats_both",
    )
    assert scores == [(60, 0.25, 1, 3, True)]


@pytest.mark.parametrize(
    ("model", "bench", "weight"), [(101, 102, 1), (98, 99, 0), (105, 105, 0.5)]
)
def test_weight_is_clamped_and_defaults_to_half_for_identical_forecasts(
    spark, model, bench, weight
):
    assert (
        values(run_blend(spark, [(100.0, model, bench)] * 20), "weight", "target_day")[
            -1
        ]
        == weight
    )


def test_lookback_window_uses_only_valid_days_from_2_to_57_days_back(spark):
    daily_values = [(100.0, 101.0, 97.0)] * 80
    daily_values[20], daily_values[30:33] = (100.0, 150.0, 100.0), [
        (0.0, 1.0, 2.0),
        (100.0, None, 7.0),
        (100.0, 8.0, None),
    ]
    result = collect_rounded(
        run_blend(spark, daily_values), "target_day weight n_days blend"
    )
    assert [n for n in range(15, 80) if result[n][1] != 0.75] == list(range(22, 78))
    assert (result[79][2], result[31][3], result[32][3]) == (53, 7, 8)
