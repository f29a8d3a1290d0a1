"""Test the warehouse and data splits on one simple synthetic series against hand-calculated values."""

import datetime as dt
import json

import pytest

from gridmorrow.operators import consumption
from gridmorrow.plans import features, models, reading, warehouse
from gridmorrow.plans import quality as checks
from tests.support import at, day, half_hours, append_landing_file, collect_rounded

FETCHED_AT = at("2026-01-20T10:00")
EXCLUDED_PERIODS = [
    {"start_day": day("2025-11-01"), "end_day": day("2025-11-02")},
    {"start_day": day("2025-11-20"), "end_day": day("2025-11-10")},
]


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory) -> str:
    """Write sparse weather data and a constant load of 100 from 2025-10-20 through 2026-01-20 09:30 UTC."""
    data_dir = tmp_path_factory.mktemp("plain")
    first_hours = half_hours("2026-01-21", 6)[::2]
    hourly = {
        "time": ["2026-01-21T00:00", "2026-01-21T01:00"],
        "temperature_2m": [None, 9.0],
    }
    load_timestamps = half_hours("2025-10-20", 92 * 48 + 20)
    tables = {
        "series_config": [
            (
                1,
                None,
                "UTC",
                "A",
                day("2025-10-20"),
                day("2026-01-01"),
                EXCLUDED_PERIODS,
            )
        ],
        "load_feed": [
            (1, "realtime", FETCHED_AT, ts, "100", "103") for ts in load_timestamps
        ],
        "weather_points": [(1, "p", 0.0, 0.0, 2.0)],
        "weather_observed": [
            (1, "p", ts, FETCHED_AT, value)
            for ts, value in zip(first_hours, (1.0, 3.0))
        ],
        "weather_runs": [
            (1, "p", ts, value, 0.0)
            for ts, value in zip(first_hours, (4.0, None, None))
        ],
        "weather_fallback": [(1, "p", first_hours[1], 6.0)],
        "weather_payloads": [(1, 1, FETCHED_AT, ["p"], json.dumps({"hourly": hourly}))],
        "holiday_rules": [("A", "Feast", 1, 21)],
        "school_holidays": [],
    }
    for name, rows in tables.items():
        append_landing_file(data_dir, name, rows)
    return str(data_dir)


def test_mart_interpolates_half_hours_only_between_known_hours(spark, plain):
    mart_df = warehouse.build_mart(spark, plain)
    first_slots_df = mart_df.filter("day_local = '2026-01-21' AND slot < 4")
    assert mart_df.count() == 95 * 48
    assert collect_rounded(
        first_slots_df, "slot y temp_obs temp_fc temp_fc_filled holiday_name"
    ) == [
        (0, None, 1.0, 4.0, False, "Feast"),
        (1, None, 2.0, 5.0, True, "Feast"),
        (2, None, 3.0, 6.0, True, "Feast"),
        (3, None, None, None, True, "Feast"),
    ]


def test_null_live_value_overwrites_existing_value_and_triggers_warning(spark, plain):
    overlaid_df = warehouse.overlay_live_forecast(spark, plain).filter("overlaid")
    assert collect_rounded(overlaid_df, "slot temp_fc") == [
        (0, None),
        (1, None),
        (2, 9.0),
    ]
    input_checks_df = checks.check_forecast_inputs(spark, plain)
    assert collect_rounded(
        input_checks_df, "n_rows missing_level missing_temp status"
    ) == [(48, 0, 0.979167, "warning")]


def test_training_rows_skip_first_week_and_ignore_reversed_exclusion_range(
    spark, plain
):
    daily_counts_df = (
        models.training_rows(spark, plain).groupBy("day_local", "y_ratio").count()
    )
    expected_days = [
        day("2025-10-27") + dt.timedelta(days=n) for n in range(86) if n not in (5, 6)
    ]
    assert collect_rounded(daily_counts_df, "day_local y_ratio count") == list(
        zip(expected_days, [1] * 84, [48] * 83 + [20])
    )


def test_holdout_split_leaves_one_day_gap_after_training(spark, plain):
    splits_df = (
        models.holdout_split(spark, plain)
        .groupBy("role")
        .agg({"day_local": "max", "y": "count"})
    )
    assert collect_rounded(splits_df, "role max(day_local) count(y)") == [
        ("holdout", day("2026-01-19"), 56 * 48),
        ("train", day("2025-11-23"), 26 * 48),
    ]


def test_fold_training_ends_two_days_before_test_month(spark, plain):
    folds = collect_rounded(
        models.walk_forward_folds(spark, plain), "fold train_rows test_rows warm_up"
    )
    assert folds[0] == ("2025-07", 0, 0, True)
    assert folds[3:] == [
        ("2025-10", 0, 12 * 48, True),
        ("2025-11", 4 * 48, 30 * 48, True),
        ("2025-12", 32 * 48, 31 * 48, True),
        ("2026-01", 63 * 48, 19 * 48, False),
    ]
    first_week_df = models.profile_backtest(spark, plain).filter(
        "slot = 0 AND day_local < '2025-11-08'"
    )
    expected_mon_to_thu_only = [(0, None)] * 2 + [(1, 100.0)] * 4 + [(0, None)]
    assert [
        row[1:] for row in collect_rounded(first_week_df, "day_local n_train pred")
    ] == expected_mon_to_thu_only


def test_weather_audits_report_gaps_and_errors(spark, plain):
    gaps_df = warehouse.weather_archive_gaps(spark, plain)
    assert collect_rounded(gaps_df, "n_hours n_filled n_empty weight_share") == [
        (3, 2, 1, 1.0)
    ]
    errors_df = warehouse.weather_vintage_errors(spark, plain)
    assert collect_rounded(errors_df, "n_pairs bias mae") == [
        (1, 3.0, 3.0),
        (1, 3.0, 3.0),
        (2, -2.0, 2.0),
    ]


def test_point_in_time_features_use_only_exports_fetched_by_cutoff(spark, tmp_path):
    def make_export(feed: str, fetched_at: str, n_days: int, load: str) -> list[tuple]:
        return [
            (1, feed, at(fetched_at), ts, load)
            for ts in half_hours("2025-12-31T23:00", n_days * 48)
        ]

    append_landing_file(
        tmp_path,
        "series_config",
        [(1, None, "Europe/Paris", "A", day("2025-12-01"), day("2026-01-01"))],
    )
    append_landing_file(
        tmp_path, "load_feed", make_export("other", "2026-01-16T05:00", 1, "1")
    )
    append_landing_file(
        tmp_path, "load_feed", make_export("realtime", "2026-01-17T11:00", 20, "100")
    )
    append_landing_file(
        tmp_path, "load_feed", make_export("realtime", "2026-01-17T11:01", 20, "200")
    )
    append_landing_file(
        tmp_path,
        "load_feed",
        make_export("consolidated", "2026-01-19T06:00", 13, "900"),
    )
    append_landing_file(
        tmp_path, "load_feed", make_export("consolidated", "2026-01-20T06:00", 13, "5")
    )
    append_landing_file(
        tmp_path,
        "load_feed",
        make_export("consolidated", "2026-01-20T11:30", 20, "100"),
    )
    features_df = (
        features.point_in_time_features(spark, str(tmp_path)).drop("ts_utc").distinct()
    )
    assert collect_rounded(
        features_df, "cutoff level lag_d2_r level_now n_changed"
    ) == [
        (at("2026-01-16T11:00"), None, None, 100.0, 7),
        (at("2026-01-17T11:00"), 100.0, 1.0, 100.0, 0),
        (at("2026-01-18T11:00"), 200.0, 1.0, 100.0, 1),
        (at("2026-01-19T11:00"), 400.0, 0.5, 100.0, 7),
        (at("2026-01-20T11:00"), 300.0, 0.666667, 100.0, 7),
    ]
