"""Tests for batch and streaming queries on small synthetic landing tables, with hand-computed expected values."""

import datetime as dt
import json
import math

from gridmorrow.plans import features, monitoring, streams, warehouse
from tests.support import at, day, append_landing_file, collect_rounded

CONFIG = [(1, None, "UTC", "A", day("2024-01-01"), day("2024-01-01"))]


def daily_noon_timestamps(start_date: str, count: int) -> list[dt.datetime]:
    return [at(f"{start_date}T12:00") + dt.timedelta(days=n) for n in range(count)]


def write_landing_tables(folder, **tables: list) -> str:
    for name, rows in {"series_config": CONFIG, "load_feed": [], **tables}.items():
        append_landing_file(folder, name, rows)
    return str(folder)


def issue(
    ts: dt.datetime, pred: float, actual: float, source: str = "realtime"
) -> dict:
    key = {
        "series_id": 1,
        "target_day": ts.date(),
        "ts_utc": ts,
        "issued_at": at("2024-01-01"),
    }
    return key | {
        "model_version": "v",
        "pred": pred,
        "actual": actual,
        "actual_source": source,
    }


def test_stage_weather_returns_both_views_and_fills_only_forecasts(spark, tmp_path):
    ts1 = at("2025-01-01T01:00")
    ts2 = at("2025-01-01T02:00")
    folder = write_landing_tables(
        tmp_path,
        weather_observed=[
            (1, "p", ts1, ts1, 1.0, 9.0),
            (1, "p", ts1, ts2, 2.0, 50.0),
            (1, "p", ts2, ts2),
        ],
        weather_runs=[(1, "p", ts1, 3.0, 4.0), (1, "p", ts2, math.nan, 4.0)],
        weather_fallback=[(1, "p", ts1, 5.0), (1, "p", ts2, 6.0)],
    )
    staged_df = warehouse.stage_weather(spark, folder)
    assert collect_rounded(
        staged_df, "weather_view ts_utc temperature_2m cloud_cover filled"
    ) == [
        ("forecast_d1", ts1, 3, None, False),
        ("forecast_d1", ts2, 6, None, True),
        ("observed", ts1, 2, 50, False),
        ("observed", ts2, None, None, False),
    ]


def test_naive_baseline_and_benchmark_are_scored_on_their_own_valid_rows(
    spark, tmp_path
):
    loads = zip(
        daily_noon_timestamps("2024-12-30", 10),
        ["100"] * 7 + ["125", "80", "0"],
        ["90"] * 7 + [None] * 3,
    )
    feed_rows = [(1, "realtime", at("2025-02-01"), *row) for row in loads]
    scores_df = features.naive_vs_benchmark(
        spark, write_landing_tables(tmp_path, load_feed=feed_rows)
    )
    assert collect_rounded(
        scores_df, "local_year n_rows n_naive n_bench mape_naive mape_bench rmse_naive"
    ) == [
        (2024, 2, 0, 2, None, 10, None),
        (2025, 7, 2, 5, 22.5, 10, round(math.sqrt((25**2 + 20**2) / 2), 6)),
    ]


def test_rolling_mape_is_row_weighted_over_calendar_day_window(spark, tmp_path):
    issues = [
        issue(ts, 101.0, 100.0)
        for ts in [*daily_noon_timestamps("2025-01-01", 14), at("2025-01-30T12:00")]
    ]
    issues += [
        issue(at("2025-01-01T13:00"), 116.0, 100.0),
        issue(at("2025-01-02T13:00"), 5.0, 0.0),
    ]
    rolling_df = monitoring.rolling_live_mape(
        spark, write_landing_tables(tmp_path, forecast_issues=issues)
    )
    assert [
        row[1:]
        for row in collect_rounded(
            rolling_df, "target_day days_28 mape_28 days_56 mape_56"
        )[-3:]
    ] == [
        (13, None, 13, None),
        (14, 2, 14, None),
        (13, None, 15, None),
    ]


def test_reference_window_is_one_day_shorter_when_current_ends_on_leap_day(
    spark, tmp_path
):
    timestamps = [ts.replace(hour=8) for ts in daily_noon_timestamps("2027-01-01", 426)]
    loads = {ts: "150" if f"{ts:%m-%d}" == "02-29" else "100" for ts in timestamps}
    folder = write_landing_tables(
        tmp_path,
        load_feed=[
            (1, "realtime", timestamps[-1], ts, load) for ts, load in loads.items()
        ],
        weather_points=[(1, "p", 0.0, 0.0, 1.0)],
        weather_observed=[
            (1, "p", ts, ts, 22.0 if ts.year == 2028 else 5.0) for ts in timestamps
        ],
    )
    windows_df = monitoring.seasonal_windows(spark, folder)
    result = collect_rounded(
        windows_df,
        "day_local period y_ratio temp_daymean lag_d7_r morning_trend hdd cdd",
    )
    assert len(result) == 27 + 28
    assert result[0] == (day("2027-02-02"), "reference", 1, 5, 1, 1, 10, 0)
    assert result[-1] == (day("2028-02-29"), "current", 1.5, 22, 1, 1, 0, 2)


def test_benchmark_is_scored_on_first_seen_realtime_values(spark, tmp_path):
    first_fetch = at("2025-01-02")
    later_fetch = at("2025-01-03")
    rows = [
        ("realtime", first_fetch, "10:00", "100", "ND"),
        ("realtime", later_fetch, "10:00", "999", "110"),
        ("realtime", first_fetch, "10:15", "100", "500"),
        ("realtime", first_fetch, "10:30", "100", "140"),
        ("realtime", first_fetch, "10:30", "200", "100"),
        ("consolidated", first_fetch, "11:00", "100", "500"),
    ]
    feed_rows = [
        (1, feed, fetched_at, at(f"2025-01-01T{time}"), *loads)
        for feed, fetched_at, time, *loads in rows
    ]
    scores_df = streams.stream_benchmark_errors(
        spark, write_landing_tables(tmp_path, load_feed=feed_rows)
    )
    assert collect_rounded(scores_df, "n_rows mape bias complete") == [
        (2, 20, -10, False)
    ]


def test_live_weather_keeps_latest_value_even_if_null(spark, tmp_path):
    def make_payload(
        payload_id: int, issued_at: str, temperatures: dict[int, float | None]
    ) -> tuple:
        hourly = {"time": [f"2025-01-05T0{hour}:00" for hour in temperatures]}
        body = json.dumps(
            {"hourly": hourly | {"temperature_2m": list(temperatures.values())}}
        )
        return payload_id, 1, at(issued_at), ["p"], body

    payloads = [
        make_payload(1, "2025-01-03", {1: None, 2: 4.0}),
        make_payload(2, "2025-01-02", {0: 1.0, 1: 2.0}),
    ]
    payloads += [(3, 1, at("2025-01-04"), ["p"], "cut off on purp")]
    latest_df = streams.stream_live_weather(
        spark, write_landing_tables(tmp_path, weather_payloads=payloads)
    )
    assert [
        row[1:]
        for row in collect_rounded(latest_df, "ts_utc temperature_2m n_snapshots")
    ] == [
        (1, 1),
        (None, 2),
        (4, 1),
    ]
