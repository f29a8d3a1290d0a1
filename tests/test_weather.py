import datetime as dt
import json
import math
from collections import Counter

import pytest

from gridmorrow.operators import live_weather, payloads, weather
from gridmorrow.operators.packing import unpack_hours
from tests.support import at, day, make_df, collect_records, values

POINTS = [
    (1, "big", 0.0, 0.0, 0.7),
    (1, "mid", 0.0, 0.0, 0.2),
    (1, "small", 0.0, 0.0, 0.1),
]


def hour(offset):
    return at("2025-03-29") + dt.timedelta(hours=offset)


def test_afternoon_hours_use_older_forecast_across_dst_transition(spark):
    runs_df = make_df(
        spark, "weather_runs", [(1, "p", hour(n), 1.0, 2.0) for n in range(48)]
    )
    config_df = make_df(
        spark, "series_config", [(1, None, "Europe/Paris", "A", day("2025-01-01"))]
    )
    vintages_df = weather.forecast_vintages(
        runs_df, make_df(spark, "weather_fallback", [])
    )
    day_ahead_df = unpack_hours(weather.day_ahead_temperature(vintages_df, config_df))
    assert (
        values(day_ahead_df, "temperature_2m", "ts_utc")
        == [1] * 11 + [2] * 12 + [1] * 11 + [2] * 12 + [1] * 2
    )


def test_gaps_are_flagged_with_or_without_fallback_value(spark):
    run_rows = [
        (1, "p", hour(n), value, 9.0) for n, value in enumerate([1.0, math.nan, None])
    ]
    fallback_rows = [(1, "p", hour(n), 5.0) for n in (0, 1, 3, 3)]
    config_df = make_df(
        spark, "series_config", [(1, None, "UTC", "A", day("2025-01-01"))]
    )
    vintages_df = weather.forecast_vintages(
        make_df(spark, "weather_runs", run_rows),
        make_df(spark, "weather_fallback", fallback_rows),
    )
    rows = collect_records(
        unpack_hours(weather.day_ahead_temperature(vintages_df, config_df)), "ts_utc"
    )
    actual = [(row["temperature_2m"], row["filled"]) for row in rows]
    assert actual == [(1, False), (5, True), (None, True), (5, True)]


def test_filled_points_are_excluded_when_clean_share_meets_minimum(spark):
    filled_by_hour = {
        0: {"small"},
        1: {"mid"},
        2: {"mid", "small"},
        3: {"big", "mid", "small"},
    }
    rows = [
        (
            1,
            point,
            hour(n),
            20.0 if point in filled_points else 10.0,
            point in filled_points,
        )
        for n, filled_points in filled_by_hour.items()
        for point in ("big", "mid", "small", "unlisted")
    ]
    schema = "series_id bigint, point string, ts_utc timestamp, temperature_2m double, filled boolean"
    spans_df = weather.pack_spans(
        make_df(spark, schema, rows), "temperature_2m", "filled"
    )
    national_df = weather.national_weather(
        spans_df, make_df(spark, "weather_points", POINTS), "forecast_d1"
    )
    actual = collect_records(national_df, "ts_utc")
    assert [row["filled"] for row in actual] == [False, False, True, True]
    assert [row["temp"] for row in actual] == pytest.approx([10, 10, 13, 20])
    assert [row["clean_share"] for row in actual] == pytest.approx([0.9, 0.8, 0.7, 0])


def test_observed_hour_requires_valid_latest_record_for_every_point(spark):
    rows = [
        (1, point, hour(n), hour(5), 10.0, None if point == "big" else 50.0)
        for n in (0, 1)
        for _, point, *_ in POINTS
    ]
    nan_update = (1, "small", hour(1), hour(6), math.nan)
    spans_df = weather.get_latest_observations(
        make_df(spark, "weather_observed", [nan_update, *rows, *rows])
    )
    national_df = weather.national_weather(
        spans_df, make_df(spark, "weather_points", POINTS), "observed"
    )
    (row,) = collect_records(national_df)
    assert (row["ts_utc"], row["wind"]) == (hour(0), None)
    assert (row["temp"], row["cloud"]) == pytest.approx((10, 15))


def test_series_with_many_points_and_duplicates_avoids_partition_skew(spark):
    points_df = spark.range(500).selectExpr(
        "1L AS series_id", "string(id) AS point", "1D AS weight"
    )
    readings_df = spark.range(500 * 400 * 2).selectExpr(
        "1L AS series_id",
        "string(id % 500) AS point",
        "timestamp_seconds(3600 * (id DIV 500 % 400)) AS ts_utc",
        "double(id % 2) AS temperature_2m",
    )
    national_df = weather.national_weather(
        weather.pack_spans(readings_df, "temperature_2m"), points_df, "observed"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = collect_records(
            national_df.selectExpr("temp", "spark_partition_id() AS task")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row["temp"] for row in rows] == [0.5] * 400
    assert max(Counter(row["task"] for row in rows).values()) < 400 / 3


def test_interpolation_fills_only_first_step_after_known_value(spark):
    schema = """series_id bigint, issued_at timestamp, ts_utc timestamp,
                temp double, cloud double, radiation double, wind double"""
    temp_by_hour = {0: None, 1: 10.0, 2: None, 3: 14.0, 5: 18.0, 6: None}
    hourly_df = make_df(
        spark,
        schema,
        [(1, hour(0), hour(n), value) for n, value in temp_by_hour.items()],
    )
    actual = values(live_weather.interpolate_half_hours(hourly_df), "temp", "ts_utc")
    assert actual == [None, None, 10, 11, None, None, 14, 15, None, None, 18, 18, None]


def item(time=("2025-01-01T00:00",), **variables):
    return json.dumps({"timezone": "GMT", "hourly": {"time": time, **variables}})


# Synthetic API responses to a single-point request, most of them deliberately malformed.
PAYLOAD_CASES = [
    (item(temperature_2m=[1]), None),
    (f" \n[{item(cloud_cover=None, wind_speed_10m=[None], unknown=[1, 2])}] ", None),
    (item(time=[]), None),
    (None, "no_body"),
    ("", "unreadable"),
    ("null", "unreadable"),
    ("3", "unreadable"),
    ("[3]", "unreadable"),
    ("[null]", "unreadable"),
    (f"[[{item()}]]", "unreadable"),
    (item()[:-1], "unreadable"),
    (item() + "}", "unreadable"),
    (f"{item()},{item()}", "unreadable"),
    (item().replace('"', "'"), "unreadable"),
    ('{"hourly": 3}', "unreadable"),
    ('{"hourly": []}', "unreadable"),
    (item(time="2025-01-01T00:00"), "unreadable"),
    (item(temperature_2m=["warm"]), "unreadable"),
    (item(temperature_2m=[math.nan]), "unreadable"),
    (f"[{item()},{item(temperature_2m=1)}]", "unreadable"),
    ("[]", "count_mismatch"),
    (f"[{item()},{{}}]", "count_mismatch"),
    ('{"error": true}', "bad_time"),
    (item(time=None), "bad_time"),
    (item(time=[None]), "bad_time"),
    (item(time=["2025-02-30T00:00"], temperature_2m=[]), "bad_time"),
    (item(time=["2025-01-01"]), "bad_time"),
    (item(temperature_2m=[1, 2]), "ragged"),
    (item(cloud_cover=[]), "ragged"),
    (item() + ',"x":1', "unreadable"),
    (f'[{item()}],"error":true', "unreadable"),
    (item() + ',"closed":true} garbage', "unreadable"),
    (item() + "] garbage", "unreadable"),
    (item(time=[True]), "unreadable"),
    (item(time=[5]), "unreadable"),
    (item(time=[{"a": 1}]), "unreadable"),
]


def test_invalid_payloads_are_rejected_with_first_validation_error(spark):
    responses = [
        (n, 1, hour(n), ["p"], body) for n, (body, _) in enumerate(PAYLOAD_CASES)
    ]
    parsed_df = payloads.parse_payloads(make_df(spark, "weather_payloads", responses))
    reasons = values(parsed_df.select("payload_id", "reason"), "reason", "payload_id")
    assert [
        (body, reason) for (body, _), reason in zip(PAYLOAD_CASES, reasons)
    ] == PAYLOAD_CASES
    assert values(
        payloads.extract_snapshot_rows(parsed_df), "payload_id", "payload_id"
    ) == [0, 1]


def test_snapshot_keeps_last_duplicate_from_latest_valid_attempt(spark):
    duplicate_hour_json = item(
        time=["2025-01-01T00:00"] * 2, temperature_2m=[8, None], cloud_cover=[9, 2]
    )
    responses = [
        (1, 1, hour(0), ["p"], item(temperature_2m=[9])),
        (
            2,
            1,
            hour(0),
            ["p", "p"],
            f"[{item(temperature_2m=[9])},{duplicate_hour_json}]",
        ),
        (3, 1, hour(0), ["p"], None),
        (4, 1, hour(0), ["q"], None),
    ]
    parsed_df = payloads.parse_payloads(
        make_df(spark, "weather_payloads", responses * 2)
    )
    (row,) = collect_records(payloads.extract_snapshot_rows(parsed_df))
    assert (row["payload_id"], row["temperature_2m"], row["cloud_cover"]) == (
        2,
        None,
        2,
    )
    assert values(payloads.rejected_payloads(parsed_df), "recovered", "payload_id") == [
        True,
        False,
    ]
