"""Synthetic load series that cover edge cases. All data, including malformed values, is generated for tests.

Covers cases missing from the sample data: time zones with large UTC offsets, quarter-hour offsets,
half-hour DST shifts or midnight DST transitions; load beyond the horizon; a load level of zero;
and series that appear in only some of the tables.
"""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from pathlib import Path
from zoneinfo import ZoneInfo

from gridmorrow.plans import DEFAULT_RUN_TIME as NOW
from gridmorrow.protocol import WEATHER_VARIABLES
from tests.support import at, day, append_landing_file

HALF_HOUR = dt.timedelta(minutes=30)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

# These pass every data quality check. UNTRAINED has no champion model; EARLY_BIRD already has tomorrow's forecast.
VETERAN = 1
STEADY = 2
UNTRAINED = 3
EARLY_BIRD = 4
CLEAN_SERIES = (VETERAN, STEADY, UNTRAINED, EARLY_BIRD)
FAR_AHEAD = 8
SWITCHED_OFF = 9
NOT_STARTED = 10
UNCONFIGURED = 99

SERIES = {
    VETERAN: ("Europe/Paris", "2024-12-05"),
    STEADY: ("Pacific/Auckland", "2025-09-20"),
    UNTRAINED: ("Asia/Kathmandu", "2025-12-25"),
    EARLY_BIRD: ("America/St_Johns", "2025-10-25"),
    5: ("Australia/Lord_Howe", "2025-09-25"),
    6: ("America/Havana", "2025-10-20"),
    7: ("America/Santiago", "2025-08-28"),
    FAR_AHEAD: ("Pacific/Kiritimati", "2025-12-28"),
    SWITCHED_OFF: ("Europe/Lisbon", "2025-10-15"),
    NOT_STARTED: ("Etc/GMT+12", "2026-01-22"),
    UNCONFIGURED: ("UTC", "2025-12-20"),
}
POINT_WEIGHTS = {"L'Île": 8.0, "Nord": 1.5, "Sud": 0.5}
DIRTY_NUMERIC_STRINGS = [
    "ND",
    "NaN",
    "",
    "48 250",
    "1e999",
    "5d",
    "\t51000",
    "0",
    "-300",
    " +5.1e4 ",
    ".5",
    None,
]


def _datetime_range(
    start: dt.datetime, end: dt.datetime, step: dt.timedelta
) -> list[dt.datetime]:
    return [start + n * step for n in range((end - start) // step + 1)]


def _synthetic_temperature(series: int, timestamp: dt.datetime) -> float:
    days = timestamp.timestamp() / 86400
    drift = 6 if timestamp > at("2025-12-01") else 0
    return round(
        7 + drift + 6 * math.sin(days / 2.3 + series) + 3 * math.sin(days * math.tau), 1
    )


class _SeriesGenerator:
    def __init__(self, series: int, tables: dict[str, list]):
        self.id = series
        self.tables = tables
        self.random = random.Random(series)
        self.zone = ZoneInfo(SERIES[series][0])
        self.start = at(SERIES[series][1])

    def rarely(self, probability: float = 0.01) -> bool:
        return self.id not in CLEAN_SERIES and self.random.random() < probability

    def load(self, timestamp: dt.datetime) -> float:
        if self.id == SWITCHED_OFF and at("2025-11-20") < timestamp < at("2025-12-05"):
            return 0.0
        local_time = timestamp.astimezone(self.zone)
        daily_profile = 8000 * math.sin(
            (local_time.hour + local_time.minute / 60 - 6) / 24 * math.tau
        )
        heating_load = 700 * max(15 - _synthetic_temperature(self.id, timestamp), 0)
        return float(
            round(
                50000
                + daily_profile
                + heating_load
                - 5000 * (local_time.weekday() >= 5)
            )
        )

    def guess(self, timestamp: dt.datetime, bias: float) -> float | None:
        prediction = self.load(timestamp) * (bias + self.random.gauss(0, 0.02))
        return None if self.rarely(0.003) else round(prediction, 3) + 0.0001

    def actual(self, timestamp: dt.datetime) -> float | None:
        return (
            self.random.choice([None, 0.0, -10.0])
            if self.rarely(0.003)
            else self.load(timestamp)
        )

    def add(self, table: str, *row) -> None:
        self.tables[table] += [row] * (
            2 if table != "backtest_forecasts" and self.rarely() else 1
        )

    def configure(self) -> None:
        periods = [
            None,
            {"start_day": day("2025-11-03"), "end_day": day("2025-11-05")},
            {"start_day": day("2025-11-05"), "end_day": day("2025-11-06")},
            {"start_day": day("2025-11-20"), "end_day": day("2025-11-10")},
            {"start_day": day("2025-10-01")},
        ]
        eval_start = (self.start + 20 * DAY).date()
        calendar_code = "AB"[self.id % 2]
        excluded_periods = [periods, [], None][self.id % 3]
        self.tables["series_config"].append(
            (
                self.id,
                None,
                self.zone.key,
                calendar_code,
                self.start.date(),
                eval_start,
                excluded_periods,
            )
        )

    def export(
        self, feed: str, fetched_at: dt.datetime, timestamps: list, factor: float
    ) -> None:
        for timestamp in timestamps:
            load = (
                f"{self.load(timestamp) * factor:.0f}"
                if timestamp < fetched_at
                else None
            )
            benchmark = f"{self.load(timestamp) * 0.98:.0f}"
            if self.rarely():
                self.add(
                    "load_feed",
                    self.id,
                    feed,
                    fetched_at,
                    timestamp,
                    "50000",
                    None,
                    "1",
                )
            if self.rarely():
                load, benchmark = self.random.sample(DIRTY_NUMERIC_STRINGS, 2)
            event_time = None if self.rarely(0.003) else timestamp
            self.add(
                "load_feed",
                self.id,
                feed,
                fetched_at,
                event_time,
                load,
                benchmark,
                benchmark,
            )

    def publish_load(self) -> None:
        consolidated_times = _datetime_range(
            self.start - DAY, at("2026-01-12"), HALF_HOUR
        )
        self.export("consolidated", NOW - 9 * DAY, consolidated_times[-300:-100], 1.0)
        self.export("consolidated", NOW - 2 * HOUR, consolidated_times, 1.01)
        self.export("consolidated", NOW - HOUR, consolidated_times[-100:], 1.5)
        end = at("2026-01-25T07:45" if self.id == FAR_AHEAD else "2026-01-22T06:00")
        realtime_times = _datetime_range(at("2026-01-10"), end, HALF_HOUR / 2)
        self.export("realtime", NOW - DAY, [*realtime_times, end + 9 * HOUR], 0.999)
        self.export("realtime", NOW, realtime_times, 1.0)
        self.export("Realtime", NOW + HOUR, realtime_times[:5], 2.0)

    def reading(self, value: float) -> float | None:
        return self.random.choice([None, math.nan, 99.9]) if self.rarely() else value

    def publish_weather(self) -> None:
        for point, weight in POINT_WEIGHTS.items():
            self.tables["weather_points"].append((self.id, point, 0.0, 0.0, weight))
        for point in [*POINT_WEIGHTS, "nord"][: 3 if self.id in CLEAN_SERIES else 4]:
            for hour in _datetime_range(self.start - DAY, NOW, HOUR):
                key = (self.id, point, hour)
                temperature = _synthetic_temperature(self.id, hour) + len(point) / 8
                for delay in (
                    [HOUR, 40 * DAY]
                    if self.rarely() and hour < NOW - 40 * DAY
                    else [HOUR]
                ):
                    readings = map(
                        self.reading, (temperature, 50.5, 100.0 + delay.days, 9.0)
                    )
                    self.add("weather_observed", *key, hour + delay, *readings)
                if not self.rarely(0.002):
                    self.add(
                        "weather_runs",
                        *key,
                        temperature + 0.25,
                        self.reading(temperature - 0.5),
                    )
                if self.rarely(0.5):
                    self.add("weather_fallback", *key, self.reading(temperature))

    def publish_snapshots(self) -> None:
        for age_days in (1, 0):
            hours = _datetime_range(
                at("2026-01-18") - age_days * DAY,
                at("2026-01-22T23:00") - age_days * DAY,
                HOUR,
            )
            hours = [hour for hour in hours if not self.rarely(0.1)]
            point_payloads = []
            for _ in POINT_WEIGHTS:
                values = [
                    None if self.rarely(0.03) else _synthetic_temperature(self.id, h)
                    for h in hours
                ]
                variables = [name for name in WEATHER_VARIABLES if not self.rarely(0.1)]
                times = [f"{hour:%Y-%m-%dT%H:%M}" for hour in hours]
                point_payloads.append(
                    {"hourly": {"time": times, **dict.fromkeys(variables, values)}}
                )
            body = json.dumps(point_payloads)
            for attempt, payload in enumerate([body[:-9], body]):
                request = (self.id, NOW - age_days * DAY, list(POINT_WEIGHTS))
                self.add(
                    "weather_payloads",
                    self.id * 100 - age_days * 10 + attempt,
                    *request,
                    payload,
                )

    def publish_forecasts(self) -> None:
        last_day = day("2026-01-21" if self.id == EARLY_BIRD else "2026-01-20")
        go_live_day = day("2025-12-01" if self.id % 2 else "2026-01-05")
        for timestamp in _datetime_range(self.start - DAY, NOW + 2 * DAY, HALF_HOUR):
            target_day = timestamp.astimezone(self.zone).date()
            if target_day < day("2026-01-10") and not day(
                "2025-11-12"
            ) < target_day < day("2025-11-19"):
                predictions = [
                    self.guess(timestamp, bias) for bias in (0.98, 1.01, 1.0)
                ]
                self.add(
                    "backtest_forecasts",
                    self.id,
                    timestamp,
                    target_day,
                    self.actual(timestamp),
                    *predictions,
                )
            if not go_live_day <= target_day <= last_day:
                continue
            for attempt in range(2 if target_day.day % 9 == 0 else 1):
                issued_at = at(target_day.isoformat()) - 13 * HOUR + attempt * HOUR
                predictions = [
                    self.guess(timestamp, bias) for bias in (1.2, 1.2, 0.97, 1.3, 0.98)
                ]
                actual = (
                    self.actual(timestamp) if target_day < day("2026-01-17") else None
                )
                source = actual and ("manual" if self.rarely() else "realtime")
                if attempt or not self.rarely():
                    key = (self.id, target_day, timestamp, issued_at)
                    self.add(
                        "forecast_issues",
                        *key,
                        "v1",
                        *predictions,
                        actual,
                        source or None,
                    )

    def publish_runs(self) -> None:
        params = [None, {"num_rounds": 200, "learning_rate": 0.001, "num_leaves": 3}][
            self.id % 2 == 0
        ]
        for run_index, score in enumerate([3.0, 2.5, None, 2.0]):
            decided_at = at("2026-01-05") + run_index // 2 * 7 * DAY
            run = (
                self.id * 10 + run_index,
                self.id,
                decided_at,
                f"v{run_index}",
                (decided_at - DAY).date(),
            )
            self.tables["training_runs"].append(
                (*run, self.rarely(0.3), score, 2.5, params)
            )


def write_fleet(landing_dir: Path) -> None:
    """Generate all input tables and write them to the landing directory."""
    tables = defaultdict(list)
    for series in (_SeriesGenerator(series_id, tables) for series_id in SERIES):
        if series.id != UNCONFIGURED:
            series.configure()
        if series.id != UNTRAINED:
            series.publish_runs()
        if series.id != NOT_STARTED:
            series.publish_load()
            series.publish_weather()
            series.publish_snapshots()
            series.publish_forecasts()
    tables["holiday_rules"] = [
        ("A", "New Year", 1, 1),
        ("A", "Épiphanie", 1, 6),
        ("A", "Kings", 1, 6),
        ("A", "Kings", 1, 6),
        ("A", "Leap day", 2, 29),
        ("A", "Incomplete", 3, None),
        ("A", "Just off the grid", 1, 24),
        ("B", "Ascension", 7, 7, 39),
        ("B", "Long before Easter", None, None, -110),
        ("B", "Remembrance", 11, 11),
        ("B", "Impossible", 13, 40),
    ]
    tables["school_holidays"] = [
        (calendar_code, zone, "-", name, start, end)
        for calendar_code in "AB"
        for zone in ("Zone A", "Zone B", "zone c")
        for name, start, end in [
            ("Winter", "2025-12-19T23:00:00+00:00", "2026-01-05T00:00:00+01:00"),
            (None, "2025-12-19T23:00:00Z", "2026-01-04T23:00:00"),
            ("Overlap", "2025-12-30T00:00:00-03:30", "2026-01-08T00:00:00-03:30"),
            ("Reversed", "2025-11-10T00:00:00+00:00", "2025-11-01T00:00:00+00:00"),
            ("Open", "2025-10-01T00:00:00+00:00", "to be set"),
        ]
    ]
    for name, rows in tables.items():
        append_landing_file(landing_dir, name, rows)
