"""Build the modelling table: a complete half-hourly UTC grid per series, with nulls for gaps.

The table is assembled as one row per series and day, with each half-hourly column stored as an
array. Sources are joined by UTC day and then sliced into local days, so joins and windows process
1/48 of the rows, and time zones are looked up per day rather than per half-hour.
``half_hours`` explodes local days into the flat table, and ``pack_days`` is its inverse.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.numbers import holds
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.operators.calendars import explode_date_range, repartition_series
from gridmorrow.operators.consumption import STAGED_VALUE_COLUMNS
from gridmorrow.operators.packing import (
    UTC_DAY_KEY,
    elements,
    join_aligned_entries,
    pack_entries,
)
from gridmorrow.protocol import (
    FORECAST_D1,
    OBSERVED,
    SLOTS_PER_DAY,
    STEP_SECONDS,
    WEATHER_VARIABLES,
)

DAY_KEY = ["series_id", "day_local"]

# The grid extends this many UTC days past the run date, which covers tomorrow in any time zone.
HORIZON_DAYS = 2

WEATHER_COLUMNS = [
    f"{name}_{view}" for view in ("obs", "fc") for name in WEATHER_VARIABLES.values()
]
FILLED_COLUMN = "temp_fc_filled"
# Source-to-mart column mappings per national weather view: the subset used by features, then the full set.
TEMPERATURE_COLUMNS_BY_VIEW = {
    OBSERVED: {"temp": "temp_obs"},
    FORECAST_D1: {"temp": "temp_fc", "filled": FILLED_COLUMN},
}
ALL_WEATHER = TEMPERATURE_COLUMNS_BY_VIEW | {
    OBSERVED: {name: f"{name}_obs" for name in WEATHER_VARIABLES.values()}
}

FLAG_COLUMNS = (FILLED_COLUMN, "overlaid")
HALF_HOURLY_COLUMNS = (
    "ts_local",
    "slot",
    *STAGED_VALUE_COLUMNS,
    *WEATHER_COLUMNS,
    *FLAG_COLUMNS,
)
CALENDAR_COLUMNS = ("is_holiday", "holiday_name", "is_bridge", "school_zones_off")

# In any time zone, a local day lies within the UTC day of the same date and the two adjacent days.
ADJACENT_DAY_BLOCKS = DayBlocks("day_utc", back=1, ahead=1)


def day_after_horizon(run_date: dt.date) -> dt.date:
    """Return the first UTC day past the horizon. A series' grid includes it only if its load data extends that far."""
    return run_date + dt.timedelta(days=HORIZON_DAYS + 1)


def utc_grid(
    config: DataFrame, loads_after_horizon: DataFrame, run_date: dt.date
) -> DataFrame:
    """Build a date spine with one row per series and date, plus the grid's ``first_step`` and ``last_step``.

    The grid runs from ``history_start`` to the later of the horizon and the end of ``loads_after_horizon``.
    It is padded with one date at each end for local days that only partly overlap it.
    """
    horizon = clock.add_seconds(
        clock.midnight_utc(F.lit(day_after_horizon(run_date))), -STEP_SECONDS
    )
    latest_load_times = loads_after_horizon.groupBy("series_id").agg(
        F.max("ts_utc").alias("reach")
    )
    last_ts = F.greatest("reach", horizon)
    bounds = config.join(latest_load_times, "series_id", "left").withColumns(
        {
            "first_step": clock.timestamp_to_step(clock.midnight_utc("history_start")),
            "last_step": clock.timestamp_to_step(last_ts),
            "first_date": F.date_sub("history_start", 1),
            "last_date": F.date_add(clock.to_utc_date(last_ts), 1),
        }
    )
    dates = explode_date_range(
        repartition_series(bounds, config), "first_date", "last_date", "day_utc"
    )
    return dates.select(*UTC_DAY_KEY, "timezone", "first_step", "last_step")


def _join_on_utc_days(
    grid: DataFrame, packed: DataFrame, step_seconds: int
) -> DataFrame:
    """Join each UTC day's ``entries`` and align them to timestamps spaced ``step_seconds`` apart."""
    day_start = clock.midnight_utc("day_utc")
    expected_timestamps = clock.timestamp_range(
        step_seconds,
        day_start,
        clock.add_seconds(day_start, clock.DAY_SECONDS - step_seconds),
    )
    return join_aligned_entries(grid, packed, UTC_DAY_KEY, expected_timestamps)


def with_load(
    grid: DataFrame, daily_loads: DataFrame, measures: tuple[str, ...]
) -> DataFrame:
    """Join the staged measures and their source to the ``utc_grid``."""
    joined = _join_on_utc_days(grid, daily_loads, STEP_SECONDS)
    return joined.select(
        *grid.columns, *(f"entries.{name}" for name in (*measures, "source"))
    )


def with_weather(
    grid: DataFrame, hourly: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Join the mapped columns of one weather view to the ``utc_grid`` at hourly resolution."""
    packed = pack_entries(
        hourly.withColumn("day_utc", clock.to_utc_date("ts_utc")),
        UTC_DAY_KEY,
        column_mapping,
    )
    joined = _join_on_utc_days(grid, packed, clock.HOUR_SECONDS)
    rename_exprs = [
        f"entries.{source_col} AS {target_col}"
        for source_col, target_col in column_mapping.items()
    ]
    return joined.selectExpr(*grid.columns, *rename_exprs)


def with_calendar(grid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar to the ``utc_grid``, treating each date as the local day it will be converted to."""
    calendar_by_date = calendar.withColumnRenamed("day_local", "day_utc").hint("merge")
    calendar_defaults = {"is_holiday": False, "is_bridge": False, "school_zones_off": 0}
    return grid.join(calendar_by_date, UTC_DAY_KEY, "left").fillna(calendar_defaults)


def to_local_days(grid: DataFrame) -> DataFrame:
    """Slice the ``utc_grid`` into local days of 46, 48 or 50 half-hours, aligned with ``ts_utc``.

    Weather keeps its value on the hour and uses the mean of the two adjacent hours at half past.
    That mean is null if either hour is null, and is flagged as filled if either hour was filled.

    ``opens`` and ``closes`` are the day's local midnights in half-hour steps. ``begins`` and ``ends``
    bound its overlap with the grid, which is sliced from three UTC days at offset ``skipped``.
    """
    load_cols = [name for name in STAGED_VALUE_COLUMNS if name in grid.columns]
    weather_cols = [
        name for name in (*WEATHER_COLUMNS, FILLED_COLUMN) if name in grid.columns
    ]
    prev_day_window = ADJACENT_DAY_BLOCKS.window(-1, -1)
    next_day_window = ADJACENT_DAY_BLOCKS.window(1, 1)
    day_start, day_end = (
        clock.local_midnight(F.date_add("day_utc", n), "timezone") for n in (0, 1)
    )
    with_adjacent_days = ADJACENT_DAY_BLOCKS.spread(grid).withColumns(
        {
            **{
                f"{name}_before": F.first(name).over(prev_day_window)
                for name in load_cols + weather_cols
            },
            **{
                f"{name}_after": F.first(name).over(next_day_window)
                for name in load_cols + weather_cols
            },
            "opens": clock.timestamp_to_step(day_start),
            "closes": clock.timestamp_to_step(day_end),
            "steady": F.unix_seconds(day_end) - F.unix_seconds(day_start)
            == clock.DAY_SECONDS,
        }
    )
    first_ts = clock.step_to_timestamp("begins")
    last_ts = clock.step_to_timestamp("ends")
    return (
        ADJACENT_DAY_BLOCKS.gather(with_adjacent_days)
        .selectExpr(
            "*",
            "greatest(first_step, opens) AS begins",
            "least(last_step, closes - 1) AS ends",
        )
        .filter("begins <= ends")
        .withColumns(
            {
                "ts_utc": clock.timestamp_range(STEP_SECONDS, first_ts, last_ts),
                "skipped": F.expr(
                    f"int(begins - (unix_date(day_utc) - 1L) * {SLOTS_PER_DAY})"
                ),
                "length": F.expr("int(ends - begins + 1)"),
            }
        )
        .select(
            "series_id",
            F.col("day_utc").alias("day_local"),
            "ts_utc",
            *_local_time_columns(first_ts, last_ts),
            *map(_slice_half_hourly, load_cols),
            *map(_slice_hourly, weather_cols),
            *(name for name in CALENDAR_COLUMNS if name in grid.columns),
        )
    )


def _local_time_columns(first: Column, last: Column) -> list[Column]:
    """Build ``ts_local`` and ``slot`` as sequences, converting each timestamp only on DST transition days."""
    is_24h_day = F.col("steady")
    local_bounds = (
        clock.wall_clock(clock.to_local_timestamp(bound, "timezone"))
        for bound in (first, last)
    )
    timestamp_sequence = F.when(
        is_24h_day, clock.timestamp_range(STEP_SECONDS, *local_bounds)
    )
    slot_sequence = F.when(
        is_24h_day, F.expr("sequence(int(begins - opens), int(ends - opens))")
    )
    converted_timestamps = F.expr(
        "transform(ts_utc, instant -> from_utc_timestamp(instant, timezone))"
    )
    return [
        timestamp_sequence.otherwise(
            F.transform(converted_timestamps, clock.wall_clock)
        ).alias("ts_local"),
        slot_sequence.otherwise(F.transform(converted_timestamps, clock.slot)).alias(
            "slot"
        ),
    ]


def _concat_adjacent_days_sql(name: str, values_per_day: int) -> str:
    """Build SQL that concatenates the previous, current and next day's arrays, or yields null if all are null."""
    day_cols = (f"{name}_before", name, f"{name}_after")
    padded_arrays = ", ".join(
        f"nvl({day_col}, array_repeat(NULL, {values_per_day}))" for day_col in day_cols
    )
    return f"nvl2(coalesce({', '.join(day_cols)}), concat({padded_arrays}), NULL)"


def _slice_half_hourly(name: str) -> Column:
    return F.expr(
        f"slice({_concat_adjacent_days_sql(name, SLOTS_PER_DAY)}, skipped + 1, length) AS {name}"
    )


def _slice_hourly(name: str) -> Column:
    prev_value = "hours[shiftright(step, 1)]"
    next_value = "hours[shiftright(step + 1, 1)]"
    value_sql = (
        f"{prev_value} OR {next_value}"
        if name == FILLED_COLUMN
        else f"({prev_value} + {next_value}) / 2"
    )
    slice_sql = f"transform(nvl2(hours, sequence(skipped, skipped + length - 1), NULL), step -> {value_sql})"
    # The outer transform only binds the array to ``hours``, so it is not concatenated again for each step.
    hours_sql = _concat_adjacent_days_sql(name, SLOTS_PER_DAY // 2)
    return F.expr(f"transform(array({hours_sql}), hours -> {slice_sql})[0] AS {name}")


def with_all_weather_columns(days: DataFrame) -> DataFrame:
    """Add any missing weather columns as typed nulls."""
    missing_cols = [name for name in WEATHER_COLUMNS if name not in days.columns]
    return days.selectExpr(
        "*", *(f"CAST(NULL AS array<double>) AS {name}" for name in missing_cols)
    )


def overlay_forecast(
    days: DataFrame, live_weather: DataFrame, config: DataFrame
) -> DataFrame:
    """Overwrite forecast weather for every half-hour in ``live_weather``, even if the live value is null."""
    variables = WEATHER_VARIABLES.values()
    live_with_day = live_weather.join(
        config.select("series_id", "timezone"), "series_id"
    ).withColumn("day_local", clock.to_local_date("ts_utc", "timezone"))

    def overlay_variable(name: str) -> Column:
        def select_value(entry: Column, position: Column) -> Column:
            return F.when(entry.isNull(), F.get(f"{name}_fc", position)).otherwise(
                entry[name]
            )

        return F.coalesce(F.transform("entries", select_value), f"{name}_fc")

    return (
        join_aligned_entries(
            days,
            pack_entries(live_with_day, DAY_KEY, variables),
            DAY_KEY,
            F.col("ts_utc"),
        )
        .withColumns({f"{name}_fc": overlay_variable(name) for name in variables})
        .withColumn("overlaid", F.transform("entries", F.isnotnull))
        .drop("entries", "held")
    )


def half_hours(days: DataFrame) -> DataFrame:
    """Explode local days into one row per half-hour, repeating the day-level columns."""
    values = elements(
        (name for name in HALF_HOURLY_COLUMNS if name in days.columns),
        F.col("position"),
    )
    flags = {name: holds(values[name]) for name in FLAG_COLUMNS if name in values}
    return (
        days.select("*", F.posexplode("ts_utc").alias("position", "instant"))
        .withColumns({"ts_utc": F.col("instant"), **values, **flags})
        .drop("position", "instant")
    )


def pack_days(mart: DataFrame) -> DataFrame:
    """Pack the mart columns present in a flat table into daily rows. Inverse of ``half_hours``."""
    value_cols = [name for name in HALF_HOURLY_COLUMNS if name in mart.columns]
    group_cols = [
        *DAY_KEY,
        *(name for name in CALENDAR_COLUMNS if name in mart.columns),
    ]
    packed = pack_entries(mart, group_cols, value_cols)
    return packed.select(
        *group_cols, *(f"entries.{name}" for name in ("ts_utc", *value_cols))
    )
