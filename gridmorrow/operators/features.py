"""Build model features using only data available at the forecast cutoff.

Lags use calendar days and wall-clock slots rather than elapsed hours, so DST transitions do not
shift them. They are range frames over the mart's daily rows, where each array holds a full day.
The feature table therefore needs one shuffle and one sort of daily rows, and no self-join.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.days import in_christmas_period, is_weekend
from gridmorrow.functions.numbers import holds
from gridmorrow.functions.statistics import array_mean
from gridmorrow.operators.blocks import DayBlocks
from gridmorrow.operators.mart import WEATHER_COLUMNS, half_hours
from gridmorrow.protocol import (
    KNOWN_LAG_DAYS,
    LAST_KNOWN_SLOT,
    OBSERVED,
    SLOTS_PER_DAY,
    STEP_SECONDS,
)

CALENDAR_FEATURES = (
    "dow",
    "month",
    "doy_sin",
    "doy_cos",
    "is_weekend",
    "is_holiday",
    "is_bridge",
    "school_zones_off",
    "holiday_eve",
    "holiday_after",
    "xmas_period",
)
LOAD_FEATURES = (
    "lag_d2_r",
    "lag_d7_r",
    "lag_d14_r",
    "daymean_d2_r",
    "morning_d1_r",
    "morning_trend",
)
TEMPERATURE_FEATURES = (
    "temp",
    "temp_daymean",
    "temp_daymin",
    "temp_daymax",
    "hdd",
    "cdd",
    "temp_d1_mean",
    "temp_d2_mean",
    "temp_minus_d7",
    "temp_minus_level",
)
FEATURES = ("slot", *CALENDAR_FEATURES, *LOAD_FEATURES, *TEMPERATURE_FEATURES)

# Models use observed temperatures for training and forecast temperatures for inference.
FORECAST = "forecast"
FEATURE_VIEWS = (OBSERVED, FORECAST)

LAG_DAYS = (2, 7, 14)
HISTORY_DAYS = max(LAG_DAYS)
# The level is the mean of the last seven fully known days, at least five of which must be non-null.
LEVEL_DAYS = 7
MIN_LEVEL_DAYS = 5
# DST transitions skip or repeat 02:00 and 02:30. Excluding these slots keeps all days comparable.
CLOCK_CHANGE_SLOTS = (4, 5)
FIRST_MORNING_SLOT = 12
# Degrees Celsius below which buildings are heated, and above which they are cooled.
HEATING_BASE_TEMP = 15.0
COOLING_BASE_TEMP = 20.0
DAYS_PER_YEAR = 365.25

BLOCKS = DayBlocks("day_local", back=HISTORY_DAYS, ahead=1)


class FeatureGroup(NamedTuple):
    """Related column expressions, split into sequential passes shared by all groups.

    Each pass can reference columns from earlier passes. The first three operate on daily arrays and
    the last on their elements. Columns with a leading underscore are intermediates for later passes.
    """

    arrays: dict[str, Column]
    within_day: dict[str, Column]
    across_days: dict[str, Column]
    per_half_hour: dict[str, Column]


def _merge_column_dicts(column_dicts: Iterable[dict[str, Column]]) -> dict[str, Column]:
    return {
        name: column for columns in column_dicts for name, column in columns.items()
    }


def _partition_into_blocks(days: DataFrame) -> DataFrame:
    """Apply ``BLOCKS.spread``, shuffling only the first and last timestamp for days without gaps."""
    if "ts_utc" not in days.columns:
        return BLOCKS.spread(days)
    timestamps, first_ts, last_ts, is_contiguous = map(
        F.col, ("ts_utc", "_first", "_last", "_is_whole")
    )
    bounds = {
        "_first": F.get(timestamps, 0),
        "_last": F.get(timestamps, F.array_size(timestamps) - 1),
    }
    expected_timestamps = clock.timestamp_range(STEP_SECONDS, first_ts, last_ts)
    compact_days = (
        days.withColumns(bounds)
        .withColumn(
            "_is_whole",
            holds(F.when(first_ts <= last_ts, timestamps == expected_timestamps)),
        )
        .withColumn("ts_utc", F.when(~is_contiguous, timestamps))
    )
    restored_timestamps = F.when(is_contiguous, expected_timestamps).otherwise(
        timestamps
    )
    return (
        BLOCKS.spread(compact_days)
        .withColumn("ts_utc", restored_timestamps)
        .drop(*bounds, "_is_whole")
    )


def derive_daily_features(days: DataFrame, *groups: FeatureGroup) -> DataFrame:
    """Add the groups' day-level columns to the mart's daily rows."""
    return BLOCKS.gather(
        _partition_into_blocks(days)
        .withColumns(_merge_column_dicts(group.arrays for group in groups))
        .withColumns(_merge_column_dicts(group.within_day for group in groups))
        .withColumns(_merge_column_dicts(group.across_days for group in groups))
    )


def derive_half_hourly_features(days: DataFrame, *groups: FeatureGroup) -> DataFrame:
    """Explode the mart's daily rows into half-hourly rows with all features of the given groups."""
    rows = half_hours(derive_daily_features(days, *groups))
    intermediate_cols = [name for name in rows.columns if name.startswith("_")]
    return rows.withColumns(
        _merge_column_dicts(group.per_half_hour for group in groups)
    ).drop(*intermediate_cols)


def _index_by_slot(name: str) -> Column:
    """Index a day's values by slot, using null for skipped slots and the mean for repeated ones."""
    all_slots = f"sequence(0, {SLOTS_PER_DAY - 1})"
    first_match = f"get({name}, array_position(slot, wanted) - 1)"
    last_match = f"get({name}, size(slot) - array_position(reverse(slot), wanted))"
    first_values, last_values = (
        f"transform({all_slots}, wanted -> {value})"
        for value in (first_match, last_match)
    )
    means = f"zip_with({first_values}, {last_values}, (a, b) -> coalesce((a + b) / 2, a, b))"
    return F.expr(f"if(slot = {all_slots} OR {name} IS NULL, {name}, {means})")


def _lag_by_days(column: str, days_ago: int) -> Column:
    return F.first(column).over(BLOCKS.window(-days_ago, -days_ago))


def _last_known_week_window() -> WindowSpec:
    return BLOCKS.window(1 - KNOWN_LAG_DAYS - LEVEL_DAYS, -KNOWN_LAG_DAYS)


def _recent_level(value_col: str, min_days: int = MIN_LEVEL_DAYS) -> Column:
    week_window = _last_known_week_window()
    return F.when(
        F.count(value_col).over(week_window) >= min_days,
        F.avg(value_col).over(week_window),
    )


def starting_load_group() -> FeatureGroup:
    """Build a cold-start ``load_group`` whose level needs only one day. ``n_days`` counts the days used."""
    group = load_group(min_level_days=1)
    group.across_days["n_days"] = F.count("day_mean").over(_last_known_week_window())
    return group


def load_group(min_level_days: int = MIN_LEVEL_DAYS) -> FeatureGroup:
    """Build the recent ``level``, plus the target ``y_ratio`` and load history normalized by it.

    Tree models cannot extrapolate to unseen load levels, but they can predict a ratio to the level.
    Ratios also put large and small series on the same scale, so one model can serve them all.
    """
    level = _recent_level("day_mean", min_level_days)

    def slice_slots(first_slot: int, last_slot: int) -> Column:
        return F.slice("_slot_loads", first_slot + 1, last_slot - first_slot + 1)

    dst_safe_loads = F.concat(
        slice_slots(0, min(CLOCK_CHANGE_SLOTS) - 1),
        slice_slots(max(CLOCK_CHANGE_SLOTS) + 1, SLOTS_PER_DAY - 1),
    )
    morning_mean_d1 = _lag_by_days("morning_mean", 1)
    return FeatureGroup(
        arrays={"_slot_loads": _index_by_slot("y")},
        within_day={
            "day_mean": array_mean(dst_safe_loads),
            "morning_mean": array_mean(
                slice_slots(FIRST_MORNING_SLOT, LAST_KNOWN_SLOT)
            ),
        },
        across_days={
            "level": level,
            "daymean_d2_r": F.try_divide(_lag_by_days("day_mean", 2), level),
            "morning_d1_r": F.try_divide(morning_mean_d1, level),
            "morning_trend": F.try_divide(
                morning_mean_d1, _lag_by_days("morning_mean", 8)
            ),
            **{f"_loads_d{n}": _lag_by_days("_slot_loads", n) for n in LAG_DAYS},
        },
        per_half_hour={
            "y_ratio": F.try_divide("y", "level"),
            **{
                f"lag_d{n}_r": F.try_divide(F.get(f"_loads_d{n}", "slot"), "level")
                for n in LAG_DAYS
            },
        },
    )


def calendar_group() -> FeatureGroup:
    """Build the weekday, seasonality and holiday features."""
    day = F.col("day_local")
    season_angle = 2 * F.pi() * F.dayofyear(day) / DAYS_PER_YEAR
    flags = {
        "is_weekend": is_weekend(day),
        "is_holiday": F.col("is_holiday"),
        "is_bridge": F.col("is_bridge"),
        "holiday_eve": holds(_lag_by_days("is_holiday", -1)),
        "holiday_after": holds(_lag_by_days("is_holiday", 1)),
        "xmas_period": in_christmas_period(day),
    }
    return FeatureGroup(
        arrays={},
        within_day={},
        across_days={
            "dow": F.weekday(day),
            "month": F.month(day),
            "doy_sin": F.sin(season_angle),
            "doy_cos": F.cos(season_angle),
            **{name: flag.cast("int") for name, flag in flags.items()},
        },
        per_half_hour={},
    )


def temperature_group(*views: str) -> FeatureGroup:
    """Build the temperature features for each view, named ``<view>_<feature>``.

    Earlier days use the observed temperature where available. The exception is D-1 in the
    forecast view, because that afternoon has not been observed yet at the cutoff.
    """
    filled_temps = F.expr(
        "zip_with(temp_obs, temp_fc, (measured, forecast) -> nvl(measured, forecast))"
    )
    past_temps = F.coalesce(filled_temps, "temp_obs", "temp_fc")
    group = FeatureGroup(
        arrays={"_past": past_temps},
        within_day={
            "_past_slots": _index_by_slot("_past"),
            "_past_mean": array_mean("_past"),
        },
        across_days={"_past_d7": _lag_by_days("_past_slots", 7)},
        per_half_hour={},
    )
    temp_mean_d2 = _lag_by_days("_past_mean", 2)
    past_week_mean = _recent_level("_past_mean")
    for view in views:
        temp = F.col("temp_obs" if view == OBSERVED else "temp_fc")
        mean_col = f"{view}_temp_daymean"
        group.within_day.update(
            {
                mean_col: array_mean(temp),
                f"{view}_temp_daymin": F.array_min(temp),
                f"{view}_temp_daymax": F.array_max(temp),
            }
        )
        group.across_days.update(
            {
                f"{view}_temp_d1_mean": _lag_by_days(
                    "_past_mean" if view == OBSERVED else mean_col, 1
                ),
                f"{view}_temp_d2_mean": temp_mean_d2,
                f"{view}_temp_minus_level": F.col(mean_col) - past_week_mean,
            }
        )
        group.per_half_hour.update(
            {
                f"{view}_temp": temp,
                f"{view}_hdd": _positive_part(HEATING_BASE_TEMP - temp),
                f"{view}_cdd": _positive_part(temp - COOLING_BASE_TEMP),
                f"{view}_temp_minus_d7": temp - F.get("_past_d7", "slot"),
            }
        )
    return group


def _positive_part(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest(value, 0)``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def build_all_features(
    days: DataFrame,
    views: tuple[str, ...] = FEATURE_VIEWS,
    load: Callable[[], FeatureGroup] = load_group,
) -> DataFrame:
    """Build all half-hourly features, with one set of temperature features per view."""
    rows = derive_half_hourly_features(
        days, load(), calendar_group(), temperature_group(*views)
    )
    return rows.drop(
        "ts_local",
        "bench_d0",
        "source",
        "holiday_name",
        "day_mean",
        "morning_mean",
        *WEATHER_COLUMNS,
    )


def view_column_name(view: str, feature: str) -> str:
    """Return the column name of a feature in the given view."""
    return f"{view}_{feature}" if feature in TEMPERATURE_FEATURES else feature


def select_weather_view(features: DataFrame, view: str) -> DataFrame:
    """Strip the view prefix from the given view's temperature feature columns."""
    return features.withColumnsRenamed(
        {view_column_name(view, name): name for name in TEMPERATURE_FEATURES}
    )


def unpivot_weather_views(features: DataFrame) -> DataFrame:
    """Unpivot each row into one row per ``weather_view``, with that view's features."""
    feature_exprs = [
        f"if(measured, {view_column_name(OBSERVED, name)}, {view_column_name(FORECAST, name)}) AS {name}"
        for name in TEMPERATURE_FEATURES
    ]
    return features.withColumn("measured", F.explode(F.lit([True, False]))).selectExpr(
        "*", f"if(measured, '{OBSERVED}', '{FORECAST}') AS weather_view", *feature_exprs
    )
