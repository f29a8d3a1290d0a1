"""Public holidays, bridge days and school holidays.

Many series share a calendar, so special days are computed once per holiday code and time zone,
then joined to the series by date.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import ColumnOrName, clock
from gridmorrow.functions.days import easter_sunday, is_weekend
from gridmorrow.functions.numbers import holds
from gridmorrow.operators.blocks import BLOCK_DAYS
from gridmorrow.session import estimate_num_partitions

CALENDAR_KEY = ["holidays_code", "timezone"]

# Labels in the school calendar export: the mainland zones, and the "everybody" and "pupils" populations.
SCHOOL_ZONES = ("Zone A", "Zone B", "Zone C")
SCHOOL_POPULATIONS = ("-", "Élèves")


def explode_date_range(
    df: DataFrame,
    start_date: ColumnOrName,
    end_date: ColumnOrName,
    output_col: str = "day_local",
) -> DataFrame:
    """Explode each row into one row per date from ``start_date`` to ``end_date``, inclusive."""
    exploded = df.withColumn(
        output_col, F.explode(clock.epoch_day_range(start_date, end_date))
    )
    return exploded.withColumn(output_col, F.date_from_unix_date(output_col))


def repartition_series(series: DataFrame, config: DataFrame) -> DataFrame:
    """Repartition a table with one row per series before it is exploded into daily rows.

    The partition count is estimated from the number of series in ``config``.
    """
    return series.repartition(
        estimate_num_partitions(config, growth=BLOCK_DAYS), "series_id"
    )


def _school_intervals(calendars: DataFrame, school_records: DataFrame) -> DataFrame:
    """Return the distinct school holiday intervals for each row of ``calendars``, in local dates."""
    filtered_records = school_records.filter(
        F.col("zones").isin(*SCHOOL_ZONES)
        & F.col("population").isin(*SCHOOL_POPULATIONS)
    )
    return (
        filtered_records.withColumns(
            {
                name: clock.parse_iso_timestamp(name)
                for name in ("start_date", "end_date")
            }
        )
        .join(calendars, "holidays_code")
        .groupBy(
            *calendars.columns,
            F.col("zones").alias("school_zone"),
            clock.to_local_date("start_date", "timezone").alias("start_day"),
            clock.to_local_date("end_date", "timezone").alias("end_day"),
        )
        .agg(F.min("description").alias("description"))
        .dropna(subset=["start_day", "end_day"])
    )


def school_holiday_intervals(config: DataFrame, school_records: DataFrame) -> DataFrame:
    """Return each series' distinct school holidays. ``end_day`` is exclusive: the first day back at school."""
    intervals = _school_intervals(
        config.select(*CALENDAR_KEY).distinct(), school_records
    )
    return config.join(intervals, CALENDAR_KEY).select(
        "series_id", "school_zone", "start_day", "end_day", "description"
    )


def _build_holiday_markers(
    calendars: DataFrame, rules: DataFrame, last_day: dt.date
) -> DataFrame:
    """Return three rows per holiday, at an ``offset`` of -1, 0 and 1 days from its date."""
    # Pad the year range, since adjacent days and large Easter offsets can cross a year boundary.
    padding_years = 1 + F.ceil(F.abs(F.coalesce("easter_offset", F.lit(0))) / 365).cast(
        "int"
    )
    years = clock.ascending(
        F.year("first_day") - padding_years, padding_years + last_day.year
    )
    fixed_date = F.format_string("%04d-%d-%d", "year", "month_no", "day_no").try_cast(
        "date"
    )
    movable_date = F.date_add(easter_sunday("year"), "easter_offset")
    return (
        rules.join(calendars, "holidays_code")
        .withColumn("year", F.explode(years))
        .withColumn("holiday", F.coalesce(movable_date, fixed_date))
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .select(
            *CALENDAR_KEY,
            F.date_add("holiday", "offset").alias("day_local"),
            "offset",
            "holiday_name",
        )
    )


def _build_school_holiday_markers(
    calendars: DataFrame, school_records: DataFrame, last_day: dt.date
) -> DataFrame:
    """Return one row for each day of each school holiday interval."""
    holiday_days = explode_date_range(
        _school_intervals(calendars, school_records),
        F.greatest("start_day", "first_day"),
        F.least(F.date_sub("end_day", 1), F.lit(last_day)),
    )
    return holiday_days.select(*CALENDAR_KEY, "day_local", "school_zone")


def build_calendar(
    config: DataFrame, rules: DataFrame, school_records: DataFrame, run_date: dt.date
) -> DataFrame:
    """Build one calendar row per series and day, from ``history_start`` through the end of next year.

    A bridge day is a working day between a holiday and another non-working day.
    """
    last_day = dt.date(run_date.year + 1, 12, 31)
    calendars = config.groupBy(*CALENDAR_KEY).agg(
        F.min("history_start").alias("first_day")
    )
    offset = F.col("offset")
    markers = (
        _build_holiday_markers(calendars, rules, last_day)
        .unionByName(
            _build_school_holiday_markers(calendars, school_records, last_day),
            allowMissingColumns=True,
        )
        .groupBy(*CALENDAR_KEY, "day_local")
        .agg(
            F.sort_array(
                F.collect_set(F.when(offset == 0, F.col("holiday_name")))
            ).alias("names"),
            F.bool_or(offset == -1).alias("holiday_tomorrow"),
            F.bool_or(offset == 1).alias("holiday_yesterday"),
            F.least(F.count("school_zone"), F.lit(len(SCHOOL_ZONES))).alias(
                "zones_off"
            ),
        )
    )
    is_holiday = holds(F.array_size("names") > 0)
    # No working day has a weekend on both sides, so if both conditions are true, one day is a holiday.
    is_prev_day_off = holds("holiday_yesterday") | is_weekend(
        F.date_sub("day_local", 1)
    )
    is_next_day_off = holds("holiday_tomorrow") | is_weekend(F.date_add("day_local", 1))
    is_bridge = (
        ~is_holiday & ~is_weekend("day_local") & is_prev_day_off & is_next_day_off
    )
    return (
        explode_date_range(
            repartition_series(config, config), F.col("history_start"), F.lit(last_day)
        )
        .join(markers, [*CALENDAR_KEY, "day_local"], "left")
        .select(
            "series_id",
            "day_local",
            F.when(is_holiday, F.array_join("names", "; ")).alias("holiday_name"),
            is_holiday.alias("is_holiday"),
            is_bridge.alias("is_bridge"),
            F.coalesce("zones_off", F.lit(0)).cast("int").alias("school_zones_off"),
        )
    )
