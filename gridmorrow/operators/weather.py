"""Aggregate hourly point weather into one population-weighted value per series and hour.

Point weather is by far the largest input, so it is packed into spans of hours (see ``packing``).
A series may have any number of points. To avoid skew, every grouping key includes the span and
aggregations combine map-side, spreading a large series over a thousand groups per year of history.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.numbers import round_for_comparison, finite_or_null
from gridmorrow.operators.packing import (
    SPAN_HOURS,
    SPAN_KEY,
    hourly_array_expr,
    pack_hours,
    span_hour_timestamp,
    unpack_hours,
)
from gridmorrow.protocol import CUTOFF_HOUR, FORECAST_D1, OBSERVED, WEATHER_VARIABLES
from gridmorrow.skew import skew_join_aggregate

POINT_KEY = ["series_id", "point"]
POINT_HOUR_KEY = [*POINT_KEY, "ts_utc"]
YEAR_KEY = ["series_id", "utc_year"]
VINTAGES = ("day1", "day2", "fallback")

# Gap-filled points are excluded from the mean if the others have at least this share of the weight.
MIN_CLEAN_SHARE = 0.8


def get_latest_observations(observed_df: DataFrame) -> DataFrame:
    """Return the latest fetched row per point and hour as spans, even if its values are null.

    Rows with the same fetch time are duplicates, so applying ``max_by`` to each variable yields
    a consistent row and lets Spark prune the columns that a query does not use.
    """
    return pack_hours(
        observed_df.withColumns(
            {name: finite_or_null(name) for name in WEATHER_VARIABLES}
        ),
        fetched_at="max(fetched_at)",
        **{name: f"max_by({name}, fetched_at)" for name in WEATHER_VARIABLES},
    )


def forecast_vintages(runs_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    """Return the ``day1``, ``day2`` and ``fallback`` temperature forecasts as spans.

    A single aggregation over the union both deduplicates rows and acts as a full outer join.
    """
    archived_temps_df = runs_df.select(
        *POINT_HOUR_KEY,
        finite_or_null("temperature_2m_previous_day1").alias("day1"),
        finite_or_null("temperature_2m_previous_day2").alias("day2"),
    )
    fallback_temps_df = fallback_df.select(
        *POINT_HOUR_KEY, finite_or_null("temperature_2m").alias("fallback")
    )
    return pack_spans(
        archived_temps_df.unionByName(fallback_temps_df, allowMissingColumns=True),
        *VINTAGES,
    )


def pack_spans(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows and pack them into spans, assuming one distinct value per point and hour."""
    return pack_hours(df, **{name: f"max({name})" for name in columns})


def with_morning_flags(spans_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Filter to the configured series and flag hours before the local cutoff hour as ``morning``.

    Time zone conversion is slow, so a span's hours are only converted individually if its first
    and last hours show that the UTC offset changed.
    """

    def get_local_timestamp(hour_index: Column | int) -> Column:
        return clock.to_local_timestamp(span_hour_timestamp(hour_index), "timezone")

    has_fixed_offset = F.expr(
        f"closes - opens = {(SPAN_HOURS - 1) * clock.HOUR_SECONDS}"
    )
    fixed_offset_flags = hourly_array_expr(
        f"pmod(floor(opens / {clock.HOUR_SECONDS}) + {{n}}, 24) < {CUTOFF_HOUR}"
    )
    hour_indices = F.expr(f"sequence(0, {SPAN_HOURS - 1})")
    converted_flags = F.transform(
        hour_indices, lambda i: clock.hour(get_local_timestamp(i)) < CUTOFF_HOUR
    )
    return (
        spans_df.join(config_df.select("series_id", "timezone"), "series_id")
        .withColumns(
            {
                "opens": F.unix_seconds(get_local_timestamp(0)),
                "closes": F.unix_seconds(get_local_timestamp(SPAN_HOURS - 1)),
            }
        )
        .select(
            *spans_df.columns,
            F.when(has_fixed_offset, fixed_offset_flags)
            .otherwise(converted_flags)
            .alias("morning"),
        )
    )


def day_ahead_temperature(vintages_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return the temperature forecast available at the cutoff as spans, with gaps filled.

    The one-day-ahead forecast of an afternoon hour is issued after the noon cutoff, so afternoons
    use the two-day-ahead forecast. ``filled`` flags every hour missing from the archive.
    """
    return (
        with_morning_flags(vintages_df, config_df)
        .withColumn(
            "archived", hourly_array_expr("if(morning[{n}], day1[{n}], day2[{n}])")
        )
        .select(
            *SPAN_KEY,
            "present",
            hourly_array_expr("coalesce(archived[{n}], fallback[{n}])").alias(
                "temperature_2m"
            ),
            hourly_array_expr("archived[{n}] IS NULL").alias("filled"),
        )
    )


def get_open_years(run_date: dt.date) -> list[int]:
    """Return the years whose weather may still change: the current and, in January, the previous."""
    return (
        [run_date.year - 1, run_date.year] if run_date.month == 1 else [run_date.year]
    )


def filter_refreshable_years(
    incoming_df: DataFrame, stored_df: DataFrame, run_date: dt.date, force: bool = False
) -> DataFrame:
    """Drop incoming rows whose year is closed and already stored for their series, unless forced."""
    if force:
        return incoming_df
    closed_years_df = stored_df.filter(
        ~F.col("utc_year").isin(get_open_years(run_date))
    ).select(*YEAR_KEY)
    return skew_join_aggregate(
        with_utc_year(incoming_df), closed_years_df.distinct(), YEAR_KEY, "left_anti"
    ).drop("utc_year")


def with_utc_year(df: DataFrame) -> DataFrame:
    """Add ``utc_year``, the year of ``ts_utc``, by which weather is stored."""
    return df.withColumn("utc_year", F.year(clock.to_utc_date("ts_utc")))


def union_weather_views(observed_df: DataFrame, day_ahead_df: DataFrame) -> DataFrame:
    """Union both views' spans. The forecast view has only temperatures and is the only one gap-filled."""
    observed_view_df = observed_df.withColumns(
        {"weather_view": F.lit(OBSERVED), "filled": hourly_array_expr("false")}
    )
    forecast_view_df = day_ahead_df.withColumn("weather_view", F.lit(FORECAST_D1))
    combined_df = observed_view_df.unionByName(
        forecast_view_df, allowMissingColumns=True
    )
    return combined_df.select(
        "weather_view", *SPAN_KEY, "present", *WEATHER_VARIABLES, "filled"
    )


def aggregate_point_totals(points_df: DataFrame) -> DataFrame:
    """Return the number of configured points and their total weight per series."""
    return points_df.groupBy("series_id").agg(
        F.count("*").alias("n_points"), F.sum("weight").alias("total_weight")
    )


def national_weather(spans_df: DataFrame, points_df: DataFrame, view: str) -> DataFrame:
    """Compute one view's hourly weighted mean over the configured points that have a temperature.

    A gap-filled forecast is more recent than the protocol allows, so filled points are excluded if
    the others have enough weight. Otherwise they are included and the hour is flagged ``filled``.
    Observed hours require every point. If the spans have ``fetched_at``, add ``last_fetched_at``.
    """
    used_weight = "nvl2(temperature_2m[{n}], weight, NULL)"
    clean_weight = (
        f"if(filled[{{n}}], NULL, {used_weight})"
        if "filled" in spans_df.columns
        else used_weight
    )
    aliases = {
        name: alias
        for name, alias in WEATHER_VARIABLES.items()
        if name in spans_df.columns
    }
    fetch_time_exprs = (
        {"last_fetched_at": "max(fetched_at[{n}])"}
        if "fetched_at" in spans_df.columns
        else {}
    )
    agg_exprs = {
        "n_used": f"count({used_weight})",
        "used_weight": f"sum({used_weight})",
        "clean_weight": f"sum({clean_weight})",
        "clean_temp": f"sum({clean_weight} * temperature_2m[{{n}}])",
        **{
            alias: f"sum({used_weight} * {name}[{{n}}])"
            for name, alias in aliases.items()
        },
        **fetch_time_exprs,
    }
    aggregated_df = (
        spans_df.join(points_df.select(*POINT_KEY, "weight"), POINT_KEY)
        .groupBy("series_id", "span")
        .agg(
            F.expr("bit_or(present) AS present"),
            *(hourly_array_expr(agg_exprs[name]).alias(name) for name in agg_exprs),
        )
    )
    hourly_df = unpack_hours(
        aggregated_df.join(aggregate_point_totals(points_df), "series_id")
    )
    clean_share = F.expr("nvl(clean_weight, 0) / total_weight")
    # Rounding is slow, so only evaluate it for the few hours whose unrounded share is below the threshold.
    is_filled = (clean_share < MIN_CLEAN_SHARE) & (
        round_for_comparison(clean_share) < MIN_CLEAN_SHARE
    )
    means = dict.fromkeys(WEATHER_VARIABLES.values(), F.lit(None).cast("double"))
    means |= {alias: F.expr(f"{alias} / used_weight") for alias in aliases.values()}
    means["temp"] = F.when(is_filled, means["temp"]).otherwise(
        F.expr("clean_temp / clean_weight")
    )
    return hourly_df.filter(
        "n_used = n_points" if view == OBSERVED else "n_used > 0"
    ).select(
        "series_id",
        F.lit(view).alias("weather_view"),
        "ts_utc",
        *(mean.alias(name) for name, mean in means.items()),
        clean_share.alias("clean_share"),
        is_filled.alias("filled"),
        *fetch_time_exprs,
    )
