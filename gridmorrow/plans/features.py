"""Queries for features and the naive forecasts derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.operators import (
    baselines,
    features,
    leakage,
    point_in_time,
    sensitivity,
    splits,
)
from gridmorrow.operators.consumption import LOAD_AND_BENCH
from gridmorrow.plans import reading
from gridmorrow.protocol import WEATHER_VIEWS
from gridmorrow.session import checkpoint_rows

ROW_COLUMNS = ("series_id", "ts_utc", "day_local", "slot")
VIEW_ROW_COLUMNS = ("series_id", "weather_view", "ts_utc")


def daily_load_levels(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each day's mean load, mean morning load and recent level as of its cutoff."""
    daily_df = features.derive_daily_features(
        reading(spark, data_dir, **options).days(), features.load_group()
    )
    return daily_df.select(
        "series_id",
        "day_local",
        F.array_size("ts_utc").cast("bigint").alias("half_hours"),
        F.zeroifnull(F.array_size(F.array_compact("y")))
        .cast("bigint")
        .alias("n_known"),
        "day_mean",
        "morning_mean",
        "level",
    )


def load_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ratio target and load history features for every half-hour."""
    features_df = reading(spark, data_dir, **options).load_features()
    return features_df.select(
        *ROW_COLUMNS, "y", "level", "y_ratio", *features.LOAD_FEATURES
    )


def calendar_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the calendar features for every day on the time grid."""
    days_df = reading(spark, data_dir, **options).days(calendar=True)
    features_df = features.derive_daily_features(days_df, features.calendar_group())
    return features_df.select("series_id", "day_local", *features.CALENDAR_FEATURES)


def temperature_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return half-hourly temperature features for both observed and forecast weather."""
    days_df = reading(spark, data_dir, **options).days(WEATHER_VIEWS)
    features_df = features.derive_half_hourly_features(
        days_df, features.temperature_group(*features.FEATURE_VIEWS)
    )
    return features.unpivot_weather_views(features_df).select(
        *VIEW_ROW_COLUMNS, *features.TEMPERATURE_FEATURES
    )


def build_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the full feature table used for training and forecasting, in both weather views."""
    days_df = reading(spark, data_dir, **options).days(WEATHER_VIEWS, calendar=True)
    features_df = features.unpivot_weather_views(features.build_all_features(days_df))
    return features_df.select(
        *VIEW_ROW_COLUMNS, "day_local", "y", "level", "y_ratio", *features.FEATURES
    )


def leakage_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report which features change when all data published after the cutoff is corrupted."""
    ws = reading(spark, data_dir, **options)
    last_days_df = checkpoint_rows(ws.last_full_days())
    audit_periods = ws.periods(last_days_df, leakage.get_audit_date_range())
    days_df = ws.days(
        WEATHER_VIEWS, LOAD_AND_BENCH, calendar=True, during=audit_periods
    )
    return leakage.leakage_audit(days_df, last_days_df)


def point_in_time_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute load features from the exports available at each cutoff, and count later revisions."""
    ws = reading(spark, data_dir, **options)
    feed_versions_df = checkpoint_rows(
        point_in_time.build_feed_versions(
            ws.landing.read("load_feed"), ws.target_days()
        )
    )
    as_of_df = point_in_time.compute_features_at_cutoffs(
        feed_versions_df, ws.exports(), ws.utc_grid(), ws.config()
    )
    return point_in_time.compare_with_revised(as_of_df, ws.load_features(), ws.config())


def naive_baselines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the two naive forecasts for every half-hour."""
    forecasts_df = baselines.with_naive_forecasts(
        reading(spark, data_dir, **options).load_features()
    )
    return forecasts_df.select(
        *ROW_COLUMNS, F.col("y").alias("actual"), *baselines.NAIVE_FORECASTS
    )


def naive_vs_benchmark(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the previous-week naive forecast with the operator's forecast per series and year."""
    features_df = reading(spark, data_dir, **options).load_features(
        measures=LOAD_AND_BENCH
    )
    return baselines.naive_vs_benchmark(features_df)


def weather_sensitivity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the load effect (MW) of cold, heat, sunshine and days off per series and time of day."""
    ws = reading(spark, data_dir, **options)
    measurements_df = splits.with_exclusions(
        ws.measurements("temp", "radiation"), ws.config()
    )
    return sensitivity.weather_sensitivity(measurements_df.filter("NOT excluded"))
