"""Queries for data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.jobs import live, warehouse
from gridmorrow.operators import features, payloads, quality, suite
from gridmorrow.operators.consumption import LOAD, LOAD_AND_BENCH
from gridmorrow.plans import reading, open_writable_workspace
from gridmorrow.protocol import FORECAST_D1, OBSERVED, WEATHER_VIEWS


def run_quality_checks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the warehouse's data quality suite, then publish and return the report."""
    return warehouse.check_warehouse(
        open_writable_workspace(spark, data_dir, **options)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find duplicate keys in the stored load, observed weather and submitted forecasts."""
    ws = reading(spark, data_dir, **options)
    observed_df = ws.landing.read("weather_observed")
    forecasts_df = ws.landing.read("forecast_issues")
    duplicate_dfs = [
        quality.duplicate_keys(ws.feeds(), "stored_load", F.col("feed"), "y"),
        quality.duplicate_keys(
            observed_df, "weather_observed", F.col("point"), "temperature_2m"
        ),
        quality.duplicate_keys(
            forecasts_df, "forecast_issues", F.col("target_day").cast("string"), "pred"
        ),
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def check_missing_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find gaps in the load, benchmark and temperature history."""
    ws = reading(spark, data_dir, **options)
    columns = ["y", "bench", "temp_obs", "temp_fc"]
    return quality.missing_stretches(
        ws.days(WEATHER_VIEWS, LOAD_AND_BENCH), ws.last_known_load(), columns
    )


def check_ranges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find out-of-range load, benchmark and national temperature values."""
    ws = reading(spark, data_dir, **options)
    load_rules = [
        (F.lit(rule.column), rule) for rule in (suite.LOAD_RANGE, suite.BENCH_RANGE)
    ]
    temperature_label = F.when(F.col("weather_view") == OBSERVED, "temp_obs").otherwise(
        "temp_fc"
    )
    return quality.out_of_range(ws.consumption(LOAD_AND_BENCH), load_rules).unionByName(
        quality.out_of_range(
            ws.national_weather(), [(temperature_label, suite.TEMPERATURE_RANGE)]
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find unknown feed labels and point names in the raw inputs."""
    landing = reading(spark, data_dir, **options).landing
    table_names = ("load_feed", "forecast_issues", "weather_observed", "weather_points")
    return quality.unknown_labels(*map(landing.read, table_names))


def check_gap_ratio(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check that load is missing for at most 0.1% of each series' past half-hours."""
    ws = reading(spark, data_dir, **options)
    return quality.gap_ratio(ws.consumption(LOAD), ws.config())


def check_source_agreement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check that each series' two feeds agree to within 2% where they overlap."""
    ws = reading(spark, data_dir, **options)
    return quality.source_agreement(ws.configured_feeds(), ws.config())


def check_payloads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return rejected live weather payloads, the rejection reason, and whether a retry succeeded."""
    payloads_df = reading(spark, data_dir, **options).landing.read("weather_payloads")
    return payloads.rejected_payloads(payloads.parse_payloads(payloads_df))


def check_forecast_inputs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check that each series has a complete time grid and its key features for tomorrow."""
    ws = reading(spark, data_dir, **options)
    features_df = features.derive_half_hourly_features(
        live.recent_days(ws, (FORECAST_D1,), calendar=False),
        features.load_group(),
        features.temperature_group(features.FORECAST),
    )
    target_day_df = ws.on_target_day(
        features.select_weather_view(features_df, features.FORECAST), "day_local"
    )
    return quality.forecast_input_status(target_day_df, ws.config())
