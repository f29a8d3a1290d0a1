"""Queries for backtest scores and error breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.jobs import backtest
from gridmorrow.operators import breakdowns, scoring, significance
from gridmorrow.operators.consumption import LOAD_AND_BENCH
from gridmorrow.plans import reading, open_writable_workspace
from gridmorrow.protocol import WEATHER_VIEWS
from gridmorrow.session import checkpoint_rows
from gridmorrow.workspace import Workspace


def _build_daily_totals(ws: Workspace) -> DataFrame:
    return scoring.aggregate_daily_totals(ws.scored_backtest())


def _build_daily_errors(ws: Workspace) -> DataFrame:
    return scoring.daily_errors(_build_daily_totals(ws))


def _build_daily_errors_with_temperatures(ws: Workspace) -> DataFrame:
    days_df = checkpoint_rows(ws.days(WEATHER_VIEWS).drop("ts_local", "source"))
    daily_errors_df = scoring.daily_errors(
        scoring.aggregate_daily_totals(ws.scored_backtest(days_df))
    )
    return breakdowns.with_temperatures(daily_errors_df, days_df)


def scored_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the backtest with naive forecasts added, excluding days that used gap-filled weather."""
    return reading(spark, data_dir, **options).scored_backtest()


def publish_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rescore the backtest, publish the report, and return each series' overall scores."""
    report_df = backtest.publish_scores(
        open_writable_workspace(spark, data_dir, **options)
    )
    return report_df.drop("by_year", "feature_importance", "generated_at")


def forecast_accuracy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each series' seven competing forecasts by MAPE."""
    return scoring.forecast_accuracy(
        _build_daily_totals(reading(spark, data_dir, **options))
    )


def daily_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the errors and the winning forecast for every complete backtest day."""
    return _build_daily_errors(reading(spark, data_dir, **options))


def yearly_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each series' errors and number of days won, per year and overall."""
    return scoring.yearly_scorecard(
        _build_daily_totals(reading(spark, data_dir, **options))
    )


def benchmark_significance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test whether each series' model significantly outperforms the benchmark on MAPE and squared error."""
    scored_df = reading(spark, data_dir, **options).scored_backtest()
    return significance.compute_significance(
        checkpoint_rows(significance.daily_loss_differences(scored_df))
    )


def quarterly_bias(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the benchmark's signed error by quarter and load source."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.quarterly_bias(ws.consumption(LOAD_AND_BENCH), ws.config())


def interval_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the monthly coverage of the 80% prediction interval for backtest and live forecasts."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.interval_coverage(ws.scored_backtest(), ws.completed_journal())


def monthly_error(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare model and benchmark errors by month."""
    return breakdowns.monthly_error(
        reading(spark, data_dir, **options).scored_backtest()
    )


def error_by_hour(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare model and benchmark errors by local hour."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.error_by_hour(ws.scored_backtest(), ws.config())


def error_by_day_type(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare model and benchmark errors on holidays, bridge days, weekends and around Christmas."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.error_by_day_type(_build_daily_errors(ws), ws.calendar())


def worst_days(
    spark: SparkSession, data_dir: str, count: int = 10, **options
) -> DataFrame:
    """Return each series' worst backtest days, with their calendar attributes and temperature."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.worst_days(
        _build_daily_errors_with_temperatures(ws), ws.calendar(), count
    )


def cold_snap_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return errors across all series on days much colder or warmer than the previous week."""
    return breakdowns.cold_snap_errors(
        _build_daily_errors_with_temperatures(reading(spark, data_dir, **options))
    )


def clock_change_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return errors across all series on and after DST transition days."""
    ws = reading(spark, data_dir, **options)
    return breakdowns.clock_change_errors(_build_daily_errors(ws), ws.config())


def perfect_weather_cost(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the monthly load forecast error attributable to weather forecast error."""
    ws = reading(spark, data_dir, **options)
    scored_df = scoring.build_comparable_rows(
        ws.backtest(), ws.load_features(WEATHER_VIEWS), "temp_obs", "temp_fc"
    )
    return breakdowns.perfect_weather_cost(scored_df)


def peak_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return model and benchmark errors in peak magnitude and timing for each backtest day."""
    return breakdowns.peak_errors(reading(spark, data_dir, **options).backtest())
