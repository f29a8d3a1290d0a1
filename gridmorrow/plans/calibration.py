"""Queries for bias correction and prediction intervals."""

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.jobs import backtest
from gridmorrow.operators import breakdowns, calibration
from gridmorrow.plans import reading, open_writable_workspace


def _read_raw_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return reading(spark, data_dir, **options).landing.read("backtest_forecasts")


def bias_correction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Correct the raw model and benchmark forecasts for their recent median bias."""
    predictions_df = _read_raw_predictions(spark, data_dir, **options).drop(
        "model_perfect_weather"
    )
    return calibration.correct_bias(predictions_df, "model", "bench").select(
        "series_id",
        "ts_utc",
        "target_day",
        "model_bias",
        "bench_bias",
        "model_cal",
        "bench_cal",
    )


def conformal_half_widths(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the relative half-width of each day's 80% prediction interval."""
    return calibration.conformal_half_widths(
        _read_raw_predictions(spark, data_dir, **options)
    )


def approx_conformal_half_widths(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each day's approximate half-width, with a rank error of at most 1%."""
    return calibration.approx_conformal_half_widths(
        _read_raw_predictions(spark, data_dir, **options)
    )


def calibrated_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Calibrate and trim the raw backtest predictions, then store and return them."""
    return backtest.import_backtest(open_writable_workspace(spark, data_dir, **options))


def blend_forecasts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Blend the calibrated model and benchmark forecasts, with weights based on their recent errors."""
    return backtest.blend_backtest(open_writable_workspace(spark, data_dir, **options))


def error_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each series' past forecasts and actuals, preferring live results over the backtest."""
    ws = reading(spark, data_dir, **options)
    return calibration.build_error_history(ws.completed_journal(), ws.backtest())


def live_calibration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the bias and half-width to apply to tomorrow's forecast."""
    return reading(spark, data_dir, **options).live_calibration()


def replay_live_calibration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Replay the live calibration day by day over the raw backtest predictions."""
    return calibration.replay_live_calibration(
        _read_raw_predictions(spark, data_dir, **options)
    )


def approx_fleet_error_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return approximate monthly model and benchmark error percentiles across all series."""
    return breakdowns.fleet_error_quantiles(
        _read_raw_predictions(spark, data_dir, **options)
    )
