"""Preview versions of the training queries, using a high learning rate for quick exploration.

The number of boosting rounds is still chosen on the validation days, but at most 30 are needed
instead of 900. This costs some accuracy; ``learning_curve`` shows how much. The queries with the
same names in ``plans`` use the default learning rate.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.jobs.trials import CANDIDATES
from gridmorrow.models.settings import Settings
from gridmorrow.plans import live, models

PREVIEW_SETTINGS = Settings(speedup=30)


def fit_forecaster(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train a preview model and return its holdout predictions."""
    return models.fit_forecaster(spark, data_dir, PREVIEW_SETTINGS, **options)


def learning_curve(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return a preview model's errors after each boosting round."""
    return models.learning_curve(spark, data_dir, PREVIEW_SETTINGS, **options)


def per_series_forecasters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train one preview model per series and return the holdout predictions."""
    return models.per_series_forecasters(spark, data_dir, PREVIEW_SETTINGS, **options)


def cold_start_forecasts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast cold-start series with a preview model trained on the other series."""
    return models.cold_start_forecasts(spark, data_dir, PREVIEW_SETTINGS, **options)


def feature_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each feature's share of a preview model's total gain."""
    return models.feature_importance(spark, data_dir, PREVIEW_SETTINGS, **options)


def permutation_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return a preview model's permutation feature importance on each series' holdout."""
    return models.permutation_importance(spark, data_dir, PREVIEW_SETTINGS, **options)


def forecast_through_outages(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return a preview model's holdout predictions under each outage scenario."""
    return models.forecast_through_outages(spark, data_dir, PREVIEW_SETTINGS, **options)


def quantile_forecasts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict load quantiles for the holdout with preview models."""
    return models.quantile_forecasts(spark, data_dir, PREVIEW_SETTINGS, **options)


def tune_forecaster(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the default hyperparameter candidates, applying the preview speedup to each."""
    candidates = [
        replace(settings, speedup=PREVIEW_SETTINGS.speedup) for settings in CANDIDATES
    ]
    return models.tune_forecaster(spark, data_dir, candidates, **options)


def run_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the walk-forward backtest, training every fold with preview settings."""
    return models.run_backtest(spark, data_dir, PREVIEW_SETTINGS, **options)


def fold_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return error metrics for each fold of the preview backtest."""
    return models.fold_scores(spark, data_dir, PREVIEW_SETTINGS, **options)


def train_and_promote(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run champion/challenger promotion, training challengers and replicas with the preview speedup."""
    return models.train_and_promote(spark, data_dir, PREVIEW_SETTINGS, **options)


def issue_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Issue tomorrow's forecast, retraining missing champion models with the preview speedup."""
    return live.issue_forecast(spark, data_dir, PREVIEW_SETTINGS, **options)


def explain_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return tomorrow's feature contributions, retraining missing champion models with the preview speedup."""
    return live.explain_forecast(spark, data_dir, PREVIEW_SETTINGS, **options)


def daily_cycle(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the daily cycle, applying the preview speedup to all training."""
    return live.daily_cycle(spark, data_dir, PREVIEW_SETTINGS, **options)


def go_live(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the pipeline through to the first forecast, applying the preview speedup to all training."""
    return live.go_live(spark, data_dir, PREVIEW_SETTINGS, **options)
