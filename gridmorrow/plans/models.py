"""Queries that split the history, train models and maintain the model registry."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.jobs import backtest, cold_start, per_series, registry, training, trials
from gridmorrow.models.settings import RECORDED_SETTINGS, Settings
from gridmorrow.operators import baselines, features, splits
from gridmorrow.plans import reading, open_writable_workspace
from gridmorrow.protocol import KNOWN_LAG_DAYS
from gridmorrow.session import checkpoint_rows
from gridmorrow.sources import catalog
from gridmorrow.workspace import Workspace


def _build_load_only_frame(
    ws: Workspace, series_df: DataFrame | None = None
) -> DataFrame:
    """Build the equivalent of ``Workspace.model_frame`` without weather or calendar features."""
    days_df = splits.with_exclusions(ws.days(), ws.config())
    if series_df is not None:
        days_df = days_df.join(series_df, "series_id")
    return splits.with_trainable(
        features.derive_half_hourly_features(days_df, features.load_group())
    )


def training_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the half-hourly rows that are eligible for training."""
    training_df = _build_load_only_frame(reading(spark, data_dir, **options)).filter(
        "trainable"
    )
    return training_df.select(
        "series_id", "ts_utc", "day_local", "slot", "y_ratio", "lag_d7_r", "level"
    )


def walk_forward_folds(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each series' monthly backtest folds, with their cutoffs and sizes."""
    ws = reading(spark, data_dir, **options)
    return splits.walk_forward_folds(_build_load_only_frame(ws), ws.config())


def holdout_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split each series into training rows and an eight-week holdout."""
    ws = reading(spark, data_dir, **options)
    split_df = splits.with_holdout_role(_build_load_only_frame(ws, ws.last_full_days()))
    return split_df.dropna(subset=["role"]).select(
        "series_id", "ts_utc", "day_local", "role", "y"
    )


def profile_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run a walk-forward backtest of a weekday-by-slot profile as a baseline for the boosted trees."""
    ws = reading(spark, data_dir, **options)
    required_columns = (
        "series_id",
        "ts_utc",
        "day_local",
        "slot",
        "y",
        "y_ratio",
        "level",
        "trainable",
    )
    features_df = checkpoint_rows(_build_load_only_frame(ws).select(*required_columns))
    return baselines.profile_backtest(
        features_df, splits.walk_forward_folds(features_df, ws.config())
    )


def fit_forecaster(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Train and save the boosted trees, and return their holdout predictions."""
    return trials.evaluate_on_holdout(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def learning_curve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Return the training and validation error per boosting round, and the early stopping point."""
    return trials.report_learning_curve(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def per_series_forecasters(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Train and save one model per series, and return their holdout predictions."""
    return per_series.evaluate_series_models(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def cold_start_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    cutoff: dt.date | None = None,
    last_day: dt.date | None = None,
    **options,
) -> DataFrame:
    """Forecast series with no training data as of the cutoff, using a model trained on the others.

    By default the forecasts cover the last eight weeks through the day after the run date.
    """
    ws = open_writable_workspace(spark, data_dir, **options)
    cutoff = cutoff or ws.run_date - dt.timedelta(
        days=splits.HOLDOUT_DAYS + KNOWN_LAG_DAYS
    )
    last_day = last_day or ws.run_date + dt.timedelta(days=1)
    return cold_start.forecast_cold_start_series(ws, settings, cutoff, last_day)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Rank the features by their share of the trees' total gain."""
    return trials.report_importances(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Return the increase in each series' holdout error when a feature or feature group is permuted."""
    return trials.report_permutation_importance(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def forecast_through_outages(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Return holdout predictions with all features, without weather, and without the latest load."""
    return trials.evaluate_outages(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def quantile_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Forecast the 10%, 50% and 90% load quantiles for each half-hour of the holdout."""
    return trials.evaluate_quantiles(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def tune_forecaster(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Settings] = trials.CANDIDATES,
    **options,
) -> DataFrame:
    """Score each candidate per series on the weeks before the holdout, and flag the selected one."""
    return trials.tune(
        open_writable_workspace(spark, data_dir, **options), candidates
    ).select(
        "series_id",
        "candidate",
        *RECORDED_SETTINGS,
        "n_fit",
        "n_valid",
        "mape",
        "mape_naive",
        "chosen",
    )


def run_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Run and publish the walk-forward backtest, and return its calibrated predictions."""
    return backtest.run_backtest(
        open_writable_workspace(spark, data_dir, **options), settings
    )


def fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(), **options
) -> DataFrame:
    """Complete the backtest and return raw errors, row counts and boosting rounds per series and fold."""
    ws = open_writable_workspace(spark, data_dir, **options)
    backtest.run_backtest(ws, settings)
    return ws.table(catalog.FOLD_REPORT).read()


def promotion_decisions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Log and return the promotion decision for every training run in the landing data."""
    decisions_df = registry.log_training_runs(
        open_writable_workspace(spark, data_dir, **options)
    )
    return decisions_df.filter(~training.own_decision()).select(
        "run_id",
        "series_id",
        "decided_at",
        "live_days",
        "basis",
        "challenger_mape",
        "champion_mape",
        "promoted",
    )


def champion_registry(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store and return each series' current champion."""
    return registry.import_champions(
        open_writable_workspace(spark, data_dir, **options)
    )


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    force: bool = False,
    **options,
) -> DataFrame:
    """Train a challenger, promote it where it outperforms the champion, and return the decisions."""
    ws = open_writable_workspace(spark, data_dir, **options)
    registry.import_champions(ws)
    is_promoted = F.col("promoted")
    return training.train_and_promote(ws, settings, force).select(
        "series_id",
        F.date_sub("holdout_end", splits.HOLDOUT_DAYS - 1).alias("holdout_start"),
        "holdout_end",
        "challenger_mape",
        "bench_mape",
        "basis",
        "champion_mape",
        is_promoted,
        F.when(is_promoted, F.col("holdout_end")).alias("trained_until"),
        F.when(is_promoted, F.col("model_version")).alias("model_version"),
    )
