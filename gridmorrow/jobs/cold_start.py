"""Cold-start forecasts for series with too little history, using a model trained on established series."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.jobs import registry
from gridmorrow.models.forecaster import Forecaster
from gridmorrow.models.settings import Settings
from gridmorrow.operators import splits, young_series
from gridmorrow.protocol import WEATHER_VIEWS
from gridmorrow.sources import catalog
from gridmorrow.sources.files import scratch_tables
from gridmorrow.sources.schemas import create_single_row_df
from gridmorrow.sources.selection import SeriesSelection
from gridmorrow.workspace import Workspace


def forecast_cold_start_series(
    ws: Workspace, settings: Settings, cutoff: dt.date, last_day: dt.date
) -> DataFrame:
    """Store and return forecasts through ``last_day`` for series with no training rows as of the cutoff.

    The first run for a cutoff trains on all established series, regardless of the selection, and saves
    the model. Later runs reuse it, so a newly added series is forecast without retraining.
    If there are no established series, no model is trained and the result is empty.
    """
    model_record = (
        ws.table(catalog.COLD_START_MODELS)
        .read()
        .filter(F.col("cutoff") == cutoff)
        .first()
    )
    source_ws = ws if model_record else replace(ws, selection=SeriesSelection())
    with scratch_tables(ws.spark) as materialize:
        days_df = splits.with_exclusions(
            source_ws.days(WEATHER_VIEWS, calendar=True), source_ws.config()
        )
        features_df = materialize(young_series.build_cold_start_frame(days_df))
        folder = (
            model_record.folder
            if model_record
            else _train_cold_start_model(source_ws, features_df, settings, cutoff)
        )
        cold_start_df = young_series.get_cold_start_rows(
            ws.selection.apply(features_df), cutoff, last_day
        )
        forecasts_df = (
            registry.load_model(ws, folder).predict(cold_start_df)
            if folder
            else cold_start_df.limit(0)
        )
        return ws.table(catalog.COLD_START_FORECASTS).replace(forecasts_df)


def _train_cold_start_model(
    ws: Workspace, features_df: DataFrame, settings: Settings, cutoff: dt.date
) -> str | None:
    """Fit and save the model for this cutoff. Return its folder, or None if no series is established."""
    train_df = young_series.get_training_rows(features_df, cutoff)
    if train_df.isEmpty():
        return None
    folder = registry.save_model(
        ws, Forecaster(settings).fit_alone(young_series.mask_history_features(train_df))
    )
    ws.table(catalog.COLD_START_MODELS).upsert(
        create_single_row_df(ws.spark, cutoff=cutoff, folder=folder)
    )
    return folder
