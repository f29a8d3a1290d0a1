"""Per-series models, for deployments in which no series may influence another.

The models are fitted in parallel in one job and saved as one table. A series is retrained only
if its training rows or the settings have changed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.jobs import registry
from gridmorrow.jobs.trials import train_and_holdout
from gridmorrow.models import series_models
from gridmorrow.models.examples import hash_rows
from gridmorrow.models.settings import Settings
from gridmorrow.sources import catalog
from gridmorrow.sources.files import scratch_tables
from gridmorrow.sources.schemas import create_empty_df
from gridmorrow.workspace import Workspace


def evaluate_series_models(ws: Workspace, settings: Settings) -> DataFrame:
    """Refresh the per-series models, then store and return their holdout predictions."""
    with train_and_holdout(ws) as (train_df, holdout_df):
        metadata_df = fit_series_models(ws, train_df, settings)
        passthrough_cols = ("day_local", "actual", "naive_d7")
        predictions_df = series_models.predict_each(
            _read_models(ws, metadata_df), holdout_df, *passthrough_cols
        )
        result_df = predictions_df.join(
            metadata_df.select("series_id", "n_train"), "series_id"
        )
        return ws.table(catalog.SERIES_PREDICTIONS).replace(result_df)


def fit_series_models(
    ws: Workspace, train_df: DataFrame, settings: Settings
) -> DataFrame:
    """Fit and save one model per series in ``train_df``, and return the model metadata table.

    A series is skipped if it has a table-backed model trained on the same rows and settings. Models
    for other series are left unchanged.
    """
    metadata_table = ws.table(catalog.SERIES_MODELS)
    folder = registry.new_model_folder(ws)
    hash_input_df = train_df.withColumn("settings", F.lit(repr(settings)))
    digests_df = hash_input_df.groupBy("series_id").agg(hash_rows(hash_input_df))
    with scratch_tables(ws.spark) as materialize:
        stale_df = materialize(
            digests_df.join(
                _filter_table_backed_models(metadata_table.read()),
                ["series_id", "digest"],
                "left_anti",
            )
        )
        if not stale_df.isEmpty():
            fitted_df = series_models.fit_each(
                train_df.join(stale_df, "series_id", "left_semi"), settings
            )
            models_df = (
                registry.series_models_table(ws, folder)
                .replace(fitted_df)
                .withColumn("folder", _series_model_path(folder))
            )
            column_renames = {"n_rows": "n_train", "rounds_used": "rounds"}
            metadata_table.upsert(
                models_df.withColumnsRenamed(column_renames).join(stale_df, "series_id")
            )
    return metadata_table.read()


def _series_model_path(folder: str) -> Column:
    return F.concat(
        F.lit(folder + registry.SERIES_ID_SEPARATOR), F.col("series_id").cast("string")
    )


def _filter_table_backed_models(metadata_df: DataFrame) -> DataFrame:
    """Exclude models in the legacy folder-per-series layout, which are refitted on the series' next run."""
    return metadata_df.filter(F.col("folder").contains(registry.SERIES_ID_SEPARATOR))


def _read_models(ws: Workspace, metadata_df: DataFrame) -> DataFrame:
    """Read each series' current model. Collects one folder name per run whose models are still in use."""
    folders_df = (
        _filter_table_backed_models(metadata_df)
        .select(F.substring_index("folder", registry.SERIES_ID_SEPARATOR, 1))
        .distinct()
    )
    empty_df = create_empty_df(
        ws.spark, ws.table(catalog.SERIES_TREES).schema
    ).withColumn("folder", F.lit(""))
    model_dfs = (
        registry.series_models_table(ws, folder)
        .read()
        .withColumn("folder", _series_model_path(folder))
        for (folder,) in folders_df.collect()
    )
    return reduce(DataFrame.unionByName, model_dfs, empty_df).join(
        metadata_df, ["series_id", "folder"], "left_semi"
    )
