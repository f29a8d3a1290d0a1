import pytest
from pyspark.sql import functions as F

from gridmorrow.functions.errors import mape
from gridmorrow.jobs import per_series
from gridmorrow.models.settings import Settings
from gridmorrow.plans import models, sql, open_writable_workspace
from tests.examples import make_feature_df
from tests.support import assert_same_rows, sample_data_folder, connect_duckdb
from tests.test_boosting import RATIO, VARYING_FEATURES, count_jobs

FEW_ROUNDS = Settings(num_rounds=4, learning_rate=0.5)


def test_per_series_models_beat_naive_baseline_and_are_independent_of_other_series(
    spark,
):
    folder = sample_data_folder("sf0.01")
    predictions_df = models.per_series_forecasters(spark, folder, FEW_ROUNDS)
    expected = (
        connect_duckdb(folder)
        .sql(sql.build_standalone_query("scored_holdout"))
        .to_arrow_table()
    )
    assert_same_rows(predictions_df.drop("pred"), expected)
    assert predictions_df.filter(
        "(pred IS NULL) != (level IS NULL) OR isnan(pred)"
    ).isEmpty()
    long_series_df = predictions_df.filter("n_train >= 10000").dropna()
    model_mape, naive_mape, series_id = long_series_df.agg(
        mape("pred"), mape("naive_d7"), F.min("series_id")
    ).first()
    assert model_mape < naive_mape
    single_series_df = models.per_series_forecasters(
        spark, folder, FEW_ROUNDS, series_id=series_id
    )
    assert_same_rows(
        single_series_df, predictions_df.filter(F.col("series_id") == series_id)
    )


def test_training_runs_fewer_spark_jobs_than_series(spark, fleet):
    ws = open_writable_workspace(spark, fleet)
    df = make_feature_df(spark, 40, 4, RATIO, **VARYING_FEATURES)
    with count_jobs(spark) as job_ids:
        models_df = per_series.fit_series_models(ws, df, FEW_ROUNDS)
    assert models_df.count() == 40 > len(job_ids)
