import pytest
from pyspark.sql import functions as F

from gridmorrow.functions.errors import mape, percentage_error
from gridmorrow.models.settings import Settings
from gridmorrow.plans import models, sql
from tests.support import assert_same_rows, sample_data_folder, day, connect_duckdb

FEW_ROUNDS = Settings(num_rounds=6, learning_rate=0.5)


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def forecasts(spark, store):
    return models.cold_start_forecasts(
        spark, sample_data_folder("sf0.01"), FEW_ROUNDS, store_dir=store
    )


def test_cold_start_forecasts_need_one_day_of_history_and_beat_naive_baseline(
    forecasts,
):
    expected = (
        connect_duckdb(sample_data_folder("sf0.01"))
        .sql(sql.build_standalone_query("young_series_rows"))
        .to_arrow_table()
    )
    assert_same_rows(forecasts.drop("pred"), expected)
    assert forecasts.agg(
        F.min("n_days"), F.count_if(F.isnull("pred") | F.isnan("pred"))
    ).first() == (1, 0)
    model_mape, naive_mape = (
        forecasts.dropna().agg(mape("pred"), mape("naive_d7")).first()
    )
    assert model_mape < naive_mape
    assert (
        forecasts.filter("naive_d7 IS NULL")
        .agg(F.median(percentage_error("pred")))
        .first()[0]
        < 10
    )


def test_returns_no_forecasts_without_established_series(spark, fleet):
    assert models.cold_start_forecasts(
        spark, fleet, FEW_ROUNDS, cutoff=day("2024-12-06")
    ).isEmpty()
