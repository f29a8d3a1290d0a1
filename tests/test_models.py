import inspect
import json
import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmorrow.cli import discover_queries
from gridmorrow.functions.errors import mape
from gridmorrow.models.settings import Settings
from gridmorrow.operators.features import (
    FEATURE_VIEWS,
    FEATURES,
    TEMPERATURE_FEATURES,
    view_column_name,
)
from gridmorrow.plans import models, reading, sql
from gridmorrow.sources import catalog
from gridmorrow.sources.schemas import LANDED_SCHEMAS
from tests.fleet import EARLY_BIRD, VETERAN
from tests.support import (
    assert_same_rows,
    sample_data_folder,
    day,
    connect_duckdb,
    append_landing_file,
    collect_records,
    collect_rounded,
)

TEN_ROUNDS = Settings(speedup=90, stop_early=False)
FEW_ROUNDS = Settings(speedup=300)


def test_speedup_reduces_rounds_and_increases_learning_rate():
    default = Settings().mllib_params()
    fast = Settings(speedup=10).mllib_params()
    assert (default["maxIter"], default["maxDepth"], fast["maxIter"]) == (900, 6, 90)
    assert (2 * default["stepSize"], 2 * fast["stepSize"]) == pytest.approx(
        (0.04, 1 - 0.96**10)
    )
    assert default["maxBins"] >= 48


def test_queries_default_to_full_training_settings():
    query_params = (
        inspect.signature(query).parameters for query in discover_queries().values()
    )
    assert {
        params["settings"].default for params in query_params if "settings" in params
    } == {Settings(900, 0.04)}


@pytest.mark.parametrize(
    "unusable", [{"learning_rate": 1.5}, {"num_leaves": 2**31}, {"max_bins": 32}]
)
def test_rejects_invalid_settings(unusable):
    with pytest.raises(ValueError, match=next(iter(unusable))):
        Settings(**unusable)


@pytest.fixture(scope="module")
def additive(spark):
    """Build rows whose target ratio sums three independent step functions with relative variances of 16:4:1."""
    columns = {
        view_column_name(view, name): "1D"
        for name in FEATURES
        for view in FEATURE_VIEWS
    }
    columns |= {
        "slot": "id % 2",
        "is_holiday": "id div 2 % 2",
        "morning_trend": "nullif(id div 4 % 2, 0)",
    }
    df = spark.range(4000).selectExpr(
        "id % 5 AS series_id",
        "timestamp_seconds(id) AS ts_utc",
        "date'2025-01-01' AS day_local",
        "100D AS level",
        *(f"double({expr}) AS {name}" for name, expr in columns.items()),
    )
    effects_expr = "0.4 * slot + 0.2 * is_holiday + 0.1 * int(morning_trend IS NULL)"
    return df.withColumn("y_ratio", F.expr(f"double(0.5 + {effects_expr})"))


def test_missing_champion_settings_fall_back_to_defaults():
    champion_params = {"num_rounds": 600, "learning_rate": None, "num_leaves": 0}
    assert Settings(num_leaves=7, seed=1).like_champion(**champion_params) == Settings(
        num_rounds=600, seed=1
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Copy the sample data and inject a single load outlier (99999999) into the training rows."""
    sample_dir = sample_data_folder("sf0.01")
    output_dir = tmp_path_factory.mktemp("spiked")
    for name in LANDED_SCHEMAS.keys() - {"load_feed"}:
        append_landing_file(
            output_dir, name, pq.read_table(f"{sample_dir}/{name}.parquet")
        )
    feed_with_outlier = (
        connect_duckdb(sample_dir)
        .sql(f"""WITH spike AS (
                SELECT series_id, ts_utc AS date_heure, '99999999' AS load
                FROM ({sql.build_standalone_query("training_rows")})
                WHERE ts_utc = '2025-11-03 12:00' ORDER BY series_id LIMIT 1)
            SELECT load_feed.* REPLACE (coalesce(load, consommation) AS consommation)
            FROM load_feed LEFT JOIN spike USING (series_id, date_heure)""")
        .to_arrow_table()
    )
    assert "99999999" in feed_with_outlier["consommation"].to_pylist()
    append_landing_file(output_dir, "load_feed", feed_with_outlier)
    return str(output_dir)


def test_model_beats_naive_baseline_on_holdout_despite_outlier(spark, folder):
    predictions_df = models.fit_forecaster(spark, folder, TEN_ROUNDS)
    expected = connect_duckdb(folder).sql(
        f"""SELECT series_id, ts_utc, y AS actual FROM ({sql.build_standalone_query("holdout_split")})
            QUALIFY role = 'holdout' AND bool_or(role = 'train') OVER (PARTITION BY series_id)"""
    )
    assert_same_rows(
        predictions_df.select("series_id", "ts_utc", "actual"),
        expected.to_arrow_table(),
    )
    assert predictions_df.where(
        "(pred IS NULL) != (level IS NULL) OR isnan(pred)"
    ).isEmpty()
    model_mape, naive_mape = (
        predictions_df.dropna().agg(mape("pred"), mape("naive_d7")).first()
    )
    assert model_mape < 0.75 * naive_mape


def test_load_lag_and_temperature_rank_high_in_feature_importance(spark):
    rows = collect_records(
        models.feature_importance(spark, sample_data_folder("sf0.01"), TEN_ROUNDS),
        "importance_rank",
    )
    ranked_features = [row["feature"] for row in rows]
    shares = [row["share"] for row in rows]
    assert sorted(ranked_features) == sorted(FEATURES)
    assert shares == sorted(shares, reverse=True) and math.isclose(sum(shares), 1)
    assert "lag_d7_r" in ranked_features[:5] and set(ranked_features[:10]) & set(
        TEMPERATURE_FEATURES
    )


def test_promotion_requires_challenger_to_beat_replica_unless_forced(
    spark, fleet, tmp_path
):
    ws = reading(spark, fleet, series_id=EARLY_BIRD, store_dir=str(tmp_path))

    def train(minute, **options):
        run_time = ws.run_time.replace(minute=minute)
        ws_options = {
            "series_id": EARLY_BIRD,
            "store_dir": ws.store_dir,
            "run_time": run_time,
        }
        settings = replace(FEW_ROUNDS, num_leaves=15)
        (decision,) = collect_records(
            models.train_and_promote(spark, fleet, settings, **ws_options, **options)
        )
        return decision, ws.champions().first().model_version

    initial, initial_champion = train(1)
    assert (initial["basis"], initial["promoted"], initial["model_version"]) == (
        "replica",
        True,
        initial_champion,
    )
    assert initial["challenger_mape"] < initial["champion_mape"]
    tied, champion_after_tie = train(2)
    assert (
        tied["challenger_mape"]
        == tied["champion_mape"]
        == pytest.approx(initial["challenger_mape"])
    )
    assert (tied["promoted"], tied["model_version"], champion_after_tie) == (
        False,
        None,
        initial_champion,
    )
    forced, new_champion = train(3, force=True)
    assert (
        forced["promoted"]
        and new_champion == forced["model_version"] != initial_champion
    )


def test_outages_reduce_accuracy_without_dropping_forecasts(spark, folder, tmp_path):
    predictions_df = models.forecast_through_outages(
        spark, folder, TEN_ROUNDS, store_dir=str(tmp_path)
    )
    assert predictions_df.where(
        "(pred IS NULL) != (level IS NULL) OR isnan(pred)"
    ).isEmpty()
    metrics_df = (
        predictions_df.dropna()
        .groupBy("outage")
        .agg(F.min("n_missing"), mape("pred"), mape("naive_d7"))
    )
    by_outage = {outage: metrics for outage, *metrics in metrics_df.collect()}
    assert [
        by_outage[name][0]
        for name in ("none", "morning_load", "recent_load", "weather")
    ] == [0, 2, 4, 9]
    assert by_outage["none"][1] < min(by_outage["weather"][1], by_outage["none"][2])
    assert (
        reading(spark, folder, store_dir=str(tmp_path))
        .table(catalog.OUTAGE_REPORT)
        .read()
        .count()
        > 4
    )


def test_prediction_intervals_are_ordered_calibrated_and_vary_by_slot(spark, folder):
    quantiles_df = models.quantile_forecasts(spark, folder, TEN_ROUNDS)
    assert quantiles_df.where(
        "(q50 IS NULL) != (level IS NULL) OR NOT q50 BETWEEN q10 AND q90"
    ).isEmpty()
    pdf = quantiles_df.dropna().where("actual != 0").toPandas()
    assert 0.7 < pdf.actual.between(pdf.q10, pdf.q90).mean() < 0.9
    for name, q in {"q10": 0.1, "q50": 0.5, "q90": 0.9}.items():
        errors = [
            (pdf.actual - pdf[forecast]) / pdf.actual.abs()
            for forecast in (name, "naive_d7")
        ]
        model_pinball_loss, naive_pinball_loss = (
            (error * (q - (error < 0))).mean() for error in errors
        )
        assert model_pinball_loss < naive_pinball_loss
    widths = ((pdf.q90 - pdf.q10) / pdf.q50).groupby([pdf.series_id, pdf.day_local])
    assert (widths.std() > 1e-4).mean() > 0.9


def test_next_challenger_uses_tuned_settings(spark, fleet, tmp_path):
    ws_options = {"series_id": VETERAN, "store_dir": str(tmp_path)}
    candidates = [replace(FEW_ROUNDS, num_leaves=n_leaves) for n_leaves in (2, 16, 16)]
    scores_df = models.tune_forecaster(spark, fleet, candidates, **ws_options)
    assert collect_rounded(scores_df, "candidate n_valid chosen") == [
        (n, 28 * 48, n == 2) for n in (1, 2, 3)
    ]
    models.train_and_promote(spark, fleet, FEW_ROUNDS, force=True, **ws_options)
    assert reading(spark, fleet, **ws_options).champions().first().num_leaves == 16
