"""Test how many times the half-hourly rows are shuffled, using synthetic data."""

from pyspark.sql import DataFrame

from gridmorrow.operators import consumption, scoring
from gridmorrow.operators.baselines import NAIVE_FORECASTS
from tests.examples import make_feature_df


def count_shuffles(df: DataFrame) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_stage_consumption_uses_one_shuffle(spark):
    readings_df = spark.range(-60, 60).selectExpr(
        "0L AS series_id", "timestamp_seconds(900 * id) AS ts_utc", "double(id) AS y"
    )
    feeds_df = readings_df.selectExpr("*", f"explode(array{consumption.FEEDS}) AS feed")
    config_df = spark.range(1).selectExpr(
        "id AS series_id", "date'1969-01-01' AS history_start"
    )
    staged_df = consumption.stage_consumption(
        feeds_df, config_df.hint("broadcast"), consumption.LOAD
    )
    assert count_shuffles(staged_df) == 1
    actual = staged_df.selectExpr("unix_seconds(ts_utc)", "y", "source").collect()
    assert sorted(map(tuple, actual)) == [
        (900 * n, n, consumption.CONSOLIDATED) for n in range(-60, 60, 2)
    ]


def test_comparable_rows_and_daily_totals_share_one_shuffle(spark):
    base_df = make_feature_df(spark, 2, 3, "1")
    value_exprs = (
        f"y AS {name}"
        for name in ("actual", "lo", "hi", *scoring.FORECASTS)
        if name not in NAIVE_FORECASTS
    )
    backtest_df = base_df.selectExpr(
        "series_id", "ts_utc", "date_add(day_local, 5) AS target_day", *value_exprs
    )
    features_df = base_df.selectExpr(
        "*", "series_id = 1 AND day_no = 1 AND slot = 7 AS temp_fc_filled"
    )
    totals_df = scoring.aggregate_daily_totals(
        scoring.build_comparable_rows(backtest_df, features_df)
    )
    assert count_shuffles(totals_df) == 1
    daily_counts = sorted(
        (row.series_id, row.target_day.day, row.n_common) for row in totals_df.collect()
    )
    assert daily_counts == [(0, 6, 48), (0, 7, 48), (0, 8, 48), (1, 6, 48), (1, 8, 48)]
