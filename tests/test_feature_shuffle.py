"""Tests for how much data the feature windows shuffle, using synthetic rows."""

from pyspark.sql import functions as F

from gridmorrow.operators import features, mart
from tests.examples import make_feature_df


def test_shuffles_full_timestamp_array_only_for_days_with_gaps(spark, monkeypatch):
    input_df = make_feature_df(spark, 1, 4, "1").select(
        *mart.DAY_KEY, "ts_utc", "slot", "y"
    )
    input_df = input_df.filter(
        "NOT (day(day_local) = 2 AND slot = 7 OR day(day_local) = 4 AND slot > 0)"
    )
    spread = type(features.BLOCKS).spread
    captured = []
    monkeypatch.setattr(
        type(features.BLOCKS),
        "spread",
        lambda self, days: captured.append(days) or spread(self, days),
    )
    features_df = features.derive_half_hourly_features(
        mart.pack_days(input_df), features.load_group()
    )
    assert captured[0].agg(F.sum(F.array_size("ts_utc"))).first()[0] == 47
    result, expected = (
        df.select(F.unix_seconds("ts_utc"), "slot").collect()
        for df in (features_df, input_df)
    )
    assert sorted(result) == sorted(expected)
