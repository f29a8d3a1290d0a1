"""Tests for early stopping, which selects the number of boosting rounds by validation error."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from gridmorrow.models.examples import Examples, is_validation_day
from gridmorrow.models.settings import Settings
from gridmorrow.plans import open_writable_workspace
from gridmorrow.workspace import Workspace
from tests.examples import make_feature_df
from tests.support import day

STUMPS = Settings(num_rounds=18, learning_rate=0.8, num_leaves=2)
NOISE = "(pmod(hash(id), 1000) / 1000 - 0.5)"
DAILY_WAVE = "0.2 * sin(slot / 7.64)"


def test_validation_days_are_complete_cover_all_weekdays_and_are_staggered_by_series(
    spark,
):
    validation_df = make_feature_df(spark, 20, 63, "1").filter(is_validation_day())
    counts_df = validation_df.groupBy("series_id").agg(
        F.count("*"), F.count_distinct(F.weekday("day_local"))
    )
    assert [tuple(row[1:]) for row in counts_df.collect()] == [(7 * 48, 7)] * 20
    assert (
        validation_df.groupBy("day_local").count().agg(F.max("count")).first()[0]
        < 10 * 48
    )


def test_large_training_set_leaves_no_spare_cores(spark):
    examples = Examples(spark.range(0), {(day("2025-01-01"), False): 10**12})
    assert not examples.alone().has_spare_cores


@pytest.fixture
def workspace(spark, fleet, monkeypatch):
    """Return a factory for workspaces with 45 fixed training days and a given target ratio in the holdout."""

    def make_workspace(ratio: str) -> Workspace:
        df = make_feature_df(
            spark, 2, 50, f"if(day_no < 45, 1 + {DAILY_WAVE} + {NOISE} / 2, {ratio})"
        )
        split_df = df.withColumn("role", F.expr("if(day_no < 45, 'train', 'holdout')"))
        monkeypatch.setattr(Workspace, "split_frame", lambda _: split_df)
        return open_writable_workspace(spark, fleet)

    return make_workspace
