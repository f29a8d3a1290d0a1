"""Tests for gradient boosting on binned synthetic data."""

import uuid
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from gridmorrow.models.examples import (
    VECTOR_FEATURES,
    feature_values,
    feature_vector,
    training_examples,
)
from gridmorrow.models.settings import Settings
from gridmorrow.protocol import OBSERVED
from tests.examples import make_feature_df

VARYING_FEATURES = {
    "temp": "nullif(pmod(hash(id), 300), 0)",
    "lag_d7_r": "pmod(hash(-id), 9)",
    "dow": "day_no % 7",
}
RATIO = "1 + slot * lag_d7_r / 900 + nvl(observed_temp, 30) / 400 - dow / 50"
SMALL_TREES = Settings(
    num_rounds=3, learning_rate=0.5, num_leaves=8, min_rows_per_leaf=20
)


@contextmanager
def count_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def test_binned_cache_uses_under_50_bytes_per_row(spark):
    with training_examples(
        make_feature_df(spark, 2, 12, RATIO, **VARYING_FEATURES)
    ) as examples:
        blocks = examples.binned(48).blocks.collect()
        assert not examples.rows.is_cached
    assert (
        sum(array.nbytes for block in blocks for array in block.values())
        < 50 * examples.n_rows
    )


def test_feature_vectors_use_float32_without_array_cast(spark):
    df = make_feature_df(spark, 1, 1, "1", lag_d7_r="0.1", lag_d2_r="NULL")
    features_df = df.select(feature_values(OBSERVED), feature_vector(OBSERVED))
    assert (
        "as array<" not in features_df._jdf.queryExecution().optimizedPlan().toString()
    )
    values, vector = features_df.first()
    assert values == vector.toArray().tolist()
    lag_d2 = [
        value for name, value in zip(VECTOR_FEATURES, values) if name == "lag_d2_r"
    ]
    assert lag_d2 == [float(np.float32(0.1)), 1.0]
