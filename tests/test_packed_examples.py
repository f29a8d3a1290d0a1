"""Tests for expanding-window training over a shared synthetic dataset."""

from pyspark.sql import functions as F

from gridmorrow.models import histograms
from gridmorrow.models.examples import training_examples
from gridmorrow.sources.files import scratch_tables
from tests.examples import make_feature_df
from tests.support import day
from tests.test_boosting import RATIO, SMALL_TREES, VARYING_FEATURES

CUTOFFS = (day("2025-01-01"), day("2025-03-05"), day("2026-01-01"))


def train_trees(examples, cutoff) -> tuple:
    with examples.through(cutoff) as train_set:
        trees, errors = train_set.binned(48).boost(
            SMALL_TREES.params_for(train_set.n_rows, 3), trial=True
        )
    return [tree.tolist() for tree in trees], errors.tolist()


def test_for_many_cutoffs_scans_input_once_and_trains_identical_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(histograms, "EDGE_ROWS", 100)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        rows_read.add(1)
        return value

    df = make_feature_df(spark, 2, 80, RATIO, **VARYING_FEATURES).withColumn(
        "dow", count_reads("dow")
    )
    with scratch_tables(spark) as materialize, training_examples(df) as examples:
        shared_examples = examples.for_many_cutoffs(materialize)
        results = [train_trees(shared_examples, cutoff) for cutoff in CUTOFFS]
        assert rows_read.value == examples.n_rows
        assert results == [train_trees(examples, cutoff) for cutoff in CUTOFFS]
