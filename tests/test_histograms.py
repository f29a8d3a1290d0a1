"""Tests that compare tree-building histograms with row-wise reference sums, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from gridmorrow.models import histograms
from gridmorrow.models.histograms import (
    FIXED_POINT_SCALE,
    boost_in_task,
    find_bins,
    concat_blocks,
    to_feature_matrix,
    to_block,
)
from gridmorrow.models.settings import Settings

N_DAYS, N_SLOTS = 400, 48
N_ROWS = N_DAYS * N_SLOTS
PARAMS = Settings(learning_rate=0.5, min_rows_per_leaf=20).params_for(N_ROWS, 3)


@pytest.fixture(scope="module")
def rows() -> pa.Table:
    """Build a table with five daily features, two intraday features and a few extreme load outliers."""
    rng = np.random.default_rng(7)
    daily_features = [
        rng.integers(size, size=N_DAYS).repeat(N_SLOTS) for size in (2, 3, 7, 500, 500)
    ]
    features = np.array(
        [*daily_features, np.arange(N_ROWS) % N_SLOTS, rng.random(N_ROWS) * 100],
        np.float32,
    )
    label = np.sin(features / features.std(1, keepdims=True)).mean(0) + 9 * (
        rng.random(N_ROWS) < 0.01
    )
    return pa.table(
        {
            "features": pa.array(features.T.tolist(), pa.list_(pa.float32())),
            "label": label,
            "weight": 1 / np.maximum((label - 1) ** 2, 1),
            "draw": rng.integers(2**31, size=N_ROWS),
            "validates": np.arange(N_ROWS) // N_SLOTS % 9 == 0,
        }
    )


def test_daily_features_are_encoded_as_one_run_per_day(rows):
    bins = find_bins(to_feature_matrix(rows["features"]), 48)
    block = concat_blocks([to_block(rows[:1000], bins), to_block(rows[1000:], bins)])
    assert block["steady"][bins.code].tolist() == [True] * 5 + [False] * 2
    assert block["run"][-1] < N_DAYS


@pytest.mark.parametrize("max_bins", [48, 256, 300])
def test_histograms_match_row_wise_sums(rows, max_bins):
    features = to_feature_matrix(rows["features"])
    bins = find_bins(features, max_bins)
    block = to_block(rows, bins)
    tree = boost_in_task([block], bins, PARAMS, False)[0][0]
    row_nodes = np.zeros(N_ROWS, int)
    while (is_split := tree["feature"][row_nodes] >= 0).any():
        values = features[tree["feature"][row_nodes], np.arange(N_ROWS)]
        row_nodes = tree["left"][row_nodes] + (
            is_split & (values > tree["threshold"][row_nodes])
        )
    nodes = np.unique(row_nodes)[::2]
    sample_mask = block["draw"] % 5 > 0
    weight = block["weight"].astype(float)
    row_stats = np.rint(
        [
            np.ones(N_ROWS),
            weight * FIXED_POINT_SCALE,
            weight * block["residual"] * FIXED_POINT_SCALE,
        ]
    ).astype(np.int64)
    expected = np.zeros((3, len(nodes), bins.offset[-1]), np.int64)
    for i, node in enumerate(nodes):
        node_mask = sample_mask & (row_nodes == node)
        for codes, offset in zip(block["codes"], bins.offset):
            np.add.at(
                expected[:, i].T, offset + codes[node_mask], row_stats[:, node_mask].T
            )
    assert np.array_equal(
        histograms.compute_histograms(block, bins.offset, tree, nodes, sample_mask),
        expected,
    )
    assert not histograms.compute_histograms(
        block, bins.offset, tree, nodes, sample_mask & False
    ).any()


def test_trees_are_independent_of_row_order_and_block_size(rows):
    bins = find_bins(to_feature_matrix(rows["features"]), 48)
    shuffled = rows.take(np.random.default_rng(1).permutation(N_ROWS))
    results = []
    for chunks in ([rows], [shuffled[:1], shuffled[1:900], shuffled[900:]]):
        trees, errors = boost_in_task(
            [to_block(chunk, bins) for chunk in chunks], bins, PARAMS, True
        )
        results.append(([tree.tolist() for tree in trees], errors.tolist()))
    assert results[0] == results[1]
