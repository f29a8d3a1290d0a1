"""Histogram-based gradient boosting: per-block operations and tree building from aggregated histograms.

A block is a dict of arrays with one entry per row: ``codes``, ``residual``, ``weight``, ``draw``,
``validates`` and ``run``. Codes flagged as ``steady`` are constant within a run of consecutive rows.
All sums use fixed-point arithmetic in multiples of ``1 / FIXED_POINT_SCALE`` and are exact, so the
trees do not depend on row order or partitioning.

This module is pickled by value, so executors need NumPy and PyArrow but not this library.
"""

import math
import sys
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXED_POINT_SCALE = 2.0**32
# Small enough to fit in the CPU cache and keep a block's sums exact in double precision.
BLOCK_ROWS = 65_536
# As in MLlib, bin edges are quantiles of a sample of about this many rows.
EDGE_ROWS = 10_000
# Features with few bins are packed into one code, as long as their combinations fit in one byte.
CODES_PER_BYTE = 256
# Most features are constant within a day. A code is flagged ``steady`` at this average run length or above.
STEADY_ROWS = 16
# Below this many rows per node, traversing the tree per row is faster than one pass per split.
ROW_CHUNK_SIZE = 100
# Variance reductions below this threshold are rounding noise.
MIN_GAIN = 1e-18
# Indices of the three histogram statistics.
COUNT, WEIGHT, TOTAL = range(3)

# A node's children are at ``left`` and ``left + 1``. In a leaf, ``feature`` is -1 and ``left`` is its own index.
NODE_DTYPE = np.dtype(
    [
        (name, "i4")
        for name in ("feature", "bin", "left", "depth", "code", "stride", "size")
    ]
    + [(name, "f8") for name in ("threshold", "value", "weight", "count", "gain")]
)

Block = dict[str, np.ndarray]


def to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of feature vectors to a matrix with one row per feature."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def get_bin_sample_stride(n_rows: int, max_bins: int) -> int:
    """Return the row sampling stride for computing bin edges. The edges are then applied to all rows."""
    return max(n_rows // max(max_bins**2, EDGE_ROWS), 1)


def _compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(np.minimum(quantile_idx, len(midpoints) - 1))]


def find_bins(features: np.ndarray, max_bins: int) -> SimpleNamespace:
    """Compute quantile bins for each feature, and the layout of the packed codes and histogram cells.

    A feature's bin is a mixed-radix digit of its ``code``, defined by its ``stride`` and ``size``.
    Each code has one histogram cell per value, starting at its ``offset``.
    """
    thresholds = [_compute_bin_thresholds(values, max_bins) for values in features]
    size = np.array([len(edges) + 1 for edges in thresholds])
    code = np.zeros_like(size)
    stride = np.ones_like(size)
    widths = [1]
    for feature in np.argsort(size, kind="stable"):
        if widths[-1] > 1 and widths[-1] * size[feature] > CODES_PER_BYTE:
            widths.append(1)
        code[feature], stride[feature] = len(widths) - 1, widths[-1]
        widths[-1] *= size[feature]
    offset = np.cumsum([0, *widths])
    return SimpleNamespace(
        thresholds=thresholds, size=size, code=code, stride=stride, offset=offset
    )


def _build_split_candidates(bins: SimpleNamespace) -> SimpleNamespace:
    """List all splits. ``cells`` orders each feature's cells by bin; ``ends`` indexes each split's last left cell."""
    cells, candidates, n_cells = [np.arange(0)], [], 0
    for rank, feature in enumerate(np.flatnonzero(bins.size > 1)):
        start, stop = bins.offset[bins.code[feature] : bins.code[feature] + 2]
        size, width = bins.size[feature], stop - start
        cells.append(
            start
            + np.argsort(np.arange(width) // bins.stride[feature] % size, kind="stable")
        )
        candidates += [
            (feature, n, rank, n_cells + (n + 1) * (width // size) - 1)
            for n in range(size - 1)
        ]
        n_cells += width
    feature, split_bin, rank, ends = np.array(candidates, int).reshape(-1, 4).T
    return SimpleNamespace(
        cells=np.concatenate(cells),
        feature=feature,
        bin=split_bin,
        rank=rank,
        ends=ends,
    )


def to_block(rows: pa.RecordBatch | pa.Table, bins: SimpleNamespace) -> Block:
    """Bin a batch of examples into a block, initializing the residuals to the labels."""
    features = to_feature_matrix(rows["features"])
    label = np.asarray(rows["label"], float)
    if not (np.isfinite(label).all() and np.isfinite(features).all()):
        raise ValueError("labels and features must be finite numbers")
    widths = np.diff(bins.offset)
    codes = np.zeros((len(widths), len(label)), np.min_scalar_type(widths.max() - 1))
    for values, edges, code, stride in zip(
        features, bins.thresholds, bins.code, bins.stride
    ):
        if len(edges):
            codes[code] += (np.searchsorted(edges, values) * stride).astype(codes.dtype)
    block = {
        "codes": codes,
        "residual": label,
        "weight": np.asarray(rows["weight"], np.float32),
        "draw": np.asarray(rows["draw"]).astype(np.uint32),
        "validates": np.asarray(rows["validates"], bool),
    }
    return _with_run_encoding(block)


def concat_blocks(blocks: list[Block]) -> Block:
    """Concatenate blocks. Only valid before any tree has been applied to them."""
    return _with_run_encoding(
        {
            name: np.concatenate([block[name] for block in blocks], -1)
            for name in blocks[0]
        }
    )


def _with_run_encoding(block: Block) -> Block:
    codes = block["codes"]
    changes = codes[:, 1:] != codes[:, :-1]
    is_run_encoded = np.count_nonzero(changes, axis=1) * STEADY_ROWS < codes.shape[1]
    run_ids = np.append(0, changes[is_run_encoded].any(0).cumsum())
    return block | {
        "steady": is_run_encoded,
        "run": run_ids.astype(np.min_scalar_type(run_ids[-1])),
    }


def _assign_leaves(
    tree: np.ndarray, codes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the leaf node index for each row."""
    if len(tree) <= CODES_PER_BYTE and len(tree) * ROW_CHUNK_SIZE <= codes.shape[1]:
        return _assign_leaves_by_split(tree, codes, widths)
    return _assign_leaves_by_row(tree, codes, widths.max())


def _assign_leaves_by_split(
    tree: np.ndarray, codes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Route rows to leaves with a few passes over byte arrays per split, avoiding indexed lookups."""
    node_ids = np.zeros(codes.shape[1], np.uint8)
    feature_bins = {}
    splits = tree[["feature", "bin", "left", "code", "stride", "size"]].tolist()
    for node, (feature, split_bin, left, code, stride, size) in enumerate(splits):
        if feature < 0:
            continue
        if feature not in feature_bins:
            quotient = codes[code] // stride if stride > 1 else codes[code]
            feature_bins[feature] = (
                quotient - quotient // size * size
                if stride * size < widths[code]
                else quotient
            )
        node_ids += (node_ids == node).view(np.uint8) * (
            (feature_bins[feature] > split_bin).view(np.uint8) + (left - node)
        )
    return node_ids


def _assign_leaves_by_row(
    tree: np.ndarray, codes: np.ndarray, n_codes: int
) -> np.ndarray:
    n_rows = codes.shape[1]
    bin_idx = (
        np.arange(n_codes, dtype=np.int32)
        // tree["stride"][:, None]
        % tree["size"][:, None]
    )
    transitions = (
        (tree["left"][:, None] + (bin_idx > tree["bin"][:, None])) * np.intp(n_codes)
    ).ravel()
    code_offsets = np.repeat(tree["code"] * np.intp(n_rows), n_codes)
    flat_codes = codes.ravel()
    row_idx = np.arange(n_rows)
    node_offsets = np.zeros(n_rows, np.intp)
    for _ in range(tree["depth"][-1]):
        node_offsets = transitions.take(
            node_offsets + flat_codes.take(code_offsets.take(node_offsets) + row_idx)
        )
    return node_offsets // n_codes


def _make_rng(params: dict, *keys: int) -> np.random.Generator:
    return np.random.default_rng([params["seed"] % 2**64, *keys])


def make_row_sampler(
    params: dict, number: int, trial: bool
) -> Callable[[Block], np.ndarray]:
    """Return a function that computes a block's sample mask for round ``number``. Trials exclude validation rows."""
    multiplier = np.uint32(_make_rng(params, number).integers(2**32) | 1)
    threshold = np.uint32(math.ceil(params["subsamplingRate"] * 2**32) - 1)

    def sample_rows(block: Block) -> np.ndarray:
        in_sample = block["draw"] * multiplier <= threshold
        return in_sample & ~block["validates"] if trial else in_sample

    return sample_rows


def compute_histograms(
    block: Block,
    offset: np.ndarray,
    tree: np.ndarray,
    nodes: np.ndarray,
    sample_mask: np.ndarray,
) -> np.ndarray:
    """Sum the count, weight and weighted residual of the sampled rows per cell, for each leaf in ``nodes``.

    Consecutive rows in the same run and leaf are pre-aggregated once for all ``steady`` codes.
    """
    node_offsets = np.full(len(tree), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * offset[-1]
    leaves = _assign_leaves(tree, block["codes"], np.diff(offset))
    rows = np.flatnonzero(sample_mask & (node_offsets >= 0).take(leaves))
    if not len(rows):
        return np.zeros((3, len(nodes), offset[-1]), np.int64)
    leaves = leaves.take(rows)
    run_ids = block["run"].take(rows)
    hist_offsets = node_offsets.take(leaves)
    weight = block["weight"].take(rows).astype(float)
    # One complex addition accumulates both the count and the residual. Weights below 1 are rare.
    values = np.rint(weight * block["residual"].take(rows) * FIXED_POINT_SCALE) + 1j
    downweighted = np.flatnonzero(weight < 1)
    weight_deficits = np.rint((1 - weight.take(downweighted)) * FIXED_POINT_SCALE)
    sums = np.zeros(len(nodes) * offset[-1], complex)
    deficit_sums = np.zeros(len(nodes) * offset[-1])
    run_starts = np.flatnonzero(
        np.append(True, (run_ids[1:] != run_ids[:-1]) | (leaves[1:] != leaves[:-1]))
    )
    run_aggregates = (
        rows.take(run_starts),
        hist_offsets.take(run_starts),
        np.add.reduceat(values, run_starts),
    )
    downweighted_rows = rows.take(downweighted)
    downweighted_offsets = hist_offsets.take(downweighted)
    for codes, start, is_run_encoded in zip(block["codes"], offset, block["steady"]):
        update_rows, update_offsets, update_values = (
            run_aggregates if is_run_encoded else (rows, hist_offsets, values)
        )
        np.add.at(sums[start:], update_offsets + codes.take(update_rows), update_values)
        if len(downweighted):
            np.add.at(
                deficit_sums[start:],
                downweighted_offsets + codes.take(downweighted_rows),
                weight_deficits,
            )
    stacked = np.stack(
        [sums.imag, sums.imag * FIXED_POINT_SCALE - deficit_sums, sums.real]
    ).astype(np.int64)
    return stacked.reshape(3, len(nodes), -1)


def apply_tree(
    block: Block, offset: np.ndarray, tree: np.ndarray, learning_rate: float
) -> Block:
    """Return the block with updated residuals and this round's training and validation sums added to ``errors``."""
    leaves = _assign_leaves(tree, block["codes"], np.diff(offset))
    residual = block["residual"] - (learning_rate * tree["value"]).take(leaves)
    weight = block["weight"] * np.float64(FIXED_POINT_SCALE)
    mse_terms = (weight * residual * residual, weight)
    is_validation = block["validates"].astype(np.intp)
    sums = [
        np.bincount(is_validation, np.rint(term), 2).astype(np.int64)
        for term in mse_terms
    ]
    return block | {
        "residual": residual,
        "errors": [*block.get("errors", ()), np.array(sums)],
    }


def _create_leaves(sums: np.ndarray, start_idx: int, depth: int) -> np.ndarray:
    leaves = np.zeros(sums.shape[1], NODE_DTYPE)
    leaves["feature"], leaves["stride"], leaves["size"], leaves["depth"] = (
        -1,
        1,
        1,
        depth,
    )
    leaves["left"] = start_idx + np.arange(len(leaves))
    leaves["count"], leaves["weight"] = sums[COUNT], sums[WEIGHT] / FIXED_POINT_SCALE
    leaves["value"] = sums[TOTAL] / np.maximum(sums[WEIGHT], 1)
    return leaves


def _grow_tree(
    build_histograms: Callable,
    bins: SimpleNamespace,
    splits: SimpleNamespace,
    params: dict,
    number: int,
) -> np.ndarray:
    """Grow a tree level by level. Build the smaller child's histogram and get its sibling's by subtraction."""
    n_features = len(bins.size)
    min_rows = params["minInstancesPerNode"]
    feature_mask = np.arange(n_features) < math.ceil(
        float(params["featureSubsetStrategy"]) * n_features
    )
    rng = _make_rng(params, number, 1)
    nodes = np.array([0])
    histograms = build_histograms(_create_leaves(np.zeros((3, 1)), 0, 0), nodes)
    node_sums = histograms[..., : bins.offset[1]].sum(-1)
    tree = _create_leaves(node_sums, 0, 0)
    # Require about one average row's weight per leaf, so downweighted outliers cannot form their own leaf.
    min_leaf_weight = max(node_sums[WEIGHT, 0] / (node_sums[COUNT, 0] + 2), 1)
    for depth in range(1, params["maxDepth"] + 1 if len(splits.ends) else 0):
        node_sums = histograms[..., : bins.offset[1]].sum(-1, keepdims=True)
        left = (
            histograms.take(splits.cells, -1).cumsum(-1).take(splits.ends, -1)
            - node_sums * splits.rank
        )
        right = node_sums - left
        is_valid = rng.permuted(np.tile(feature_mask, (len(nodes), 1)), axis=1).take(
            splits.feature, 1
        )
        is_valid &= np.minimum(left[COUNT], right[COUNT]) >= min_rows
        is_valid &= np.minimum(left[WEIGHT], right[WEIGHT]) >= min_leaf_weight
        w_left, w_right, w_total = (
            np.maximum(sums[WEIGHT], 1.0) for sums in (left, right, node_sums)
        )
        gains = (
            is_valid
            * (w_left * w_right / w_total**2)
            * (left[TOTAL] / w_left - right[TOTAL] / w_right) ** 2
        )
        to_split = np.flatnonzero(gains.max(1) > MIN_GAIN)
        if not len(to_split):
            break
        best, parents = gains.argmax(1)[to_split], nodes[to_split]
        feature, left_child = splits.feature[best], len(tree) + 2 * np.arange(
            len(to_split)
        )
        for name in ("code", "stride", "size"):
            tree[name][parents] = getattr(bins, name)[feature]
        tree["feature"][parents], tree["bin"][parents] = feature, splits.bin[best]
        tree["threshold"][parents] = [
            bins.thresholds[f][n] for f, n in zip(feature, splits.bin[best])
        ]
        tree["left"][parents], tree["gain"][parents] = left_child, gains[to_split, best]
        child_sums = np.stack([left[:, to_split, best], right[:, to_split, best]], -1)
        tree = np.concatenate(
            [tree, _create_leaves(child_sums.reshape(3, -1), len(tree), depth)]
        )
        splittable = child_sums[COUNT].max(1) >= 2 * min_rows
        if depth == params["maxDepth"] or not splittable.any():
            break
        left_child = left_child[splittable]
        smaller_side = child_sums[COUNT].argmin(1)[splittable]
        smaller_histograms = build_histograms(tree, left_child + smaller_side)
        nodes = np.concatenate(
            [left_child + smaller_side, left_child + 1 - smaller_side]
        )
        histograms = np.concatenate(
            [
                smaller_histograms,
                histograms[:, to_split[splittable]] - smaller_histograms,
            ],
            1,
        )
    return tree


def boost(
    total: Callable,
    update_blocks: Callable,
    bins: SimpleNamespace,
    params: dict,
    trial: bool,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run gradient boosting and return the trees with the training and validation MSE after each round.

    ``total`` maps a function over all blocks and sums the results. ``update_blocks`` replaces each
    block with a function's result. The first tree fits the labels, and later trees fit the residuals.
    """
    trees = []
    splits = _build_split_candidates(bins)
    offset = bins.offset
    for number in range(params["maxIter"]):
        sample_rows = make_row_sampler(params, number, trial)

        def build_histograms(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return total(
                lambda block: compute_histograms(
                    block, offset, tree, nodes, sample_rows(block)
                )
            )

        tree, rate = (
            _grow_tree(build_histograms, bins, splits, params, number),
            2 * params["stepSize"],
        )
        update_blocks(
            lambda block, tree=tree, rate=rate if trees else 1.0: apply_tree(
                block, offset, tree, rate
            )
        )
        trees.append(tree)
    sums = total(lambda block: np.array(block["errors"]))
    return trees, (sums[:, 0] / np.maximum(sums[:, 1], 1)).T


def boost_in_task(
    blocks: list[Block], bins: SimpleNamespace, params: dict, trial: bool
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run ``boost`` locally on the blocks of a single task."""
    blocks = list(blocks)

    def update_blocks(func: Callable[[Block], Block]) -> None:
        blocks[:] = map(func, blocks)

    return boost(
        lambda func: sum(map(func, blocks)), update_blocks, bins, params, trial
    )
