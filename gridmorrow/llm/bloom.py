"""A pair of Bloom filters for detecting hashes that may occur more than once.

Inserting a hash sets its bits in the ``once`` filter; bits already set there are also set in ``twice``.
Both are split-block filters: each hash maps to a single 64-bit block and sets one bit in each of its
four lanes. Every task builds local filters, which are then merged by shard.

Filter size grows with the data, so hashes are processed in multiple passes. Each pass covers a hash
partition whose filter is small enough to broadcast, so the input rows are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm import frames
from gridmorrow.sources.files import Materialize, scratch_folder

MAX_FILTER_BYTES = 32 << 20

_BLOCK_BITS = 64
_LANE_OFFSETS = np.arange(0, _BLOCK_BITS, 16, dtype=np.uint64)
# Shards are serialized sparsely: the indices of the non-zero blocks, plus those blocks from both filters.
_BLOCKS_PER_SHARD = 1 << 14
_SHARD_FIELD_DTYPES = {"places": np.uint16, "once": np.uint64, "twice": np.uint64}
_SHARD_SCHEMA = "shard long, places binary, once binary, twice binary"


def find_duplicate_candidates(
    rows: DataFrame,
    value_col: str,
    n_rows: int,
    bits_per_row: int = 16,
    materialize: Materialize = frames.materialize,
) -> DataFrame:
    """Return all rows with a duplicate ``value_col``, plus false positives (about 1% at 16 bits per row).

    Only filter shards are shuffled, and at most ``MAX_FILTER_BYTES`` are broadcast at a time.
    """
    spark = rows.sparkSession
    n_bytes = n_rows * bits_per_row // 8
    n_passes = n_bytes // MAX_FILTER_BYTES + 1
    hash_col = F.xxhash64(value_col)
    candidate_dfs = []
    with scratch_folder(spark) as folder:
        for pass_df in _split_into_passes(rows, value_col, n_passes, folder):
            twice = _build_duplicate_filter(
                pass_df.select(hash_col), max(n_bytes // n_passes // 8, 1)
            )
            filter_bc = frames.broadcast_model(spark, twice)
            candidate_dfs.append(
                materialize(pass_df.filter(_might_contain(filter_bc, hash_col)))
            )
            filter_bc.destroy()
    return reduce(DataFrame.unionByName, candidate_dfs)


def _split_into_passes(
    rows: DataFrame, value_col: str, n_passes: int, folder: str
) -> list[DataFrame]:
    """Return one DataFrame per pass, hash-partitioned on disk so that each pass scans only its own rows."""
    if n_passes == 1:
        return [rows]
    partitioned_df = rows.withColumn("hash_share", F.pmod(F.hash(value_col), n_passes))
    partitioned_df.write.parquet(folder, partitionBy="hash_share")
    partitioned_df = rows.sparkSession.read.schema(partitioned_df.schema).parquet(
        folder
    )
    return [
        partitioned_df.filter(F.col("hash_share") == i).drop("hash_share")
        for i in range(n_passes)
    ]


def _bit_positions(hashes: pa.Array, n_blocks: int) -> np.ndarray:
    """Return four filter bit positions per hash. Its lowest 16 bits select the offsets within the block."""
    hashes = hashes.to_numpy().view(np.uint64)[:, None]
    return (
        (hashes >> 16) % n_blocks * _BLOCK_BITS
        + _LANE_OFFSETS
        + (hashes >> _LANE_OFFSETS // 4 & 15)
    )


def _build_duplicate_filter(hashes: DataFrame, n_blocks: int) -> np.ndarray:
    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_blocks), np.uint64)
        for batch in batches:
            bits, counts = np.unique(
                _bit_positions(batch[0], n_blocks), return_counts=True
            )
            blocks = bits // _BLOCK_BITS
            masks = 1 << bits % _BLOCK_BITS
            np.bitwise_or.at(
                twice, blocks, np.where(counts > 1, masks, masks & once[blocks])
            )
            np.bitwise_or.at(once, blocks, masks)
        for shard, start in enumerate(range(0, n_blocks, _BLOCKS_PER_SHARD)):
            if once[(shard_slice := slice(start, start + _BLOCKS_PER_SHARD))].any():
                yield _serialize_shard(
                    shard,
                    np.flatnonzero(once[shard_slice]),
                    once[shard_slice],
                    twice[shard_slice],
                )

    shards = hashes.mapInArrow(build_partition_filters, _SHARD_SCHEMA).groupBy("shard")
    merged_filter = np.zeros(n_blocks, np.uint64)
    for shard, indices, _, twice in _deserialize_shards(
        shards.applyInArrow(_merge_shard, _SHARD_SCHEMA).toArrow()
    ):
        merged_filter[shard * _BLOCKS_PER_SHARD :][indices] = twice
    return merged_filter


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial filters, keeping only blocks that can match a hash.

    A bit set in ``once`` by two different tasks is also set in ``twice``.
    """
    once, twice = np.zeros((2, _BLOCKS_PER_SHARD), np.uint64)
    for shard, indices, task_once, task_twice in (
        part for batch in batches for part in _deserialize_shards(batch)
    ):
        twice[indices] |= task_twice | once[indices] & task_once
        once[indices] |= task_once
    has_bit_in_every_lane = (
        twice.view(np.uint16).reshape(-1, len(_LANE_OFFSETS)).all(axis=1)
    )
    yield _serialize_shard(shard, np.flatnonzero(has_bit_in_every_lane), once, twice)


def _serialize_shard(
    shard: int, places: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    fields = zip(
        _SHARD_FIELD_DTYPES, (places.astype(np.uint16), once[places], twice[places])
    )
    return pa.record_batch(
        {"shard": [shard]} | {name: [values.tobytes()] for name, values in fields}
    )


def _deserialize_shards(shards: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for row in shards.to_pylist():
        yield row["shard"], *(
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_FIELD_DTYPES.items()
        )


def _might_contain(filter_bc: Broadcast, hash_col: Column) -> Column:
    @F.arrow_udf("boolean")
    def probe(hashes: pa.Array) -> pa.Array:
        bits = _bit_positions(hashes, len(filter_bc.value))
        return pa.array(
            (filter_bc.value[bits // _BLOCK_BITS] >> bits % _BLOCK_BITS & 1).all(axis=1)
        )

    return probe(hash_col)
