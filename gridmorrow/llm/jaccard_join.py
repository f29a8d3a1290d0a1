"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated into one *node*, so they never form pairs.
2. Nodes are shuffled by band hash. The smallest node in a shared bucket is its *pivot*.
3. Buckets with the same pivot are verified together, so a set is shuffled once per pivot, not once
   per band or candidate pair. Large groups are split into blocks, and each block pair is a *tile*.
4. Each pair is verified on its full sets exactly once, under the pivot of its first matching band.

Pairs exist only within a tile, which outputs a link count and one edge per node. The tables that are
joined back contain only documents with a duplicate or a candidate match, not the entire corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridmorrow.llm.components import connected_components
from gridmorrow.llm.frames import (
    ROW_KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    lookup_table,
    materialize,
)
from gridmorrow.llm.minhash import Banding, ngram_sets
from gridmorrow.llm.words import to_list_array, split_batches
from gridmorrow.sources.files import scratch_tables


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Settings for ``JaccardJoin``. Text is tokenized on ASCII whitespace, with A-Z lowercased."""

    ngram_words: int = 5
    threshold: float = 0.8
    # Probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.9999
    max_hashes: int = 192
    # Target average block size. Larger groups are split into more blocks, never truncated.
    block_nodes: int = 512
    block_ngrams: int = 1 << 20

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts for the configured threshold and recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class JaccardJoin:
    """A Jaccard similarity self-join. The constructor eagerly sketches each document's full text.

    A text shorter than one n-gram matches only texts with the same words; null and empty texts match
    each other. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        settings: JaccardJoinSettings = JaccardJoinSettings(),
    ):
        self._settings = settings
        self._rows = select_keyed_rows(docs, id_col, text_col)
        self._texts = select_keyed_texts(docs, id_col, text_col)
        self._sketches = materialize(_compute_sketches(self._texts, settings))
        # Sort null ids last.
        sort_key = F.struct(F.isnull("key.doc_id").alias("is_unnamed"), "key")
        self._nodes = materialize(
            self._sketches.groupBy("digest").agg(
                F.min("row").alias("node"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
            )
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each row.

        A class is a connected component of the similarity graph, identified by its smallest id.
        ``n_links`` counts the other rows at or above the threshold, including exact duplicates.
        """
        return self._sketches.join(self._linked_nodes(), "digest", "left").select(
            "key.doc_id",
            F.coalesce("leader", "key")["doc_id"].alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def deduplicated(self) -> DataFrame:
        """Return exactly one row per class, the one with the smallest id, with all its columns."""
        duplicate_keys = materialize(
            self._sketches.join(self._linked_nodes(), "digest")
            .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
            .count()
            .where(~F.col("leads") | (F.col("count") > 1))
        )
        unique_rows = self._rows.join(
            lookup_table(duplicate_keys.select("key")), "key", "left_anti"
        )
        tied_rows = self._rows.join(
            lookup_table(duplicate_keys.where("leads").select("key")),
            "key",
            "left_semi",
        )
        deduplicated_rows = tied_rows.groupBy("key").agg(
            F.min_by("row", F.md5(F.to_json("row"))).alias("row")
        )
        return unique_rows.unionByName(deduplicated_rows).select("row.*")

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative``, the smallest id with the same n-gram set."""
        rows = self._with_copied_node(F.col("first.key").alias("first"))
        return rows.select(
            "key.doc_id", F.coalesce("first", "key")["doc_id"].alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: ``doc_id``, a larger ``other_id``, ``jaccard``."""
        threshold = self._settings.threshold

        def find_matches(tile: pa.Table) -> pa.Table:
            left, right, similarities = _verify(tile, threshold)
            ids = tile["doc_id"]
            return pa.table(
                {"a": ids.take(left), "b": ids.take(right), "jaccard": similarities}
            )

        matches = self._tiles().applyInArrow(
            find_matches, "a long, b long, jaccard double"
        )
        ids = F.array_sort(F.array("a", "b"))
        return matches.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"
        )

    def _with_copied_node(self, *columns: Column | str) -> DataFrame:
        """Left-join the given node columns onto each sketch. They are null for rows without duplicates."""
        duplicate_nodes = self._nodes.where(F.col("copies") > 1).select(
            "digest", *columns
        )
        return self._sketches.join(lookup_table(duplicate_nodes, 16), "digest", "left")

    def _linked_nodes(self) -> DataFrame:
        """Build a lookup table of nodes with ``n_links > 0`` and their class's canonical key, ``leader``."""
        threshold = self._settings.threshold
        edges = materialize(
            self._tiles().applyInArrow(
                lambda tile: _summarise_tile_links(tile, threshold),
                "a long, b long, links long",
            )
        )
        link_counts = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes = materialize(
            self._nodes.join(link_counts, "node", "left")
            .join(connected_components(edges), "node", "left")
            .select(
                "digest",
                "first",
                F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
            .where(F.col("n_links") > 0)
        )
        canonical_keys = lookup_table(
            nodes.groupBy("root").agg(F.min("first")["key"].alias("leader"))
        )
        return lookup_table(
            nodes.join(canonical_keys, "root").select("digest", "leader", "n_links"), 16
        )

    def _candidates(self) -> DataFrame:
        """Return nodes that share a bucket, with their per-band ``pivots``. Negative pivots match nothing."""
        banded = (
            self._with_copied_node("node", "copies")
            .withColumns(
                {
                    "node": F.coalesce("node", "row"),
                    "copies": F.coalesce("copies", F.lit(1)),
                }
            )
            .where(F.col("row") == F.col("node"))
        )
        with scratch_tables(banded.sparkSession) as write_scratch:
            return materialize(
                self._with_pivots(write_scratch(banded.drop("row", "digest")))
            )

    def _with_pivots(self, banded: DataFrame) -> DataFrame:
        bucket_entries = banded.select(
            "node", F.posexplode("bands").alias("band", "bucket")
        )
        shared_buckets = (
            bucket_entries.groupBy("bucket")
            .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
            .where(F.col("members") > 1)
            .drop("members")
        )
        pivots_by_band = (
            bucket_entries.join(lookup_table(shared_buckets), "bucket")
            .groupBy("node")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("band", "pivot"))).alias(
                    "by_band"
                )
            )
        )
        pivots = F.transform(
            F.sequence(F.lit(0), F.lit(self._settings.banding.bands - 1)),
            lambda band: F.coalesce(F.col("by_band")[band], -1 - F.col("node")),
        )
        return banded.drop("bands").join(
            pivots_by_band.select("node", pivots.alias("pivots")), "node"
        )

    def _tiles(self) -> GroupedData:
        settings = self._settings
        candidates = self._candidates()
        exploded_pivots = F.explode(
            F.array_distinct(F.filter("pivots", lambda pivot: pivot >= 0))
        )
        blocks_needed = F.greatest(
            F.count("*") / settings.block_nodes,
            F.sum("n_ngrams") / settings.block_ngrams,
        )
        large_groups = (
            candidates.select(exploded_pivots.alias("pivot"), "n_ngrams")
            .groupBy("pivot")
            .agg(F.least(F.ceil(blocks_needed), F.count("*")).alias("n_blocks"))
            .where(F.col("n_blocks") > 1)
        )
        texts = self._texts.join(lookup_table(candidates.select("key", "node")), "key")
        candidate_docs = (
            texts.select("node", "text")
            .distinct()
            .join(lookup_table(candidates, 8 * F.size("pivots")), "node")
            .select("node", "key.doc_id", "copies", "pivots", "text")
        )
        n_blocks = F.coalesce("n_blocks", F.lit(1))
        return (
            _with_ngram_sets(candidate_docs, settings.ngram_words)
            .withColumn("pivot", exploded_pivots)
            .join(lookup_table(large_groups), "pivot", "left")
            .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .groupBy("pivot", "low", "high")
        )


def _compute_sketches(texts: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    banding = settings.banding
    n = settings.ngram_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = ngram_sets(batch["text"], n)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [
                        xxhash.xxh3_128_digest(ngram_set.tobytes())
                        for ngram_set in sets
                    ],
                    "n_ngrams": [len(ngram_set) for ngram_set in sets],
                    "bands": to_list_array(
                        banding.band_hashes(sets).ravel(),
                        np.full(len(sets), banding.bands),
                    ),
                }
            )

    schema = f"key {ROW_KEY_TYPE}, digest binary, n_ngrams long, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _with_ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    def convert_to_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = ngram_sets(batch["text"], n)
            ngrams = to_list_array(
                np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets])
            )
            yield batch.drop_columns("text").append_column("ngrams", ngrams)

    return docs.mapInArrow(
        convert_to_ngrams, f"{docs.drop('text').schema.toDDL()}, ngrams array<long>"
    )


def _verify(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left indices, right indices and similarities for the tile's pairs that meet the threshold."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    blocks = tile["block"].to_numpy()
    ngrams = tile["ngrams"].combine_chunks()
    pivots = (
        tile["pivots"].combine_chunks().flatten().to_numpy().reshape(tile.num_rows, -1)
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    collisions = pivots[left, None, :] == pivots[None, right, :]
    in_tile = collisions.any(axis=2) & (
        np.take_along_axis(pivots[left], collisions.argmax(axis=2), axis=1) == pivot
    )
    left_positions, right_positions = np.nonzero(
        np.triu(in_tile, 1) if low == high else in_tile
    )
    left = left[left_positions]
    right = right[right_positions]

    sizes = ngrams.value_lengths().to_numpy().astype(np.int64)
    n_shared = _intersection_sizes(ngrams.flatten().to_numpy(), sizes, left, right)
    similarities = n_shared / (sizes[left] + sizes[right] - n_shared)
    is_match = similarities >= threshold
    return left[is_match], right[is_match], similarities[is_match]


def _intersection_sizes(
    ngrams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair, using bitmaps of n-grams that occur more than once in the tile."""
    n_shared = np.zeros(len(left), np.int64)
    if not len(left):
        return n_shared
    codes = pd.factorize(ngrams, size_hint=sizes.max())[0]
    is_shared = np.bincount(codes) > 1
    code_to_bit = is_shared.cumsum()
    bitmaps = np.empty((len(sizes), code_to_bit[-1] // 64 + 1), np.uint64)
    for bitmap, row_codes in zip(bitmaps, np.split(codes, sizes.cumsum()[:-1])):
        bits = np.zeros(64 * len(bitmap), bool)
        bits[code_to_bit[row_codes[is_shared[row_codes]]]] = True
        bitmap[:] = np.packbits(bits).view(np.uint64)
    batch_size = (1 << 17) // bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        n_shared[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return n_shared


def _summarise_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node ``a``, its matching row count, and the smallest node ``b`` reachable in the tile."""
    left, right, _ = _verify(tile, threshold)
    src = np.append(left, right)
    dst = np.append(right, left)
    link_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], tile.num_rows
    ).astype(np.int64)
    nodes = tile["node"].to_numpy()
    is_linked = link_counts > 0
    rank_to_row = nodes.argsort()
    labels = rank_to_row.argsort()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[rank_to_row[labels]]
    roots = nodes[rank_to_row[labels]]
    return pa.table(
        {"a": nodes[is_linked], "b": roots[is_linked], "links": link_counts[is_linked]}
    )
