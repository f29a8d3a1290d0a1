"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Tokens are a text's words with A-Z lowercased, followed by one end token. The root of the tree is the
add-one smoothed unigram distribution. The tree grows by one level per pass over the training texts,
and levels are stored as Spark tables so they can be any size. A context becomes a state only if its
next-token distribution diverges significantly from that of its longest suffix state. Each token is
then predicted by the longest state that matches the tokens before it.

A state scales its suffix's probabilities by a backoff factor, or by a separate factor for each
frequent successor. A text's log probability is therefore a sum of one term per n-gram. Terms for the
most frequent n-grams are broadcast, and the rest are joined on their 64-bit hash.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.frames import (
    broadcast_model,
    materialize,
    configure_arrow_batch_size,
)
from gridmorrow.llm.words import to_list_array, mix64, split_batches, split_words
from gridmorrow.sources.files import Materialize, scratch_tables

_END_TOKEN = 0
# Number of occurrences a task buffers before emitting partial counts to the shuffle.
_COUNT_BUFFER_SIZE = 2_000_000
_TOKENS_PER_BUCKET = 250_000
# Caps each Bloom filter at 32 MB. An overfull filter only sends more false positives to the shuffle.
_MAX_FILTER_BLOCKS = 1 << 22
# Logarithms are stored as fixed-point multiples of this unit, so sums are order-independent.
_LOG_UNIT = 2.0**-32
# Values that each n-gram occurrence adds to its text's totals.
_SCORE_TERM_COLUMNS = ("n_known", "log_counts", "lift", "depth")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Maximum tree depth and the thresholds for promoting a context to a state."""

    max_depth: int = 3
    # Minimum count for an n-gram to get its own estimate. Rarer n-grams share their state's
    # remaining probability mass.
    min_count: int = 3
    # N-grams with at least this share of all tokens are broadcast (at most 1 / broadcast_share per
    # length), limited to the most frequent that fit in broadcast_bytes. The rest are joined.
    # Neither setting affects scores.
    broadcast_share: float = 2.5e-7
    broadcast_bytes: int = 64 << 20
    # A context's count times its divergence must exceed penalty * ln(tokens) per estimated
    # successor. A value of 0.5 gives the Bayesian information criterion (BIC).
    penalty: float = 0.5
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. Score terms are broadcast for common n-grams and stored in a DataFrame for the rest."""

    common: Broadcast
    rare: DataFrame
    rare_filter: Broadcast
    max_length: int
    n_tokens: int
    n_distinct: int


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    settings: SuffixTreeSettings = SuffixTreeSettings(),
) -> SuffixTree:
    """Fit a suffix tree on the full text of every row, including duplicates.

    Null texts are treated as empty. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    configure_arrow_batch_size(spark)
    with _shuffle_cleanup_enabled(spark), scratch_tables(spark) as scratch:
        vocabulary = scratch(_count_words(texts))
        n_tokens, n_distinct = vocabulary.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        is_common, smoothed_count = (
            F.col("n") >= settings.broadcast_share * n_tokens,
            F.col("n") + 1,
        )

        terms = vocabulary.withColumns(
            {
                "n_known": F.lit(1),
                "log_counts": _to_fixed_point_log(smoothed_count),
                "lift": F.lit(0),
                "depth": F.lit(0),
            }
        )
        level = vocabulary.where(F.col("n") >= settings.min_count).withColumns(
            {
                "probability": smoothed_count / (n_tokens + n_distinct + 1),
                "depth": F.lit(0),
            }
        )
        length = 1
        while length <= settings.max_depth and not level.isEmpty():
            counts = scratch(
                _count_frequent_ngrams(
                    texts,
                    length + 1,
                    settings.min_count,
                    _build_bloom_filter(level),
                    n_tokens,
                )
            )
            states, level = _grow_level(
                level, counts, length, n_tokens, settings, scratch
            )
            successors = level.where(is_common | (F.col("lift") != 0)).select(
                "key", "n", "lift"
            )
            for new_terms in (states, successors):
                terms = terms.unionByName(new_terms, allowMissingColumns=True)
            length += 1

        terms = materialize(terms.fillna(0).groupBy("key", "n").agg(*_term_sums()))
        is_common &= F.col("n") > _broadcast_count_threshold(
            terms.where(is_common), settings.broadcast_bytes
        )
        common = terms.where(is_common).toArrow()
        rare = terms.where(~is_common).drop("n")
        # Append a column of zeros so that missing keys (index -1) contribute nothing.
        values = np.pad(
            [common[name].to_numpy() for name in _SCORE_TERM_COLUMNS], [(0, 0), (0, 1)]
        )
        broadcast_terms = broadcast_model(
            spark, (pd.Index(common["key"].to_numpy()), values)
        )
        return SuffixTree(
            broadcast_terms,
            rare,
            _build_bloom_filter(rare),
            length,
            n_tokens,
            n_distinct,
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every input row, including rows with null or duplicate ids.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score`` (the text's log10 probability under the unigram root and the full tree, respectively),
    ``perplexity``, and the ``mean_depth`` of the states used. A null or empty text consists of just
    the end token. Unknown words share one add-one count, so a tree fitted on no rows scores every text 0.
    Other columns are ignored, regardless of name, and empty input gives empty output.
    """
    partial_scores = materialize(
        _score_common_ngrams(
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"),
                F.col(text_col).alias("text"),
            ),
            tree,
        )
    )
    rare_terms = partial_scores.select("row", F.explode("rare_keys").alias("key")).join(
        tree.rare.hint("merge"), "key"
    )
    totals = (
        partial_scores.drop("rare_keys")
        .unionByName(rare_terms.drop("key"), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            *_term_sums(),
        )
    )
    log_total = math.log10(tree.n_tokens + tree.n_distinct + 1)
    base_score = F.col("log_counts") * _LOG_UNIT - F.col("n_tokens") * log_total
    score = base_score + F.col("lift") * _LOG_UNIT
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        (F.col("depth") / F.col("n_tokens")).alias("mean_depth"),
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session sets it explicitly."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _broadcast_count_threshold(terms: DataFrame, max_bytes: int) -> int:
    """Return the count above which n-grams fit in ``max_bytes``, using a power-of-two histogram of counts."""
    remaining_rows = max_bytes // (8 + 8 * len(_SCORE_TERM_COLUMNS))
    for n_bits, n_ngrams in sorted(
        terms.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True
    ):
        if (remaining_rows := remaining_rows - n_ngrams) < 0:
            return 2**n_bits - 1
    return 0


def _to_fixed_point_log(factor: Column) -> Column:
    return F.rint(F.log10(factor) / _LOG_UNIT).cast("long")


def _term_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SCORE_TERM_COLUMNS]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the start offset of each text."""
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets[:-1] + np.arange(len(texts))


def _ngram_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Derive an n-gram's key from the keys of its context (all but the last word) and suffix (all but the first)."""
    return mix64((~context).view(np.uint64)).view(np.int64) ^ suffix


def _extensible_mask(
    is_valid: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Mark the end positions of n-grams whose context and suffix, each ``length`` tokens, are both valid.

    The only context allowed before a text's first token is a single end token.
    """
    is_extensible = is_valid & np.roll(is_valid, 1)
    if length > 1:
        is_extensible[starts] = False
    return is_extensible


def _compute_ngram_keys(
    tokens: np.ndarray, starts: np.ndarray, max_length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, return the key of the n-gram ending at each token and whether it is within one text."""
    keys_by_length = [(tokens, np.ones(len(tokens), bool))]
    for length in range(1, max_length):
        keys, is_valid = keys_by_length[-1]
        keys_by_length.append(
            (
                _ngram_key(np.roll(keys, 1), keys),
                _extensible_mask(is_valid, starts, length),
            )
        )
    return keys_by_length


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each ``key`` sets three bits of a 64-bit block."""
    blocks = np.zeros(
        min(1 << (df.count() // 4).bit_length(), _MAX_FILTER_BLOCKS), np.int64
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    block_idx = F.col("key").bitwiseAND(len(blocks) - 1).alias("block")
    block_masks = df.groupBy(block_idx).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return broadcast_model(df.sparkSession, blocks)


def _might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test keys against the Bloom filter. False positives are possible, but false negatives are not."""
    bitmask = 1 << (keys >> 40 & 63) | 1 << (keys >> 46 & 63) | 1 << (keys >> 52 & 63)
    return blocks[keys & (len(blocks) - 1)] & bitmask == bitmask


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and count ``n`` of every token, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _concat_in_batches(
            _hash_tokens(batch["text"])[0] for batch in split_batches(batches)
        ):
            yield from pa.table(
                list(np.unique(tokens, return_counts=True)), ["key", "n"]
            ).to_batches(1 << 16)

    return (
        texts.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_frequent_ngrams(
    texts: DataFrame,
    length: int,
    min_count: int,
    bloom_filter: Broadcast,
    n_tokens: int,
) -> DataFrame:
    """Return ``key``, ``context``, ``suffix`` and count ``n`` for n-grams seen at least ``min_count`` times.

    An n-gram's context and suffix are at least as frequent as the n-gram, so it is only counted if
    both pass ``bloom_filter``. Counts are pre-aggregated within each partition, but most are still 1.
    Shuffle cost scales with row count, so counts are packed into one row per key bucket. The number
    of buckets grows with the corpus.
    """
    n_buckets = (
        n_tokens // _TOKENS_PER_BUCKET
        + texts.sparkSession.sparkContext.defaultParallelism
    )

    def extract_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens, starts = _hash_tokens(batch["text"])
        keys, is_valid = _compute_ngram_keys(tokens, starts, length - 1)[-1]
        positions = np.flatnonzero(
            _extensible_mask(
                is_valid & _might_contain(bloom_filter.value, keys), starts, length - 1
            )
        )
        return np.stack([keys[positions - 1], keys[positions], np.ones_like(positions)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(
            _aggregate_counts,
            _concat_in_batches(map(extract_candidates, split_batches(batches))),
        ):
            buckets, bucket_starts = np.unique(
                keys // (2**63 // n_buckets) >> 1, return_index=True
            )
            packed = [
                bucket_counts.tobytes()
                for bucket_counts in np.split(counts, bucket_starts, axis=1)[1:]
            ]
            yield from pa.table(
                {"bucket": buckets, "counts": pa.array(packed, pa.binary())}
            ).to_batches(64)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch["counts"].to_pylist())
        counts = np.empty((3, 0), np.int64)
        for partial_counts in _concat_in_batches(
            np.frombuffer(row, np.int64).reshape(3, -1) for row in rows
        ):
            keys, counts = _aggregate_counts(
                np.concatenate([counts, partial_counts], axis=1)
            )
        frequent = pa.table([keys, *counts], ["key", "context", "suffix", "n"]).filter(
            counts[2] >= min_count
        )
        yield from frequent.to_batches(1 << 16)

    buckets = texts.mapInArrow(count_partition, "bucket long, counts binary").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(
        merge_counts, "key long, context long, suffix long, n long"
    )


def _concat_in_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis, yielding about ``_COUNT_BUFFER_SIZE`` entries at a time."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + array.shape[-1]) >= _COUNT_BUFFER_SIZE:
            buffer = [np.concatenate(buffer, axis=-1)]
            size = 0
            yield buffer.pop()
    if size:
        yield np.concatenate(buffer, axis=-1)


def _aggregate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum a 3 x N (context, suffix, count) array by n-gram, returning sorted keys and the aggregated array."""
    keys = _ngram_key(counts[0], counts[1])
    order = keys.argsort()
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    totals = counts.take(order[group_starts], axis=1)
    totals[2] = np.add.reduceat(counts[2][order], group_starts)
    return keys[group_starts], totals


def _grow_level(
    parent: DataFrame,
    counts: DataFrame,
    depth: int,
    n_tokens: int,
    settings: SuffixTreeSettings,
    scratch: Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Select states from the parent level's n-grams, and return their score terms and the next level.

    Selection uses the Kullback-Leibler divergence over a context's frequent successors plus one bin
    for all others. A state discounts each frequent successor and redistributes that mass according to
    its suffix's distribution, so its probabilities sum to one over the vocabulary and the unknown word.

    A state's terms are its backoff weight and its depth relative to its longest suffix state. Each
    n-gram in the new level has the ``probability`` of its last word, the ``depth`` of the state that
    predicts it, and the ``lift`` to apply on top of its context's backoff.
    """
    n = F.col("n")
    total = F.col("total")
    suffix_prob = F.col("inherited")
    suffixes = parent.selectExpr("key AS suffix", "probability AS inherited", "depth")
    ngrams = scratch(counts.join(suffixes, "suffix").drop("suffix"))

    # Sum as decimals so the result does not depend on row order.
    contexts = ngrams.groupBy("context").agg(
        F.count("*").alias("n_successors"),
        F.sum("n").alias("listed"),
        (1 - F.sum(suffix_prob.cast("decimal(26, 24)")))
        .cast("double")
        .alias("unlisted_mass"),
        F.sum((n * F.log(n / suffix_prob)).cast("decimal(28, 12)"))
        .cast("double")
        .alias("log_ratios"),
        (depth - F.max("depth")).alias("deepening"),
    )
    n_successors = F.col("n_successors")
    tail_count = total - F.col("listed")
    tail_ratio = tail_count / total / F.greatest("unlisted_mass", F.lit(math.ulp(1.0)))
    divergence = F.col("log_ratios") - F.col("listed") * F.log(total)
    divergence += F.when(tail_count > 0, tail_count * F.log(tail_ratio)).otherwise(0)
    discount_mass = settings.discount * n_successors / total
    backoff = _to_fixed_point_log(discount_mass + tail_ratio)
    states = scratch(
        contexts.join(parent.selectExpr("key AS context", "n AS total"), "context")
        .where(divergence > settings.penalty * math.log(n_tokens) * n_successors)
        .select(
            "context",
            "total",
            "deepening",
            discount_mass.alias("saved"),
            backoff.alias("backoff"),
        )
    )

    smoothed_prob = (n - settings.discount) / total + F.col("saved") * suffix_prob
    level = ngrams.join(states, "context", "left").select(
        "key",
        "n",
        F.coalesce(smoothed_prob, suffix_prob).alias("probability"),
        F.when(total.isNotNull(), depth).otherwise(F.col("depth")).alias("depth"),
        F.coalesce(
            _to_fixed_point_log(smoothed_prob / suffix_prob) - F.col("backoff"),
            F.lit(0),
        ).alias("lift"),
    )
    terms = states.selectExpr(
        "context AS key", "total AS n", "backoff AS lift", "deepening AS depth"
    )
    return terms, scratch(level)


def _score_common_ngrams(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """Sum the score terms of each text's common n-grams, and list the keys that may be in the rare table."""
    common = tree.common
    rare_filter = tree.rare_filter
    max_length = tree.max_length

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = common.value
        for batch in split_batches(batches):
            tokens, starts = _hash_tokens(batch["text"])
            keys, is_valid = (
                np.column_stack(arrays)
                for arrays in zip(*_compute_ngram_keys(tokens, starts, max_length))
            )
            n_keys = np.add.reduceat(
                is_valid.ravel(), starts * max_length, dtype=np.int64
            )
            keys, key_starts = keys[is_valid], np.cumsum(n_keys) - n_keys
            term_idx = index.get_indexer(keys)
            is_rare = (term_idx < 0) & _might_contain(rare_filter.value, keys)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(starts, append=len(tokens)),
                    "rare_keys": to_list_array(
                        keys[is_rare],
                        np.add.reduceat(is_rare, key_starts, dtype=np.int64),
                    ),
                }
                | {
                    name: np.add.reduceat(term[term_idx], key_starts)
                    for name, term in zip(_SCORE_TERM_COLUMNS, values)
                }
            )

    schema = ", ".join(
        [
            "doc_id long, n_tokens long, rare_keys array<long>",
            *(f"{name} long" for name in _SCORE_TERM_COLUMNS),
        ]
    )
    return texts.mapInArrow(score_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
