"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index whose terms are word n-grams. Each document passage
queries the index and retrieves all items that score above their threshold. Candidates are then
verified by measuring question and answer overlap with the text around that passage. Matching ignores
case, punctuation and layout, and boilerplate shared by many items is not evidence of contamination.
The corpus is scanned in place and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.llm.block_max_wand import InvertedIndex
from gridmorrow.llm.frames import (
    ROW_KEY_TYPE,
    broadcast_model,
    to_valid_utf8,
    select_keyed_rows,
    select_keyed_texts,
    lookup_table,
    materialize,
)
from gridmorrow.llm.words import (
    TokenizedTexts,
    to_list_array,
    ngram_hashes,
    positions_within_groups,
    split_batches,
    split_normalized_words,
)

CONTAMINATION_SCHEMA = f"""
    key {ROW_KEY_TYPE}, item_id long, bm25 double, question_overlap double, answer_overlap double,
    has_excerpt boolean
"""
# Hash used to pad texts shorter than one term.
_PADDING_HASH = 0


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for candidate retrieval and contamination verification."""

    term_words: int = 3
    k1: float = 1.2
    b: float = 0.75
    # Passages overlap by 50%, so any span of up to half a passage is fully contained in one.
    passage_words: int = 96
    # An item's retrieval threshold is this fraction of its score against itself, or its lowest
    # excerpt score if that is lower.
    min_score_share: float = 0.2
    # A match must cover this fraction of the words in the question or a long answer, or contain
    # ``excerpt_words`` consecutive words. Answers shorter than that are not evidence on their own.
    min_overlap: float = 0.6
    excerpt_words: int = 8
    # A term in at least this many distinct items is boilerplate. Except in long excerpts, at most half the
    # terms may be boilerplate, and the overlap threshold must also hold for the non-boilerplate words.
    stock_items: int = 3
    long_excerpt_words: int = 32
    # The index is broadcast in shards of about this many words, with one corpus scan per shard.
    shard_words: int = 2_000_000

    @property
    def excerpts(self) -> list[tuple[int, int]]:
        """Excerpt match rules, as (consecutive word count, maximum boilerplate terms) pairs."""
        n_terms = self.excerpt_words - self.term_words + 1
        return [
            (self.excerpt_words, n_terms // 2),
            (self.long_excerpt_words, self.long_excerpt_words),
        ]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    question_col: str = "text",
    answer_col: str | None = None,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one ``CONTAMINATION_SCHEMA`` row per matching pair of document row and benchmark item.

    ``benchmark_df`` has an ``item_id``, a question and an optional answer. Null texts are treated as
    empty, and an empty question or answer has a null overlap. An item shorter than one term matches only
    texts with exactly the same words, and an item with no words never matches. Items are deduplicated.
    Documents and items may be any length, and either table may be empty. Invalid UTF-8 bytes are
    treated as punctuation. Other columns in either table are ignored.
    """
    if not settings.term_words <= settings.excerpt_words <= settings.long_excerpt_words:
        raise ValueError("an excerpt must hold a term, and a long one an excerpt")
    if settings.long_excerpt_words > settings.passage_words // 2:
        raise ValueError("a long excerpt must fit into half a passage")
    spark = docs_df.sparkSession
    texts_df = select_keyed_texts(docs_df, id_col, text_col)
    items_df = materialize(
        _prepare_benchmark_items(
            benchmark_df, question_col, answer_col, settings.term_words
        )
    )
    n_items, n_terms = items_df.agg(F.count("*"), F.sum(F.size("terms"))).first()
    match_dfs = [spark.createDataFrame([], CONTAMINATION_SCHEMA).limit(0)]
    if n_items:
        postings_df = materialize(
            _build_postings(items_df, n_items, n_terms / n_items, settings)
        )
        n_shards = n_terms // settings.shard_words + 1
        for shard_idx in range(n_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_idx
            if shard := _collect_shard(
                items_df.filter(in_shard), postings_df.filter(in_shard), settings
            ):
                shard_bc = broadcast_model(spark, shard)
                match_dfs.append(materialize(_search_shard(texts_df, shard_bc)))
                shard_bc.unpersist()
    return reduce(DataFrame.unionByName, match_dfs)


def build_contamination_report(
    docs_df: DataFrame,
    matches_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum ``overlap`` for each document row."""
    summary_df = matches_df.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.greatest("question_overlap", "answer_overlap")).alias("overlap"),
    )
    return (
        select_keyed_texts(docs_df, id_col, text_col)
        .join(lookup_table(summary_df, 8 * F.size("item_ids")), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    matches_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows that share an id are evaluated independently."""
    matched_keys_df = lookup_table(matches_df.select("key").distinct())
    return (
        select_keyed_rows(docs_df, id_col, text_col)
        .join(matched_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _prepare_benchmark_items(
    benchmark_df: DataFrame, question_col: str, answer_col: str | None, term_words: int
) -> DataFrame:
    """Deduplicate benchmark items, hash their words and terms, and assign each a surrogate key."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _pad_word_hashes(batch["text"], term_words)
            terms = ngram_hashes(words.hashes, term_words)[
                _term_start_positions(words, term_words)
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "question_words": split_normalized_words(batch["question"]).counts,
                    "words": to_list_array(words.hashes.view(np.int64), words.counts),
                    "terms": to_list_array(
                        terms.view(np.int64),
                        np.maximum(words.counts - term_words + 1, 0),
                    ),
                }
            )

    question = to_valid_utf8(question_col)
    text = (
        F.concat_ws(" ", question, to_valid_utf8(answer_col))
        if answer_col
        else question
    )
    return (
        benchmark_df.select(
            F.col("item_id").cast("long"),
            question.alias("question"),
            text.alias("text"),
        )
        .distinct()
        .mapInArrow(
            tokenize_batches,
            "item_id long, question_words long, words array<long>, terms array<long>",
        )
        .filter(F.size("terms") > 0)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _pad_word_hashes(texts: pa.Array, term_words: int) -> TokenizedTexts:
    """Return word hashes and offsets, padding each non-empty text to at least one term."""
    words = split_normalized_words(texts)
    pad_counts = np.where(words.counts > 0, np.maximum(term_words - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes, np.repeat(words.offsets[1:], pad_counts), _PADDING_HASH
    )
    return replace(
        words,
        hashes=hashes,
        offsets=words.offsets + np.append(0, np.cumsum(pad_counts)),
    )


def _term_start_positions(words: TokenizedTexts, term_words: int) -> np.ndarray:
    """Return the start positions of terms that do not cross a text boundary."""
    return np.flatnonzero(
        positions_within_groups(words.counts) + term_words
        <= np.repeat(words.counts, words.counts)
    )


def _build_postings(
    items_df: DataFrame,
    n_items: int,
    mean_length: float,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Build a posting per ``term`` and ``item`` with its BM25 ``weight``, ``is_stock`` and item ``threshold``."""
    enriched_df = items_df.withColumns(
        {"length": F.size("terms"), "wording": F.xxhash64("words")}
    )
    occurrences_df = enriched_df.select(
        "item", "length", "wording", F.posexplode("terms").alias("at", "term")
    )
    frequencies_df = occurrences_df.groupBy("term").agg(
        F.count_distinct("item").alias("df"),
        (F.count_distinct("wording") >= settings.stock_items).alias("is_stock"),
    )
    idf = F.log(1 + (n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    saturation = settings.k1 * (
        1 - settings.b + settings.b * F.col("length") / mean_length
    )
    # Split each term's weight across its occurrences, so their sum is a lower bound on an excerpt's score.
    occurrence_weight = F.col("weight") / F.col("tf")
    by_item = Window.partitionBy("item")

    def score_excerpt(n_words: int, max_boilerplate: int) -> Column:
        span = n_words - settings.term_words
        excerpt_window = by_item.orderBy("at").rowsBetween(-span, 0)
        is_eligible = (F.col("at") >= span) & (
            F.count_if("is_stock").over(excerpt_window) <= max_boilerplate
        )
        return F.when(is_eligible, F.sum(occurrence_weight).over(excerpt_window))

    threshold = F.least(
        settings.min_score_share * F.sum(occurrence_weight).over(by_item),
        F.min("excerpt").over(by_item),
    )
    return (
        occurrences_df.join(lookup_table(frequencies_df), "term")
        .repartition("item")
        .withColumn("tf", F.count("*").over(Window.partitionBy("item", "term")))
        .withColumn(
            "weight", idf * F.col("tf") * (settings.k1 + 1) / (F.col("tf") + saturation)
        )
        .withColumn(
            "excerpt", F.least(*(score_excerpt(*rule) for rule in settings.excerpts))
        )
        .select("term", "item", "weight", "is_stock", threshold.alias("threshold"))
        .distinct()
    )


@dataclass(frozen=True)
class _IndexShard:
    """The inverted index and verification data for one shard of benchmark items, indexed from 0."""

    settings: DecontaminationSettings
    index: InvertedIndex
    item_ids: list[int | None]
    thresholds: np.ndarray
    question_words: np.ndarray
    words: pa.ListArray
    stock_terms: frozenset[int]

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index and the ``CONTAMINATION_SCHEMA`` columns after ``key`` for each verified match."""
        words = _pad_word_hashes(texts, self.settings.term_words)
        for (text_idx, item_idx), (score, first_start, last_start) in self._retrieve(
            words
        ).items():
            item_hashes = self.words[item_idx].values.to_numpy().view(np.uint64)
            start = max(first_start - len(item_hashes), words.offsets[text_idx])
            stop = min(
                last_start + self.settings.passage_words + len(item_hashes),
                words.offsets[text_idx + 1],
            )
            if overlaps := self._verify(
                item_hashes, self.question_words[item_idx], words.hashes[start:stop]
            ):
                yield text_idx, self.item_ids[item_idx], score * self.thresholds[
                    item_idx
                ], *overlaps

    def _retrieve(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Return the best score and the first and last matching passage offsets for each (text, item) pair."""
        n = self.settings.term_words
        stride = self.settings.passage_words // 2
        term_ids = self.index.terms.get_indexer(
            ngram_hashes(words.hashes, n).view(np.int64)
        )
        positions = np.flatnonzero(term_ids >= 0)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        is_within_text = positions + n <= words.offsets[text_indices + 1]
        positions = positions[is_within_text]
        text_starts = words.offsets[text_indices[is_within_text]]
        # Passages are keyed by start offset. A term belongs to the passage it starts in and the previous one.
        passage_starts = positions - (positions - text_starts) % stride
        passages = np.append(
            passage_starts, np.maximum(passage_starts - stride, text_starts)
        )
        hits = defaultdict(list)
        for passage, item_idx, score in self.index.search_all(
            passages, np.tile(term_ids[positions], 2)
        ):
            hits[
                int(np.searchsorted(words.offsets, passage, "right")) - 1, item_idx
            ].append((score, passage))
        return {
            pair: (max(pair_hits)[0], pair_hits[0][1], pair_hits[-1][1])
            for pair, pair_hits in hits.items()
        }

    def _verify(
        self, item_hashes: np.ndarray, question_words: int, context_hashes: np.ndarray
    ) -> tuple | None:
        """Return ``(question_overlap, answer_overlap, has_excerpt)`` if contaminated, otherwise ``None``."""
        settings = self.settings

        def match_ngrams(n: int) -> np.ndarray:
            context_ngrams = set(ngram_hashes(context_hashes, n).tolist())
            return np.array(
                [
                    ngram in context_ngrams
                    for ngram in ngram_hashes(item_hashes, n).tolist()
                ],
                bool,
            )

        def to_word_mask(term_mask: np.ndarray) -> np.ndarray:
            return np.convolve(term_mask, np.ones(settings.term_words)) > 0

        def contains_excerpt(n_words: int, max_boilerplate: int) -> bool:
            starts = np.flatnonzero(match_ngrams(n_words))
            n_terms = n_words - settings.term_words + 1
            return any(
                is_boilerplate[start : start + n_terms].sum() <= max_boilerplate
                for start in starts
            )

        def compute_overlap(mask: np.ndarray) -> float | None:
            return is_covered[mask].mean() if mask.any() else None

        def meets_min_overlap(mask: np.ndarray) -> bool:
            overlaps = {
                compute_overlap(mask),
                compute_overlap(mask & ~to_word_mask(is_boilerplate)),
            } - {None}
            return min(overlaps, default=0) >= settings.min_overlap

        terms = ngram_hashes(item_hashes, settings.term_words).tolist()
        is_boilerplate = np.array([term in self.stock_terms for term in terms])
        is_covered = to_word_mask(match_ngrams(settings.term_words))
        is_question = np.arange(len(item_hashes)) < question_words
        is_answer = ~is_question & (item_hashes != _PADDING_HASH)
        has_excerpt = any(contains_excerpt(*rule) for rule in settings.excerpts)
        has_answer = is_answer.sum() >= settings.excerpt_words and meets_min_overlap(
            is_answer
        )
        is_contaminated = has_excerpt or has_answer or meets_min_overlap(is_question)
        return (
            (compute_overlap(is_question), compute_overlap(is_answer), has_excerpt)
            if is_contaminated
            else None
        )


def _collect_shard(
    items_df: DataFrame, postings_df: DataFrame, settings: DecontaminationSettings
) -> _IndexShard | None:
    items_table = items_df.drop("terms").toArrow().sort_by("item")
    if not items_table.num_rows:
        return None
    terms, item_indices, weights, is_boilerplate, thresholds = (
        col.to_numpy() for col in postings_df.toArrow().columns
    )
    item_indices = np.searchsorted(items_table["item"].to_numpy(), item_indices)
    return _IndexShard(
        settings,
        InvertedIndex.from_postings(terms, item_indices, weights / thresholds),
        items_table["item_id"].to_pylist(),
        thresholds[np.unique(item_indices, return_index=True)[1]],
        items_table["question_words"].to_numpy(),
        items_table["words"].combine_chunks(),
        frozenset(terms[is_boilerplate].view(np.uint64).tolist()),
    )


def _search_shard(texts_df: DataFrame, shard_bc: Broadcast) -> DataFrame:
    arrow_types = {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "has_excerpt": pa.bool_(),
    }

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if matches := list(shard_bc.value.leaks(batch["text"])):
                row_indices, *columns = zip(*matches)
                arrays = {
                    name: pa.array(values, arrow_types[name])
                    for name, values in zip(arrow_types, columns)
                }
                yield pa.record_batch(
                    {"key": batch["key"].take(list(row_indices))} | arrays
                )

    return texts_df.withColumn("text", to_valid_utf8("text")).mapInArrow(
        search_batches, CONTAMINATION_SCHEMA
    )
