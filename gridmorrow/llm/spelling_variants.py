"""Group words at edit distance 1 under a much more frequent canonical spelling.

One edit changes a word's letter counts by a squared distance of at most two, and its length by at
most one. The vocabulary is therefore split into blocks of two adjacent lengths. In each block, a Gram
matrix of letter counts gives all squared distances, and pairs within two are verified letter by letter.

Each block also has a span, initially the whole word, and emits only pairs whose first mismatch is in
that span. An oversized block is split by halving its span. Words that differ within one half match
everywhere outside it, so they can be hash-partitioned on that prefix and suffix without losing pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import to_valid_utf8, lookup_table, materialize

LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_WORDS = 1024
# Cap the letters per block to handle very long words (e.g. gene sequences), but always allow a few words.
BLOCK_LETTERS, FEW_WORDS = 1 << 20, 8

_BLOCK_KEY_COLUMNS = ["block", "shorter", "span_start", "span_stop"]
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of elements held in memory per matrix product or verification batch.
_MAX_MATRIX_CELLS = 1 << 20
# Below this word length, sums of squared letter counts are exact in float32.
_FLOAT32_EXACT_LIMIT = 2000


def extract_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 1
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of ``LETTERS``, with A-Z lowercased.

    Words shorter than ``min_chars`` code points are dropped. Null and empty texts yield no rows, long
    texts are not truncated, and duplicate rows are each processed. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        to_valid_utf8(text_col), F.lit(f"[{LETTERS}]{{{min_chars},}}+"), 0
    )
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(matches).alias("word"))
    lowercased = F.translate("word", _UPPER_CASE, _UPPER_CASE.lower())
    return words.withColumn(
        "word",
        F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word")),
    )


def count_words(
    occurrences: DataFrame, min_chars: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` of each non-null ``word`` that meets ``min_chars`` and ``min_count``."""
    counts = (
        occurrences.filter(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each vocabulary ``word`` with count ``n``.

    ``form`` is the word's most frequent neighbour at edit distance 1, with ties broken in code-point
    order, if it is at least ``min_ratio`` times as frequent; otherwise it is null. ``root`` is the last
    word in the chain of ``form`` links, or the word itself if it has no form.

    Counts of duplicate words are summed. Words that are null, empty or lack a positive count are
    dropped. Words can be any length, other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could go in circles"
        )
    counts = (
        vocabulary.filter(F.length("word") > 0)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialize(counts.filter(F.col("n") > 0))
    edges = [
        F.struct(
            F.col(src_col).alias("word"),
            F.col(dst_col).alias("near"),
            F.col(count_col).alias("n"),
        )
        for src_col, dst_col, count_col in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    ]
    sort_key = F.struct((-F.col("n")).alias("rank"), "near", "n")
    neighbours = (
        find_single_edit_pairs(words, block_words)
        .select(F.inline(F.array(*edges)))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(sort_key).alias("best"))
    )
    form = F.when(F.col("best.n") >= min_ratio * F.col("n"), F.col("best"))
    word_forms = materialize(
        words.join(neighbours.hint("merge"), "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    roots = lookup_table(
        _resolve_roots(word_forms, min_ratio), _link_bytes("word", "root")
    )
    return word_forms.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(
    words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the unique word pairs that differ by one code point insertion, deletion or substitution.

    ``words`` has columns ``word`` and ``n``, and the result adds ``other`` and ``other_n``. A word has
    at most two neighbours per position and letter, so the output grows linearly with the vocabulary.
    """
    blocks = _assign_blocks(words, block_words).groupBy(*_BLOCK_KEY_COLUMNS)
    return blocks.applyInArrow(
        _find_pairs_in_block, "word string, n long, other string, other_n long"
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Return one row per word and block it belongs to, splitting oversized blocks iteratively.

    Blocks are only counted here, never collected, so they can start at any size. A one-letter span
    cannot be halved, but its words differ nowhere else, so its size is bounded by the alphabet size squared.
    """
    length = F.length("word")
    shorter_len = F.col("shorter")
    pending = (
        words.select(
            "word", "n", F.explode(F.array(length - 1, length)).alias("shorter")
        )
        .filter(shorter_len > 0)
        .withColumns(
            {
                "block": F.lit(0).cast("long"),
                "span_start": F.lit(0),
                "span_stop": shorter_len,
            }
        )
    )
    start = F.col("span_start")
    stop = F.col("span_stop")
    finalized = []
    max_words = F.least(
        F.lit(block_words),
        F.greatest(BLOCK_LETTERS / (shorter_len + 1), F.lit(FEW_WORDS)),
    )
    while True:
        sizes = (
            pending.filter(stop - start > 1)
            .groupBy(*_BLOCK_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > max_words)
        )
        n_parts = F.ceil(2 * F.col("count") / max_words)
        oversized = lookup_table(
            sizes.select(*_BLOCK_KEY_COLUMNS, n_parts.alias("n_parts"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending)
        finalized.append(pending.join(oversized, _BLOCK_KEY_COLUMNS, "left_anti"))
        middle = ((start + stop) / 2).cast("int")
        prefix_and_suffix = F.left("word", start), F.right("word", shorter_len - stop)
        pending = materialize(
            pending.join(oversized, _BLOCK_KEY_COLUMNS)
            .withColumn(
                "half",
                F.explode(F.array(F.array(start, middle), F.array(middle, stop))),
            )
            .withColumns(
                {"span_start": F.col("half")[0], "span_stop": F.col("half")[1]}
            )
            .withColumn(
                "block",
                F.xxhash64("block", F.pmod(F.xxhash64(*prefix_and_suffix), "n_parts")),
            )
            .select("word", "n", *_BLOCK_KEY_COLUMNS)
        )


def _find_pairs_in_block(block: pa.Table) -> pa.Table:
    shorter_len, span_start, span_stop = (
        block[name][0].as_py() for name in _BLOCK_KEY_COLUMNS[1:]
    )
    # One row of code points per word. Words of the shorter length are padded with a trailing zero.
    code_points = (
        block["word"]
        .to_numpy()
        .astype(f"U{shorter_len + 1}")
        .view(np.uint32)
        .reshape(len(block), -1)
    )
    order = np.argsort(code_points[:, -1] > 0, kind="stable")
    code_points = code_points[order]
    pairs = [np.empty((0, 2), np.int64)]
    for candidates in _find_candidate_pairs(code_points):
        for chunk in np.array_split(
            candidates, len(candidates) * shorter_len // _MAX_MATRIX_CELLS + 1
        ):
            edit_pos, is_single_edit = _check_single_edits(
                code_points[chunk[:, 0]], code_points[chunk[:, 1]]
            )
            pairs.append(
                order[
                    chunk[
                        is_single_edit
                        & (span_start <= edit_pos)
                        & (edit_pos < span_stop)
                    ]
                ]
            )
    words, others = (block.take(indices) for indices in np.concatenate(pairs).T)
    return pa.table(
        {
            "word": words["word"],
            "n": words["n"],
            "other": others["word"],
            "other_n": others["n"],
        }
    )


def _find_candidate_pairs(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index pairs (shorter word, later word) whose letter counts are within a squared distance of 2."""
    n_words, width = code_points.shape
    alphabet, letter_idx = np.unique(code_points, return_inverse=True)
    flat_idx = (np.arange(n_words)[:, None] * len(alphabet) + letter_idx)[
        code_points > 0
    ]
    counts = np.bincount(flat_idx, minlength=n_words * len(alphabet)).reshape(
        n_words, -1
    )
    counts = counts.astype(np.float32 if width < _FLOAT32_EXACT_LIMIT else np.float64)
    sq_norms = np.square(counts).sum(axis=1)
    n_shorter = np.count_nonzero(code_points[:, -1] == 0)
    for start in range(0, n_shorter, chunk_size := _MAX_MATRIX_CELLS // n_words + 1):
        chunk = slice(start, min(start + chunk_size, n_shorter))
        sq_distances = (
            sq_norms[chunk, None]
            + sq_norms[start:]
            - 2 * counts[chunk] @ counts[start:].T
        )
        candidates = start + np.argwhere(sq_distances <= 2)
        yield candidates[candidates[:, 0] < candidates[:, 1]]


def _check_single_edits(
    words: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's first mismatch position and whether its edit distance is 1.

    ``others`` may be one letter longer. An appended letter counts as a mismatch at the last position.
    """
    mismatches = words != others
    edit_pos = mismatches.argmax(axis=1)
    in_prefix = np.arange(words.shape[1] - 1) < edit_pos[:, None]
    is_insertion = (in_prefix | (words[:, :-1] == others[:, 1:])).all(axis=1)
    is_single_edit = np.where(
        others[:, -1] > 0, is_insertion, mismatches.sum(axis=1) == 1
    )
    return np.minimum(edit_pos, words.shape[1] - 2), is_single_edit


def _resolve_roots(word_forms: DataFrame, min_ratio: float) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling.

    Each link multiplies the count by at least ``min_ratio``, which bounds the chain length in advance.
    """
    min_count, max_count = word_forms.dropna().agg(F.min("n"), F.max("form_n")).first()
    max_chain_length = math.log(max_count / min_count, min_ratio) if min_count else 1
    roots = word_forms.select("word", F.col("form").alias("root")).dropna()
    for _ in range(math.ceil(math.log2(max_chain_length))):
        next_hops = lookup_table(
            roots.toDF("root", "next"), _link_bytes("root", "next")
        )
        new_root = F.coalesce("next", "root").alias("root")
        roots = materialize(
            roots.join(next_hops, "root", "left").select("word", new_root)
        )
    return roots


def _link_bytes(word: str, other: str) -> Column:
    return F.octet_length(word) + F.octet_length(other)
