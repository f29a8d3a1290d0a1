"""Split texts into bags of passages and extract a fixed-length feature vector for each passage."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from gridmorrow.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    positions_within_groups,
    split_words,
)

# Byte classes that are counted separately. All other bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (k + 1 for k, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_WORD_LENGTH_BINS = 14
_N_WORD_HASH_BUCKETS = 128
_N_SUMMARY_FEATURES = 5

N_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + _N_WORD_LENGTH_BINS
    + _N_WORD_HASH_BUCKETS
    + _N_SUMMARY_FEATURES
)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words. A text with no words
    yields one empty passage. Features cover character classes, word lengths, vocabulary and
    repetition, and range from 0 to about 1.
    """
    words = split_words(texts)
    text_indices = words.owners
    word_counts = words.counts
    bag_sizes = np.maximum(-(-word_counts // passage_words), 1)
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    n_passages = bag_sizes.sum()
    passage_ids = (
        bag_offsets[text_indices]
        + positions_within_groups(word_counts)
        * bag_sizes[text_indices]
        // word_counts[text_indices]
    )
    passage_sizes = np.bincount(passage_ids, minlength=n_passages)

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, n_passages) / np.maximum(
            passage_sizes, 1
        )

    byte_offsets = np.append(words.starts, 0)[np.cumsum(passage_sizes) - passage_sizes]
    byte_offsets[bag_offsets] = words.text_starts[:-1]
    byte_passage_ids = np.repeat(
        np.arange(n_passages), np.diff(byte_offsets, append=len(words.data))
    )
    word_lengths = np.minimum(words.lengths, _N_WORD_LENGTH_BINS)
    features = (
        _sqrt_normalized_histograms(
            byte_passage_ids,
            _BYTE_CLASS_LOOKUP.take(words.data),
            n_passages,
            len(_BYTE_CLASSES) + 1,
        ),
        _sqrt_normalized_histograms(
            passage_ids, word_lengths - 1, n_passages, _N_WORD_LENGTH_BINS
        ),
        _sqrt_normalized_histograms(
            passage_ids,
            (words.hashes % _N_WORD_HASH_BUCKETS).astype(np.int64),
            n_passages,
            _N_WORD_HASH_BUCKETS,
        ),
        mean_per_passage(flag_repeated_ngrams(words, 1, passage_ids)),
        mean_per_passage(flag_repeated_ngrams(words, 2, passage_ids)),
        mean_per_passage(flag_repeated_ngrams(words, 4, text_indices)),
        mean_per_passage(word_lengths) / _N_WORD_LENGTH_BINS,
        np.sqrt(passage_sizes / passage_words),
    )
    return np.column_stack(features).astype(np.float32), bag_sizes


def flag_repeated_ngrams(
    words: TokenizedTexts, n: int, group_ids: np.ndarray
) -> np.ndarray:
    """Flag each word that starts an n-gram already seen in the same group (e.g. text or passage)."""
    hashes = ngram_hashes(words.hashes, n)
    valid_starts = np.flatnonzero(group_ids[: len(hashes)] == group_ids[n - 1 :])
    is_repeat = np.zeros(len(group_ids), bool)
    is_repeat[valid_starts] = pd.Series(
        hashes[valid_starts] + group_ids[valid_starts].astype(np.uint64)
    ).duplicated()
    return is_repeat


def _sqrt_normalized_histograms(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each passage's normalized histogram, which upweights rare bins."""
    counts = np.bincount(
        passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
    ).reshape(-1, n_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
