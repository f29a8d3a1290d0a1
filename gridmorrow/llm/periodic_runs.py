"""Detect periodic runs (tandem repeats) of words, such as those produced by a looping text generator.

A run spans at least two periods, so each of its words occurs in it at least twice. A word that occurs
only once in a segment (a singleton) therefore cannot be part of a run, and the segment is split there.
Smaller segments expose more singletons, so splitting repeats until convergence. This prunes ordinary
prose within a few passes. Only the remaining candidate segments are scanned at each lag.

Texts are processed independently within their partitions, so no shuffle is required.
"""

import re
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm import words as word_batches
from gridmorrow.llm.frames import configure_arrow_batch_size
from gridmorrow.llm.words import to_list_array, positions_within_groups

PERIODIC_RUNS_SCHEMA = """
    n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long,
    collapsed string
"""
# Adversarial input may shrink by only one word per pass. Stopping early is safe: the scan is exact on any segment.
MAX_PASSES = 64

_WORD_WITH_LEADING_SPACE_PATTERN = re.compile(rb"\s*\S+")


def with_periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    result_col: str = "periodic",
    min_length: int = 12,
) -> DataFrame:
    """Add a ``PERIODIC_RUNS_SCHEMA`` struct column describing the periodic runs in each text.

    Words are split on ASCII whitespace, indexed from 0 and compared bytewise. A run is a maximal
    periodic span of at least ``min_length`` words and two periods; ``period`` is its smallest period.
    ``runs`` are sorted by start, then period, and may overlap. ``collapsed`` drops every word after
    the first period of each run and joins the remaining words with single spaces.

    Null and empty texts have no words or runs and collapse to an empty string. Text length is
    unlimited, and the time complexity is O(n log n). Duplicate rows are preserved, empty input
    produces empty output, and an existing ``result_col`` is replaced.
    """
    return docs.withColumn(
        result_col,
        _scan_text_column(
            docs, text_col, min_length, _build_result_structs, PERIODIC_RUNS_SCHEMA
        ),
    )


def collapse_repeats(
    docs: DataFrame, text_col: str = "text", min_length: int = 12
) -> DataFrame:
    """Reduce each text to the words in ``collapsed``, preserving its line and paragraph structure.

    Each dropped word is removed with its leading whitespace, and no other bytes change. Null texts,
    empty texts and texts without runs are therefore unchanged. Text length is unlimited, duplicate rows
    are preserved, other columns pass through, and empty input produces empty output.
    """
    return docs.withColumn(
        text_col,
        _scan_text_column(docs, text_col, min_length, _remove_repeated_words, "string"),
    )


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, or null if there is none. Break ties by earliest start, then smallest period."""
    ranked = F.transform(
        runs, lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    return F.array_min(ranked)["run"]


def find_candidate_segments(
    words: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at singleton words and return the starts and lengths of the remaining segments.

    ``words`` holds the concatenated word ids of all texts, and ``lengths`` the word count of each text.
    """
    starts = np.cumsum(lengths) - lengths
    vocab_size = words.max(initial=0) + 1
    converged = []
    for _ in range(MAX_PASSES):
        starts = starts[lengths >= min_length]
        lengths = lengths[lengths >= min_length]
        if not len(starts):
            break
        positions = _expand_ranges(starts, lengths)
        segment_ids = np.repeat(np.arange(len(starts)), lengths)
        segment_word_ids = _factorize(segment_ids * vocab_size + words[positions])
        is_singleton = np.bincount(segment_word_ids)[segment_word_ids] < 2
        is_split = np.bincount(segment_ids[is_singleton], minlength=len(starts)) > 0
        converged.append((starts[~is_split], lengths[~is_split]))
        stops = np.sort(
            np.append((starts + lengths)[is_split], positions[is_singleton])
        )
        starts = np.sort(np.append(starts[is_split], positions[is_singleton] + 1))
        lengths = stops - starts
    return tuple(map(np.concatenate, zip(*converged, (starts, lengths))))


def find_periodic_runs(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the runs within the segments as (start, length, period) rows, sorted by start and period.

    At lag q, a run has at least q consecutive words that match the word q positions later. It is
    therefore sufficient to probe every q-th word and extend each match in both directions.
    """
    positions = _expand_ranges(starts, lengths)
    substring_index = _SubstringIndex(words[positions], lengths.max(initial=0))
    stops = np.cumsum(lengths)
    run_batches = [np.empty((0, 3), np.int64)]
    # Batch lags by power of two to bound memory: each batch needs about one probe per word.
    for min_lag in 1 << np.arange(int(lengths.max(initial=0) // 2).bit_length()):
        n_lags = np.clip(lengths // 2 - min_lag + 1, 0, min_lag)
        segment_ids, lag = np.repeat(
            np.arange(len(lengths)), n_lags
        ), min_lag + positions_within_groups(n_lags)
        stride = np.maximum(lag, min_length - lag)
        n_probes = (lengths[segment_ids] - lag) // stride
        segment_ids, lag, stride = (
            np.repeat(values, n_probes) for values in (segment_ids, lag, stride)
        )
        start, stop = (stops - lengths)[segment_ids], stops[segment_ids]
        probes = start + (positions_within_groups(n_probes) + 1) * stride - 1
        is_match = (
            substring_index.names[0][probes] == substring_index.names[0][probes + lag]
        )
        probes, lag, stride, start, stop = (
            values[is_match] for values in (probes, lag, stride, start, stop)
        )
        n_matches_before = substring_index.common_before(
            probes, lag, np.minimum(probes - start, stride)
        )
        n_matches = n_matches_before + substring_index.common_from(
            probes, lag, stop - lag - probes
        )
        is_first_probe = (n_matches_before < stride) & (n_matches >= stride)
        run_batches.append(
            np.column_stack(
                [positions[probes - n_matches_before], n_matches + lag, lag]
            )[is_first_probe]
        )
    # Runs are detected again at multiples of their period. Keep the first match, which has the smallest period.
    runs = np.concatenate(run_batches)
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _SubstringIndex:
    """Index for exact comparison of word spans in logarithmic time (Karp, Miller and Rosenberg, 1972).

    ``names[k][i]`` is the id of the span of 2^k words starting at position i. Equal spans share an id.
    """

    def __init__(self, words: np.ndarray, max_length: int):
        self.names = [_factorize(words)]
        for level in range(1, int(max_length).bit_length()):
            prev_ids = self.names[-1].astype(np.int64)
            half_width = 1 << level - 1
            self.names.append(
                _factorize(prev_ids[:-half_width] * len(words) + prev_ids[half_width:])
            )

    def common_from(
        self, positions: np.ndarray, lag: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length at ``positions`` and ``positions + lag``, up to ``limit``."""
        return self._common(lambda n_matched, width: positions + n_matched, lag, limit)

    def common_before(
        self, positions: np.ndarray, lag: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common suffix length before ``positions`` and ``positions + lag``, up to ``limit``."""
        return self._common(
            lambda n_matched, width: positions - n_matched - width, lag, limit
        )

    def _common(self, get_span_start, lag: np.ndarray, limit: np.ndarray) -> np.ndarray:
        n_matched = np.zeros_like(limit)
        for level in reversed(range(int(limit.max(initial=0)).bit_length())):
            span_ids, width = self.names[level], 1 << level
            start = get_span_start(n_matched, width)
            is_equal = span_ids.take(start, mode="clip") == span_ids.take(
                start + lag, mode="clip"
            )
            n_matched += width * (is_equal & (n_matched + width <= limit))
        return n_matched


class _ScanResult(NamedTuple):
    """Scan output for a batch: the flattened words, each word's text index, a keep mask and the runs."""

    words: pa.Array
    owners: np.ndarray
    is_kept: np.ndarray
    runs: np.ndarray


def _scan_text_column(
    docs: DataFrame,
    text_col: str,
    min_length: int,
    build_result: Callable[[pa.Array, _ScanResult], pa.Array],
    return_type: str,
) -> Column:
    if min_length < 2:
        raise ValueError("a run has at least two words")
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(return_type)
    def split_and_scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[chunk_slice]
            for texts in batches
            for chunk_slice in word_batches.runs(texts)
        )
        return (build_result(texts, _scan(texts, min_length)) for texts in chunks)

    return split_and_scan(text_col)


def _scan(texts: pa.Array, min_length: int) -> _ScanResult:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))
    runs = find_periodic_runs(
        word_ids, *find_candidate_segments(word_ids, n_words, min_length), min_length
    )
    start, length, period = runs.T
    n_drop_starts, n_drop_stops = (
        np.bincount(start + offset, minlength=len(word_ids) + 1)
        for offset in (period, length)
    )
    return _ScanResult(
        words, text_indices, np.cumsum(n_drop_starts - n_drop_stops)[:-1] == 0, runs
    )


def _build_result_structs(texts: pa.Array, scan: _ScanResult) -> pa.StructArray:
    words, text_indices, is_kept, (start, length, period) = *scan[:3], scan.runs.T
    n_words, n_kept = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[is_kept])
    )
    kept_words = to_list_array(words.filter(is_kept).cast(pa.string()), n_kept)
    start_in_text = start - (np.cumsum(n_words) - n_words)[text_indices[start]]
    runs = pa.StructArray.from_arrays(
        [start_in_text, length, period], ["start", "length", "period"]
    )
    result_fields = {
        "n_words": n_words,
        "runs": to_list_array(
            runs, np.bincount(text_indices[start], minlength=len(texts))
        ),
        "n_dropped": n_words - n_kept,
        "collapsed": pc.binary_join(kept_words, " "),
    }
    return pa.record_batch(result_fields).to_struct_array()


def _remove_repeated_words(texts: pa.Array, scan: _ScanResult) -> pa.Array:
    """Remove the repeated words found by the scan, re-tokenizing only the affected texts."""
    word_offsets = np.searchsorted(scan.owners, np.arange(len(texts) + 1))
    contents = texts.cast(pa.binary()).to_pylist()
    for text_index in np.unique(scan.owners[~scan.is_kept]):
        content = contents[text_index]
        is_kept = scan.is_kept[word_offsets[text_index] : word_offsets[text_index + 1]]
        end = len(content.rstrip())
        contents[text_index] = (
            b"".join(
                compress(
                    _WORD_WITH_LEADING_SPACE_PATTERN.findall(content, 0, end), is_kept
                )
            )
            + content[end:]
        )
    return pa.array(contents, pa.binary()).view(pa.string())


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + positions_within_groups(lengths)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy()
