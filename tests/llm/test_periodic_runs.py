"""Tests for detecting and collapsing periodic runs. All texts are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmorrow.llm import periodic_runs
from gridmorrow.llm.periodic_runs import (
    collapse_repeats,
    longest_run,
    find_periodic_runs,
    find_candidate_segments,
    with_periodic_runs,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    runs = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            run = words[start:stop]
            if len(run) < max(min_length, 2 * period) or (
                start and words[start - 1] == run[period - 1]
            ):
                continue
            if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                runs.append((start, len(run), period))
    return runs


def detect_runs(texts: list[list[int]], min_length: int) -> list[tuple[int, int, int]]:
    words = np.array([word for text in texts for word in text], np.int64)
    segments = find_candidate_segments(
        words, np.array([len(text) for text in texts], np.int64), min_length
    )
    return list(map(tuple, find_periodic_runs(words, *segments, min_length).tolist()))


def collect_periodic_runs(spark, texts: list) -> list:
    return [
        row.periodic
        for row in with_periodic_runs(documents(spark, texts)).sort("doc_id").collect()
    ]


PERIODIC_RUN_STRATEGY = st.builds(
    lambda pattern, length: (pattern * length)[:length],
    st.lists(st.integers(0, 3), max_size=9),
    st.integers(0, 25),
)
TEXT_STRATEGY = st.lists(PERIODIC_RUN_STRATEGY, max_size=4).map(
    lambda parts: sum(parts, [])
)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, max_size=3), st.integers(2, 12))
def test_run_detection_matches_brute_force(texts, min_length):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, min_length)
    ]
    assert detect_runs(texts, min_length) == expected


def test_segment_is_split_at_locally_rare_word():
    words = np.array([5, *[1, 2] * 6, 6, 9, 5, 6, *[3] * 11])
    assert [
        array.tolist()
        for array in find_candidate_segments(words, np.array([len(words)]), 12)
    ] == [[1], [12]]


def test_run_detection_is_exact_when_splitting_reaches_max_passes():
    adversarial_words = [
        word for n in range(10 * periodic_runs.MAX_PASSES) for word in (n + 1, n)
    ]
    words = [*adversarial_words[:601], *[9998, 9999] * 7, *adversarial_words[601:]]
    assert detect_runs([words], 12) == [(601, 14, 2)]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng, fibonacci = random.Random(0), ["a", "a b"]
    for _ in range(9):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        fibonacci[-1],
        "Go go " * 9,
        "\té\x0b" * 12 + "\r\n",
        "x " * 30,
        "a b " * 5 + "a",
    ]
    phrases = [
        f"{prose(n, rng.randint(1, 20))} " * rng.randint(1, 5) for n in range(60)
    ]
    texts += [" ".join(rng.choices(phrases, k=4)) for _ in range(40)]
    for text, result in zip(texts, collect_periodic_runs(spark, texts), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = brute_force_runs(words, 12)
        dropped_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        collapsed_text = " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        assert tuple(result) == (len(words), runs, len(dropped_indices), collapsed_text)


def test_long_texts_are_not_truncated(spark):
    pattern = " ".join(f"w{n}" for n in range(60_000))
    short_period, long_period = collect_periodic_runs(
        spark, ["la " * 200_000, f"first {pattern} {pattern} w0"]
    )
    assert (short_period.runs, short_period.collapsed) == ([(0, 200_000, 1)], "la")
    assert (long_period.runs, long_period.collapsed) == (
        [(1, 120_001, 60_000)],
        f"first {pattern}",
    )


def test_longest_run_breaks_ties_by_earliest_start(spark):
    runs_df = with_periodic_runs(
        documents(spark, ["c " * 12 + "a b " * 7 + "d " * 14, "no run"])
    )
    longest_df = runs_df.sort("doc_id").select(longest_run("periodic.runs"))
    assert [row[0] for row in longest_df.collect()] == [(12, 14, 2), None]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "a " * 12),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 12),
        (4, "a " * 12),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "periodic", F.lit(0)
    )
    result = with_periodic_runs(docs).sort("doc_id").collect()
    repetitive = (12, [(0, 12, 1)], 11, "a")
    empty = (0, [], 0, "")
    assert [tuple(row.periodic) for row in result] == [
        repetitive,
        empty,
        empty,
        empty,
        repetitive,
        repetitive,
    ]
    assert all(result[0][name] == name for name in CONFLICTING_COLUMNS)
    assert (
        collect_periodic_runs(spark, [None]) == [empty]
        and collect_periodic_runs(spark, []) == []
    )


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    # Deliberately invalid UTF-8: two alternating Latin-1 letters.
    docs = spark.range(1).select(
        F.unhex(F.lit("E920E820" * 6)).cast("string").alias("text")
    )
    result = with_periodic_runs(docs).select(
        "periodic.runs", F.hex("periodic.collapsed")
    )
    assert tuple(result.first()) == ([(0, 12, 2)], "E920E8")


def test_collapse_repeats_matches_collapsed_words_and_preserves_whitespace(spark):
    repetitive_text = " Title\n\nIt said:\t" + "oui  été\n" * 9 + "\nThe end.\r\n"
    texts = [
        None,
        "",
        " \n",
        "no\x0bloop\xa0here ",
        repetitive_text,
        repetitive_text,
        "go on\n" * 100_000,
        prose(0, 300),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    result = collapse_repeats(docs).sort("doc_id").collect()
    collapsed_text = " Title\n\nIt said:\toui  été\n\nThe end.\r\n"
    assert [row.text for row in result] == [
        *texts[:4],
        collapsed_text,
        collapsed_text,
        "go on\n",
        texts[-1],
    ]
    collapsed_words = [
        periodic.collapsed.encode().split()
        for periodic in collect_periodic_runs(spark, texts)
    ]
    assert [(row.text or "").encode().split() for row in result] == collapsed_words
    assert (
        list(result[0].asDict()) == docs.columns
        and collapse_repeats(documents(spark, [])).isEmpty()
    )


def test_collapse_repeats_preserves_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8: the text contains a Latin-1 byte.
    docs = spark.range(1).select(
        F.repeat(F.unhex(F.lit("E920")).cast("string"), 20).alias("text")
    )
    assert collapse_repeats(docs).select(F.hex("text")).first()[0] == "E920"
