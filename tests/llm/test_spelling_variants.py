"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import spelling_variants
from gridmorrow.llm.spelling_variants import count_words, group_variants, extract_words
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df


def are_spelling_variants(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletions = (longer[:n] + longer[n + 1 :] for n in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force_variant_groups(counts: dict[str, int]) -> list[tuple]:
    variants = {
        word: [other for other in counts if are_spelling_variants(word, other)]
        for word in counts
    }
    top_variants = {
        word: min(variants[word], key=lambda other: (-counts[other], other))
        for word in counts
        if variants[word]
    }
    parents = {
        word: other
        for word, other in top_variants.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(variants[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, rows, **options) -> list[tuple]:
    vocabulary = make_df(spark, "word string, n long", list(rows)).withColumn(
        "form", F.lit(0)
    )
    return sorted(
        map(
            tuple,
            group_variants(with_conflicting_columns(vocabulary), **options).collect(),
        )
    )


def make_dense_vocabulary() -> dict[str, int]:
    """Generate word counts over a small alphabet to produce many anagrams and doubled letters.

    A third of the words share a long prefix.
    """
    rng = random.Random(0)
    suffixes = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(900)]
    words = [*suffixes[:600], *(f"stemstem{suffix}" for suffix in suffixes[600:])]
    return {word: rng.choice([2, 3, 20, 30, 200, 2000]) for word in words}


def test_groups_match_brute_force(spark):
    counts = make_dense_vocabulary()
    assert collect_variant_groups(spark, counts.items()) == brute_force_variant_groups(
        counts
    )


def test_splitting_oversized_blocks_does_not_drop_or_duplicate_pairs(
    spark, either_join
):
    counts = make_dense_vocabulary()
    assert collect_variant_groups(
        spark, counts.items(), block_words=16
    ) == brute_force_variant_groups(counts)


def test_words_with_common_prefix_are_split_across_blocks(spark):
    rows = [
        ("commonstem" + "".join(suffix), 2) for suffix in product("abcdef", repeat=4)
    ]
    blocks = spelling_variants._assign_blocks(
        make_df(spark, "word string, n long", rows), block_words=50
    )
    block_sizes = blocks.groupBy(*spelling_variants._BLOCK_KEY_COLUMNS).count()
    assert block_sizes.filter("count > 50 AND span_stop - span_start > 1").isEmpty()
    assert block_sizes.agg(F.max("count")).first()[0] < len(rows) / 10


def test_blocks_over_letter_limit_are_split_without_dropping_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", 10_000)
    long_words = [
        "".join(random.Random(seed).choices("acgt", k=300)) for seed in range(40)
    ]
    counts = dict.fromkeys(long_words, 20) | {
        word[: 7 * n] + word[7 * n + 1 :]: 2 for n, word in enumerate(long_words)
    }
    blocks = spelling_variants._assign_blocks(
        make_df(spark, "word string, n long", list(counts.items())), 1024
    )
    letter_counts = blocks.groupBy(*spelling_variants._BLOCK_KEY_COLUMNS).agg(
        F.sum(F.length("word")).alias("n")
    )
    assert letter_counts.agg(F.max("n")).first()[0] <= 10_000
    assert collect_variant_groups(spark, counts.items()) == brute_force_variant_groups(
        counts
    )


def test_preferred_forms_require_min_ratio_and_resolve_to_root(spark):
    counts = {"b" * n + "a" * (7 - n): 2 * 10**n for n in range(7)}
    counts |= {"kitchen": 20, "kitchén": 20, "kitchn": 2, "almost": 29, "almoost": 3}
    result = {
        word: rest for word, *rest in collect_variant_groups(spark, counts.items())
    }
    assert result["aaaaaaa"] == ["baaaaaa", "bbbbbba", 2, 1, 20]
    assert result["kitchn"] == ["kitchen", "kitchen", 2, 2, 20]
    assert result["almoost"] == [None, "almoost", 3, 1, None]


def test_very_long_words_are_compared_exactly(spark):
    prefix = "a" * 30_001
    result = collect_variant_groups(
        spark,
        [
            (prefix + "bc", 20),
            (prefix + "b", 2),
            (prefix + "cb", 2),
            (prefix + "dd", 2),
        ],
    )
    assert [row[4:] for row in result] == [(2, 20), (1, None), (1, None), (0, None)]


def test_handles_edge_case_vocabularies(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("lost", None),
        ("lose", 0),
        ("rose", 1),
        ("rose", 9),
        ("nose", 1),
    ]
    assert collect_variant_groups(spark, rows) == [
        ("nose", "rose", "rose", 1, 1, 10),
        ("rose", None, "rose", 10, 1, None),
    ]
    assert collect_variant_groups(spark, []) == []
    with pytest.raises(ValueError):
        collect_variant_groups(spark, rows, min_ratio=1)


def test_counts_words_in_long_texts_and_edge_case_rows(spark):
    text = "Éléphant-ÉLÉPHANT 3ÉléPHANT's"
    long_text = "short " * 50_000 + "Lastword lastworD once×only"
    rows = [(1, text), (1, text), (None, long_text), (2, None), (3, "")]
    word_counts = count_words(
        extract_words(with_conflicting_columns(documents(spark, rows)))
    )
    assert dict(word_counts.collect()) == {"Éléphant": 4, "ÉlÉphant": 2, "lastword": 2}
    assert extract_words(documents(spark, [])).isEmpty()
