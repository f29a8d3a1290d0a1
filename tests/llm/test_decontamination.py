"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from gridmorrow.llm import block_max_wand
from gridmorrow.llm.block_max_wand import InvertedIndex
from gridmorrow.llm.decontamination import (
    DecontaminationSettings,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
QUESTIONS = [prose(100 + n, 15 + 5 * n) for n in range(12)]
ANSWERS = [prose(200 + n, 20) if n % 2 else "forty two exactly" for n in range(12)]
ITEMS = list(zip(range(12), QUESTIONS, ANSWERS))


def embed_in_prose(seed: int, snippet: str, before: int = 90) -> str:
    return f"{prose(seed, before)} {snippet} {prose(seed + 50, 70)}"


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_retrieval_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    impacts = rng.random((30, 200)) ** 3 * (
        rng.random((30, 200)) < np.linspace(0.05, 0.6, 30)[:, None]
    )
    terms, items = np.nonzero(impacts)
    index = InvertedIndex.from_postings(
        terms[::-1], items[::-1], impacts[terms, items][::-1], block_size
    )
    query_mask = rng.random((60, 30)) < np.linspace(0, 0.4, 60)[:, None]
    actual = {
        (query, item): score
        for query, item, score in index.search_all(*np.nonzero(query_mask))
    }
    scores = query_mask @ impacts
    assert actual == pytest.approx(
        {tuple(pair): scores[tuple(pair)] for pair in np.argwhere(scores >= 1)}
    )


def test_low_impact_blocks_are_skipped_without_scoring(monkeypatch):
    impacts = np.where(np.arange(2000) % 1000 == 700, 0.6, 0.1)
    index = InvertedIndex.from_postings(
        np.arange(2000) // 1000, np.arange(2000) % 1000, impacts, 10
    )
    scored = []
    impact = block_max_wand._PostingCursor.impact
    monkeypatch.setattr(
        block_max_wand._PostingCursor,
        "impact",
        lambda self: scored.append(self.item) or impact(self),
    )
    assert list(index.search([0, 1])) == [(700, 1.2)] and set(scored) == set(
        range(700, 710)
    )


@pytest.mark.parametrize("shard_words", [10**6, 300])
def test_detects_leaked_questions_answers_and_excerpts(spark, shard_words):
    reworded = " ".join(
        "other" if n % 7 == 6 else word for n, word in enumerate(QUESTIONS[6].split())
    )
    texts = [
        embed_in_prose(0, f"{QUESTIONS[0]} Answer: {ANSWERS[0]}"),
        embed_in_prose(1, QUESTIONS[2].upper().replace(" ", ",\n")),
        embed_in_prose(2, ANSWERS[3]),
        embed_in_prose(3, " ".join(QUESTIONS[11].split()[30:38])),
        embed_in_prose(4, reworded),
        embed_in_prose(5, QUESTIONS[4], before=100_000),
        embed_in_prose(6, ANSWERS[0]),
        embed_in_prose(7, " ".join(QUESTIONS[11].split()[30:37])),
        embed_in_prose(8, " ".join(sorted(QUESTIONS[5].split()))),
    ]
    settings = DecontaminationSettings(shard_words=shard_words)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, ITEMS)
    matches = find_contamination(
        documents(spark, texts), benchmark, answer_col="answer", settings=settings
    ).collect()
    actual = {(row.key.doc_id, row.item_id): row[3:] for row in matches}
    assert actual == {
        (0, 0): (1, 1, True),
        (1, 2): (1, 0, True),
        (2, 3): (0, 1, True),
        (3, 11): (8 / 70, 0, True),
        (4, 6): (39 / 45, 0, False),
        (5, 4): (1, 0, True),
    }


def find_contaminated_pairs(
    spark, texts: list[str], items: list[str]
) -> set[tuple[int, int]]:
    matches = find_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    return {(row.key.doc_id, row.item_id) for row in matches.collect()}


def test_common_question_stem_alone_is_not_flagged(spark):
    stem = "Which of the following is the most likely"
    passage = prose(500, 40)
    items = [f"{stem} {prose(300 + n, 4 + n, 'bb')}?" for n in range(50)]
    items += [f"{passage} {prose(400 + n, 40)}" for n in range(3)] + [items[30]] * 2
    texts = [
        f"Ask yourself {stem.lower()} cause of yellow leaves.",
        embed_in_prose(1, items[0]),
        embed_in_prose(2, " ".join(items[30].split()[12:20])),
        embed_in_prose(3, passage),
    ]
    expected = {(1, 0), (2, 30), (2, 53), (2, 54), (3, 50), (3, 51), (3, 52)}
    assert find_contaminated_pairs(spark, texts, items) == expected


def test_unspaced_scripts_match_by_character_and_short_items_require_full_match(spark):
    items = ["下列哪种物质在常温下是液体？", "Define entropy.", "光", "?!"]
    texts = [items[0], f"今天的练习题是{items[0]}请回答", "下列哪种动物会飞"]
    texts += ["DEFINE  entropy", "to define entropy", "光。", "?!"]
    assert find_contaminated_pairs(spark, texts, items) == {
        (0, 0),
        (1, 0),
        (3, 1),
        (5, 2),
    }


def test_contamination_matches_brute_force_comparison(spark):
    @cache
    def ngrams(text: str, n: int) -> list[tuple]:
        words = re.findall(r"\w+", text.lower())
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def is_contaminated(text: str, item: str) -> bool:
        terms = ngrams(item, 3)
        positions = range(len(ngrams(item, 1)))
        is_boilerplate = [
            sum(term in ngrams(other, 3) for other in set(items)) >= 3 for term in terms
        ]
        covered = {
            i + n
            for i, term in enumerate(terms)
            if term in ngrams(text, 3)
            for n in range(3)
        }
        distinctive = set(positions) - {
            i + n for i in range(len(terms)) if is_boilerplate[i] for n in range(3)
        }
        excerpt_starts = (
            i for i, ngram in enumerate(ngrams(item, 8)) if ngram in ngrams(text, 8)
        )
        overlaps = (
            len(covered) / len(positions) >= 0.6
            and len(covered & distinctive) / len(distinctive) >= 0.6
        )
        return overlaps or any(
            sum(is_boilerplate[i : i + 6]) <= 3 for i in excerpt_starts
        )

    rng, texts = random.Random(5), []
    items = [f"{prose(n % 4, 9)} {prose(600 + n, 3 + n, 'bb')}" for n in range(14)]
    for n in range(70):
        words = rng.choice(items).split()[rng.randrange(8) :]
        perturbed = (
            word if rng.random() > 0.08 else "other"
            for word in words[: rng.randint(6, 25)]
        )
        texts.append(
            f"{prose(700 + n, n, 'cc')} {' '.join(perturbed)} {prose(800 + n, 5, 'cc')}"
        )
    expected = {
        (n, k)
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
        if is_contaminated(text, item)
    }
    assert (
        15 < len(expected) < 55
        and find_contaminated_pairs(spark, texts, items) == expected
    )


def test_score_matches_bm25_formula(spark):
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "a b c a b c"), (2, "a b c d e f g h")]
    )
    (match,) = find_contamination(
        documents(spark, ["a b c a b c"]), benchmark
    ).collect()
    saturation = 1.2 * (0.25 + 0.75 * 4 / ((4 + 6) / 2))
    shared_score = math.log(1 + 0.5 / 2.5) * 4.4 / (2 + saturation)
    unique_score = math.log(2) * 2.2 / (1 + saturation)
    assert (match.item_id, match.answer_overlap, match.bm25) == (
        1,
        None,
        pytest.approx(shared_score + 2 * unique_score),
    )


def test_edge_case_rows_are_evaluated_independently(spark, either_join):
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [ITEMS[1], ITEMS[1], (None, QUESTIONS[2]), (3, None), (4, "a b")],
    )
    head = " ".join(QUESTIONS[1].split()[:7])
    tail = " ".join(QUESTIONS[1].split()[7:14])
    contaminated_rows = [(1, QUESTIONS[1]), (1, QUESTIONS[1]), (None, QUESTIONS[2])]
    clean_rows = [(1, "a b c"), (None, ""), (2, None), (3, head), (4, tail)]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    matches = find_contamination(docs, benchmark)
    report = build_contamination_report(docs, matches).collect()
    flagged = Counter((row.doc_id, *row.item_ids) for row in report if row.contaminated)
    assert len(report) == 8 and flagged == {(1, 1): 2, (None,): 1}
    decontaminated = drop_contaminated(docs, matches).collect()
    assert Counter((row.doc_id, row.text) for row in decontaminated) == Counter(
        clean_rows
    )
    assert all(decontaminated[0][name] == name for name in CONFLICTING_COLUMNS)


def test_empty_corpus_or_benchmark_produces_no_matches(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, ITEMS)
    ).isEmpty()
    assert find_contamination(
        documents(spark, QUESTIONS), make_df(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()
