import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridmorrow.llm import jaccard_join
from gridmorrow.llm.frames import lookup_table
from gridmorrow.llm.jaccard_join import JaccardJoin, JaccardJoinSettings
from gridmorrow.llm.minhash import Banding
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def perturb_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), rng.randint(0, 3)):
        words[i] = f"edit{seed}"
    return " ".join(words)


TEXTS = [perturb_text(prose(n % 3 if n < 75 else n, 120), n) for n in range(100)]
TEXTS += [
    None,
    "",
    " \n",
    "two words",
    "Two  words",
    "words two",
    prose(1, 30_000),
    prose(1, 29_000),
]
# Boundary cases: Jaccard similarity exactly at the threshold and just below it.
TEXTS += [" ".join(f"w{n}" for n in range(length)) for length in (44, 54, 35)]


def brute_force_jaccard_pairs(texts: list) -> dict[tuple[int, int], float]:
    tokenized = [split_words(text) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    overlap_sizes = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlap_sizes.items()
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


@pytest.fixture(scope="module")
def links():
    return brute_force_jaccard_pairs(TEXTS)


def test_clusters_and_degrees_match_brute_force_across_tiles(spark, links, either_join):
    cluster_ids = list(range(len(TEXTS)))
    degrees = Counter(node for pair in links for node in pair)
    while any(cluster_ids[a] != cluster_ids[b] for a, b in links):
        for a, b in links:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    actual = (
        JaccardJoin(
            documents(spark, TEXTS), settings=JaccardJoinSettings(block_nodes=6)
        )
        .classes()
        .collect()
    )
    assert sorted(actual) == [
        (n, cluster_ids[n], degrees[n]) for n in range(len(TEXTS))
    ]


def test_pairs_and_copies_cover_every_edge_once(spark, links):
    join = JaccardJoin(documents(spark, TEXTS))
    representatives = dict(join.copies().collect())
    pairs = join.pairs().collect()
    edges = {
        (*sorted((representatives[a], representatives[b])), jaccard)
        for (a, b), jaccard in links.items()
    }
    assert sorted(pairs) == sorted(edge for edge in edges if edge[0] != edge[1])
    assert all(jaccard == 1 for a, b, jaccard in edges if a == b)


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (prose(n, 200) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (5, b),
        (None, b),
        (None, c),
        (None, c),
        (9, a + " more"),
        (7, d.upper()),
        (6, d),
    ]
    deduplicated = (
        JaccardJoin(with_conflicting_columns(documents(spark, rows)))
        .deduplicated()
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [(5, a), (5, b), (None, c), (6, d)]
    )
    assert all(
        row[name] == name for row in deduplicated for name in CONFLICTING_COLUMNS
    )


def test_lookup_tables_exclude_documents_without_duplicates(spark, monkeypatch):
    tables = []

    def spy_lookup_table(*args):
        tables.append(lookup_table(*args))
        return tables[-1]

    monkeypatch.setattr(jaccard_join, "lookup_table", spy_lookup_table)
    texts = [prose(n, 40) for n in range(200)]
    assert (
        JaccardJoin(documents(spark, texts + texts[:2])).deduplicated().count() == 200
    )
    assert max(table.count() for table in tables) == 2


def test_empty_input_produces_empty_results(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().isEmpty() and join.copies().isEmpty()


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_recall():
    banding = Banding(bands=4, rows=6)
    shingle_hashes = np.random.default_rng(0).integers(
        2**64, size=(4000, 100), dtype=np.uint64
    )
    left, right = (
        banding.band_hashes(list(subset))
        for subset in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.025
    )
