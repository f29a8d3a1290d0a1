import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmorrow.llm import frames, words
from gridmorrow.llm.components import connected_components
from gridmorrow.llm.prefix_sums import with_exclusive_prefix_sums
from tests.llm.support import split_words
from tests.support import make_df, collect_records

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aAb é\x00\xa0\t\n\x0b\x1c", max_size=60)
    | st.text("aB", max_size=70)
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = words.split_words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert actual.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_normalized_words_ignore_case_punctuation_and_whitespace():
    result = words.split_normalized_words(
        pa.array(["“Où\xa0est-IL?”\nÉté, 42.", "où est il été 42"])
    )
    assert result.hashes[:5].tolist() == result.hashes[5:].tolist()


def test_chunks_cover_every_row_once():
    texts = pa.array(
        ["x" * size for size in (5, 3 * words.CHUNK_BYTES, 0, words.CHUNK_BYTES, 7)]
        + [None]
    )
    assert [row for chunk in words.runs(texts) for row in range(6)[chunk]] == list(
        range(6)
    )
    assert not list(words.runs(texts[:0]))


def test_exclusive_prefix_sums_match_sequential_scan(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), i, rng.randint(0, 9))
        for i in range(400)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = make_df(spark, "name string, at long, size long", rows)
        result = collect_records(
            with_exclusive_prefix_sums(df, F.col("name"), ["at"], {"before": "size"}),
            "at",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        sum(size for other_key, _, size in rows[:i] if other_key == key)
        for key, i, _ in rows
    ]
    assert [row["before"] for row in result] == expected


def test_connected_components_merges_long_chain_and_separates_disjoint_graphs(spark):
    chain = random.Random(2).sample(range(100, 124), 24)
    edges = [*zip(chain, chain[1:]), (7, 5), (5, 7), (6, 7), (9, 9)]
    components = connected_components(make_df(spark, "a long, b long", edges)).collect()
    assert sorted(components) == [
        (6, 5),
        (7, 5),
        *((node, 100) for node in range(101, 124)),
    ]


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(payload_bytes: int) -> str:
        joined = spark.range(9).join(
            frames.lookup_table(spark.range(4), payload_bytes), "id"
        )
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan(8)
    assert "BroadcastHashJoin" not in get_join_plan(frames.MAX_BROADCAST_BYTES // 3)
