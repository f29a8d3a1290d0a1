"""Tests for tokenization and sequence packing. All texts are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmorrow.llm import queries, tokenizing
from gridmorrow.llm.configuration_lp import (
    PackingPlan,
    solve_knapsack,
    plan_packing,
    solve_relaxation,
)
from gridmorrow.llm.sequence_packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    join_candidate_slots,
)
from gridmorrow.llm.tokenizing import TOKEN_DTYPE, TextEncoder, CachedWordEncoder
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_folder, make_df


@cache
def tokenizer(name: str = queries.PACKING_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def shared_word_encoder() -> CachedWordEncoder:
    return CachedWordEncoder(tokenizer())


def brute_force_min_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = {(*free_space, capacity - first)}
    choices |= {
        (*free_space[:n], free - first, *free_space[n + 1 :])
        for n, free in enumerate(free_space)
        if free >= first
    }
    return min(brute_force_min_bins(rest, capacity, choice) for choice in choices)


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_knapsack_matches_brute_force():
    prices = np.zeros(21)
    prices[[3, 5, 7, 11]] = 0.1, 0.26, 0.37, 0.6
    choices = [
        choice
        for n in range(7)
        for choice in combinations_with_replacement((3, 5, 7, 11), n)
    ]
    for capacity, solution in enumerate(solve_knapsack(prices)[1]):
        best_value = max(
            prices[list(choice)].sum() for choice in choices if sum(choice) <= capacity
        )
        assert sum(solution) <= capacity and prices[
            list(solution)
        ].sum() == pytest.approx(best_value)


@pytest.mark.parametrize("seed", range(12))
def test_small_plans_match_brute_force_optimum(seed):
    lengths = random.Random(seed).choices(range(4, 20), k=9)
    plan = plan_packing(Counter(lengths), 30)
    assert plan.lower_bound <= brute_force_min_bins(lengths, 30) == plan.n_sequences


@pytest.mark.parametrize("scale", [1, 10**9])
def test_lp_uses_nine_sequences_where_best_fit_needs_eleven(scale):
    histogram = {52: 6 * scale, 27: 6 * scale, 26: 6 * scale, 22: 12 * scale}
    assert plan_packing(histogram, 100).n_sequences == pytest.approx(
        9 * scale, rel=1e-4
    )
    demand = np.bincount(list(histogram), list(histogram.values()), 101).astype(
        np.int64
    )
    solution, lower_bound = solve_relaxation(demand)
    assert sum(solution.values()) == pytest.approx(9 * scale, rel=0.01) == lower_bound


@pytest.mark.parametrize("mean", [4, 6, 7])
def test_plan_has_one_slot_per_piece_and_is_near_optimal(mean):
    histogram = Counter(
        (
            np.random.default_rng(0).lognormal(mean, 1, 50_000).astype(int) % 2048 + 1
        ).tolist()
    )
    plan = plan_packing(histogram, 2048)
    slot_counts = Counter()
    for configuration, n_sequences in plan.sequences.items():
        assert sum(configuration) <= 2048
        slot_counts.update(configuration * n_sequences)
    assert (
        slot_counts == histogram
        and plan.lower_bound <= plan.n_sequences <= 1.001 * plan.lower_bound
    )


EDGE_CASE_STRINGS = [
    *" \n\t\x0b\x1c\x85\xa0\u0301\u2028eİΣ'sA1.😀中\0",
    "<|endoftext|>",
    "'ll",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(texts):
    expected = [
        tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, sizes = shared_word_encoder().encode(pa.array(["cut off", *texts])[1:])
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 1000)
    encoder = CachedWordEncoder(tokenizer())
    for text in (prose(0, 2000), "two words"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer().encode(text).ids
        )
    assert len(encoder._known) == 2


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(tokenizer("byte_bpe_50k.json"))


def test_texts_round_trip_through_packed_sequences(spark, either_join):
    lossless_tokenizer = tokenizer("byte_bpe_50k.json")
    eos_id = 50256
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        prose(0, 5000),
        *(prose(n, n) for n in range(60)),
    ]
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(
            documents(spark, texts), TextEncoder(lossless_tokenizer), eos_id, 64
        ),
        64,
    )
    pieces = defaultdict(dict)
    for sequence in assemble_sequences(assigned_df).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for span in sequence.pieces:
            pieces[span.doc_id][span.piece] = ids[
                span.offset : span.offset + span.length
            ]
    for doc_id, text in enumerate(texts):
        *full_pieces, last_piece = (
            pieces[doc_id][piece_index] for piece_index in range(len(pieces[doc_id]))
        )
        assert (
            all(len(piece) == 64 for piece in full_pieces) and last_piece[-1] == eos_id
        )
        assert lossless_tokenizer.decode(sum(full_pieces, []) + last_piece[:-1]) == (
            text or ""
        )


def test_assignment_with_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 3 if n % 4 else 1 + n % 10) for n in range(500)]
    pieces = make_df(spark, "doc_id long, piece int, length long", rows)
    assigned_df = assign_pieces_to_sequences(pieces, 10)
    assert_contiguous_packing(assigned_df.collect(), 10)
    assert_same_rows(assign_pieces_to_sequences(pieces.repartition(7), 10), assigned_df)


def test_slot_join_fan_out_is_bounded_for_length_in_many_configurations(spark):
    sequences = {(200 - n, *[1] * n): 1 + 500 * (n == 7) for n in range(1, 100)}
    n_pieces = sum(configuration.count(1) * n for configuration, n in sequences.items())
    ranked_df = spark.range(n_pieces).selectExpr("1L AS length", "id AS rank")
    candidates = join_candidate_slots(ranked_df, PackingPlan(sequences, 0)).collect()
    matched_ranks = sorted(
        row.rank for row in candidates if 0 <= row.rank - row.first_rank < row.n_places
    )
    assert matched_ranks == list(range(n_pieces)) and len(candidates) < 2 * n_pieces


def test_edge_case_rows_are_split_and_packed(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "cat"), (1, None), (2, "dog"), (2, "dog")])
    )
    # Deliberately invalid UTF-8: the text contains a Latin-1 byte.
    docs = docs.withColumn(
        "text", F.replace("text", F.lit("a"), F.unhex(F.lit("E9")).cast("string"))
    )
    pieces = with_conflicting_columns(
        split_into_pieces(docs, CachedWordEncoder(tokenizer()), 0, 8)
    )
    result = (
        assign_pieces_to_sequences(pieces.withColumn("offset", F.lit("old")), 8)
        .sort("doc_id")
        .collect()
    )
    n_repaired_tokens = len(tokenizer().encode("c\N{REPLACEMENT CHARACTER}t"))
    assert [(row.doc_id, row.length) for row in result] == [
        (None, n_repaired_tokens + 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    assert assert_contiguous_packing(result, 8) == 2 and all(
        result[0][name] == name for name in CONFLICTING_COLUMNS
    )
    assert assign_pieces_to_sequences(
        split_into_pieces(documents(spark, []), CachedWordEncoder(tokenizer()), 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 1"):
        assign_pieces_to_sequences(pieces, 1)


def test_sample_documents_are_packed_near_optimally(spark):
    folder = sample_data_folder("sf0.001")
    expected = []
    for doc in queries.read_table(spark, folder, "documents").collect():
        ids = np.array(
            [*tokenizer().encode(doc.text, add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    result = queries.pack_documents(spark, folder).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    assert (
        assert_contiguous_packing(result, 2048)
        <= sum(row.length for row in result) // 2048 + 2
    )
