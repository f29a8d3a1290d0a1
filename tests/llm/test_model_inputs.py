"""Tests for building model inputs. All token ids are synthetic."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmorrow.llm.model_inputs import IGNORE_INDEX, build_model_inputs
from gridmorrow.llm.sequence_packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
)
from gridmorrow.llm.tokenizing import TOKEN_DTYPE
from tests.support import make_df

PIECES_SCHEMA = "doc_id long, piece int, length long, ids binary"


def piece(doc_id: int | None, ids: list[int], *placement: int) -> tuple:
    return (doc_id, 0, len(ids), np.array(ids, TOKEN_DTYPE).tobytes(), *placement)


@pytest.fixture
def sequences(spark):
    rows = [
        piece(None, [9], 0, 3),
        piece(1, [70_000, 8, 0], 0, 0),
        piece(2, [1, 2, 3, 4, 5], 1, 0),
    ]
    return assemble_sequences(
        make_df(spark, f"{PIECES_SCHEMA}, sequence_id long, offset long", rows)
    )


def test_pieces_get_separate_segments_and_padding_labels_are_masked(sequences):
    duplicated_df = sequences.withColumn("tokens", F.explode(F.lit(["once", "again"])))
    padded = (
        0,
        [70_000, 8, 0, 9, 7],
        [0, 1, 2, 0, 0],
        [1, 1, 1, 2, 0],
        [8, 0, *[IGNORE_INDEX] * 3],
    )
    unpadded = (
        1,
        [1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4],
        [1] * 5,
        [2, 3, 4, 5, IGNORE_INDEX],
    )
    assert sorted(
        build_model_inputs(duplicated_df, pad_id=7, capacity=5).collect()
    ) == [padded, padded, unpadded, unpadded]
    assert build_model_inputs(sequences.filter("sequence_id < 0"), pad_id=7).isEmpty()


def test_null_or_oversized_sequence_raises_instead_of_truncating(sequences):
    for df, capacity in [
        (sequences, 4),
        (sequences.withColumn("ids", F.lit(None).cast("binary")), 5),
    ]:
        with pytest.raises(PySparkException, match=f"over {capacity} tokens"):
            build_model_inputs(df, 0, capacity).collect()


def test_labels_match_next_tokens_within_each_packed_document(spark):
    documents = [
        [100 * n + position for position in range(1 + n * 7 % 16)] for n in range(1, 80)
    ]
    assigned_df = assign_pieces_to_sequences(
        make_df(
            spark, PIECES_SCHEMA, [piece(n, ids) for n, ids in enumerate(documents)]
        ),
        16,
    )
    training_pairs, unpacked_docs = [], []
    for row in build_model_inputs(
        assemble_sequences(assigned_df), pad_id=0, capacity=16
    ).collect():
        assert (
            row.position_ids == [token % 100 for token in row.input_ids]
            and len(row.input_ids) == 16
        )
        training_pairs += [
            pair
            for pair in zip(row.input_ids, row.labels, strict=True)
            if pair[1] != IGNORE_INDEX
        ]
        segments = groupby(
            zip(row.segment_ids, row.input_ids, strict=True), key=lambda pair: pair[0]
        )
        unpacked_docs += [
            [token for _, token in segment]
            for segment_id, segment in segments
            if segment_id
        ]
    assert sorted(unpacked_docs) == documents
    assert sorted(training_pairs) == [
        pair for ids in documents for pair in pairwise(ids)
    ]
