"""Pack documents into fixed-length training sequences with few splits and little padding.

Only documents longer than a sequence are split. Pieces are counted by length, and a linear program
over that histogram decides which lengths share a sequence (``configuration_lp``). The n-th piece of a
length is then assigned the n-th slot planned for that length, so no pairwise matching is needed.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.configuration_lp import PackingPlan, plan_packing
from gridmorrow.llm.frames import (
    broadcast_model,
    to_valid_utf8,
    lookup_table,
    materialize,
)
from gridmorrow.llm.prefix_sums import with_exclusive_prefix_sums
from gridmorrow.llm.tokenizing import TextEncoder
from gridmorrow.llm.words import positions_within_groups, runs

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Larger chunks contain a higher share of repeated words for the encoder to reuse.
_TOKENIZE_CHUNK_BYTES = 4 << 20


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into ``PIECE_SCHEMA`` rows.

    Every piece except a document's last has ``capacity`` tokens. ``start`` is the piece's token offset
    in the document, and ``ids`` holds little-endian uint32 values. A null or empty text yields one piece
    containing only ``end_id``. Texts can be any length, and invalid UTF-8 is replaced with U+FFFD. Rows
    with null or duplicate ids are kept. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in runs(batch["text"], _TOKENIZE_CHUNK_BYTES)
        ):
            ids, sizes = broadcast_encoder.value.encode(batch["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            n_pieces = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_idx = positions_within_groups(n_pieces)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_valid_utf8(text_col).alias("text"),
    )
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's 0-based ``sequence_id`` and its ``offset`` in that sequence, keeping all columns.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Sequences are filled contiguously from 0.
    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, which mixes the documents
    reproducibly. Duplicate rows each get their own slot. A length that is null or does not fit a sequence
    raises an error. Existing columns with the two new names are replaced. Empty input gives empty output.
    """
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "piece").alias("draw"),
            F.zeroifnull("length").alias("length"),
            F.struct("*").alias("row"),
        )
    )
    plan = plan_packing(dict(indexed.groupBy("length").count().collect()), capacity)
    rank_input = indexed.select("number", "draw", "length", F.lit(1).alias("one"))
    ranked = with_exclusive_prefix_sums(
        rank_input, F.col("length"), ["draw", "number"], {"rank": "one"}
    )
    slot_idx = F.col("rank") - F.col("first_rank")
    assignments = (
        join_candidate_slots(ranked, plan)
        .filter((slot_idx >= 0) & (slot_idx < F.col("n_places")))
        .select(
            "number",
            (F.col("first_sequence") + F.expr("(rank - first_rank) div copies")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_idx % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(lookup_table(assignments), "number")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and ``pieces`` (attention boundaries).

    A sequence has no more pieces than tokens, so every group is small.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "n_tokens",
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def join_candidate_slots(ranked: DataFrame, plan: PackingPlan) -> DataFrame:
    """Join each piece to its candidate slot ranges from ``build_slot_table``, by ``length`` and ``rank``.

    A common short length can appear in hundreds of configurations. To limit join fan-out, its ranks are
    bucketed into as many equal-width bands as it has configurations, and a piece joins only the slot
    ranges that overlap its band: fewer than two on average.
    """
    slots = ranked.sparkSession.createDataFrame(build_slot_table(plan))
    band_widths = slots.groupBy("length").agg(
        F.ceil(F.avg("n_places")).alias("band_width")
    )
    bands = F.expr(
        "sequence(first_rank div band_width, (first_rank + n_places - 1) div band_width)"
    )
    banded_slots = (
        slots.join(band_widths, "length")
        .withColumn("band", F.explode(bands))
        .drop("band_width")
    )
    return (
        ranked.join(lookup_table(band_widths), "length")
        .withColumn("band", F.expr("rank div band_width"))
        .join(lookup_table(banded_slots), ["length", "band"])
    )


def build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build one row per configuration and length, mapping a range of piece ranks to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.sequences.items()):
        offset = 0
        for length, group in groupby(configuration):
            copies = len(list(group))
            rows.append(
                (
                    length,
                    next_rank[length],
                    copies * n_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    columns = [
        "length",
        "first_rank",
        "n_places",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
