"""Convert packed sequences into fixed-length training inputs that preserve document boundaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import configure_arrow_batch_size
from gridmorrow.llm.sequence_packing import SEQUENCE_TOKENS
from gridmorrow.llm.tokenizing import TOKEN_DTYPE
from gridmorrow.llm.words import to_list_array

# Label value ignored by standard cross-entropy loss implementations.
IGNORE_INDEX = -100


def build_model_inputs(
    sequences: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Convert each ``assemble_sequences`` row to a ``sequence_id`` and four arrays of length ``capacity``.

    ``input_ids`` are right-padded with ``pad_id``. ``position_ids`` restart at 0 for each piece, and
    ``segment_ids`` number the pieces from 1 for attention masking; both are zero-padded. ``labels`` hold
    the next token in the same piece, or ``IGNORE_INDEX`` if there is none, so they never cross documents.

    Null sequences and sequences longer than ``capacity`` raise an error. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    configure_arrow_batch_size(sequences.sparkSession)
    n_tokens = F.col("n_tokens")
    tokens = F.col("tokens")

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values, F.array_repeat(F.lit(pad_value), (capacity - n_tokens).cast("int"))
        )

    def build_position_ids(piece: Column) -> Column:
        return F.sequence(F.lit(0), piece["length"].cast("int") - 1)

    def build_segment_ids(piece: Column, index: Column) -> Column:
        return F.array_repeat(index + 1, piece["length"].cast("int"))

    def build_labels(piece: Column) -> Column:
        label_start = (piece["offset"] + 2).cast("int")
        n_labels = (piece["length"] - 1).cast("int")
        return F.array_append(F.slice(tokens, label_start, n_labels), IGNORE_INDEX)

    is_valid = (n_tokens <= capacity) & F.isnotnull("ids") & F.isnotnull("pieces")
    ids = F.when(is_valid, F.col("ids")).otherwise(
        F.raise_error(f"a sequence is null or over {capacity} tokens")
    )
    return sequences.withColumn("tokens", _unpack_token_ids(ids)).select(
        "sequence_id",
        pad(tokens, pad_id).alias("input_ids"),
        pad(F.flatten(F.transform("pieces", build_position_ids)), 0).alias(
            "position_ids"
        ),
        pad(F.flatten(F.transform("pieces", build_segment_ids)), 0).alias(
            "segment_ids"
        ),
        pad(F.flatten(F.transform("pieces", build_labels)), IGNORE_INDEX).alias(
            "labels"
        ),
    )


def _unpack_token_ids(ids: Column) -> Column:
    @F.arrow_udf("array<int>")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            token_ids = np.frombuffer(b"".join(packed.to_pylist()), TOKEN_DTYPE).astype(
                np.int32
            )
            yield to_list_array(
                token_ids, pc.binary_length(packed).to_numpy() // TOKEN_DTYPE.itemsize
            )

    return unpack(ids)
