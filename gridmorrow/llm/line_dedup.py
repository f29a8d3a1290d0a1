"""Line-level deduplication across documents, for boilerplate such as notices, menus and signatures.

Two Bloom filters identify candidate duplicate lines. Only the candidates are grouped by key, to
confirm each duplicate and choose the document that retains it.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.bloom import find_duplicate_candidates
from gridmorrow.llm.frames import (
    ROW_KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    lookup_table,
    text_or_empty,
)
from gridmorrow.llm.words import positions_within_groups, split_batches
from gridmorrow.sources.files import scratch_tables

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_KEEP_STRATEGIES = {"smallest_id": F.min, "largest_id": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_documents: int = 3,
    keep: str = "smallest_id",
    counts_col: str | None = None,
) -> DataFrame:
    """Remove lines that are duplicated across documents, preserving all rows and columns.

    Texts are split on ``\\n``. Lines are normalized for comparison by trimming ASCII whitespace and
    lowercasing A-Z. A normalized line of at least ``min_chars`` code points that occurs under at least
    ``min_documents`` ids is removed everywhere except in the document selected by ``keep``:
    ``smallest_id`` or ``largest_id``. If ``counts_col`` is set, that column is added or replaced with
    a struct of ``n_lines`` (before deduplication) and ``n_dropped``.

    Null and empty texts count as one empty line and are unchanged. A text becomes empty if all its
    lines are removed. Rows with the same id count as one document and are all returned. Null ids
    together count as one document, which never retains a duplicate line. Text length is unlimited.
    """
    if keep not in _KEEP_STRATEGIES or min_documents < 2:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_STRATEGIES)}, and min_documents at least 2"
        )
    with scratch_tables(docs.sparkSession) as materialize:
        line_hashes = materialize(
            _hash_lines(select_keyed_texts(docs, id_col, text_col), min_chars)
        )
        candidates = find_duplicate_candidates(
            line_hashes, "digest", line_hashes.count(), materialize=materialize
        )
        positions_to_drop = lookup_table(
            _find_positions_to_drop(candidates, min_documents, keep),
            8 * F.size("dropped"),
        )

    text = F.col("row")[text_col]
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0).cast("long"), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(
            positions_to_keep, lambda position: F.col("lines")[position.cast("int")]
        ),
        "\n",
    )
    row = F.col("row").withField(
        text_col, F.when(F.col("dropped").isNull(), text).otherwise(deduped_text)
    )
    if counts_col:
        n_lines = F.size("lines").cast("long").alias("n_lines")
        n_dropped = (
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped")
        )
        row = row.withField(counts_col, F.struct(n_lines, n_dropped))
    # Use explode so each text is split only once. A plain column could be inlined into the per-line transform.
    split_lines = F.explode(F.array(F.split(text_or_empty(text), "\n")))
    return (
        select_keyed_rows(docs, id_col, text_col)
        .join(positions_to_drop, "key", "left")
        .withColumn("lines", split_lines)
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and SHA-256 digest of each normalized line of at least ``min_chars`` code points."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            normalized = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
            meets_min_length = pc.greater_equal(pc.utf8_length(normalized), min_chars)
            encoded = (
                normalized.filter(meets_min_length).cast(pa.large_binary()).to_pylist()
            )
            positions = pa.array(
                positions_within_groups(lines.value_lengths().to_numpy())
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        lines.value_parent_indices().filter(meets_min_length)
                    ),
                    "position": positions.filter(meets_min_length),
                    "digest": pa.array(
                        [hashlib.sha256(line).digest() for line in encoded], pa.binary()
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches, f"key {ROW_KEY_TYPE}, position long, digest binary"
    )


def _find_positions_to_drop(
    candidates: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line positions to drop for each affected row.

    Occurrences of a line are counted rather than collected, so hot keys do not build large arrays.
    """
    doc_id = F.col("key.doc_id")
    duplicates = (
        candidates.groupBy("digest")
        .agg(
            F.count_distinct(F.struct(doc_id)).alias("documents"),
            _KEEP_STRATEGIES[keep](doc_id).alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        candidates.join(lookup_table(duplicates, 32), "digest")
        .filter(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )
