import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import bloom, frames
from gridmorrow.llm.bloom import find_duplicate_candidates
from gridmorrow.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_records, values

NOTICE = "all rights are reserved here"


def brute_force_line_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    return Counter(
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


def test_matches_brute_force_on_edge_case_rows(spark, either_join):
    rng = random.Random(3)
    lines = [prose(n, rng.randint(1, 9)) for n in range(150)]
    lines += [
        "",
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f"\xa0{NOTICE}",
    ] * 2
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 7)))) for n in range(90)]
    rows += [
        (None, NOTICE),
        (None, None),
        (91, ""),
        rows[0],
        (rows[1][0], f"{NOTICE}\nown\n{NOTICE}"),
    ]
    result = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows)), keep="largest_id"
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == brute_force_line_dedup(
        rows
    )
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def test_keeps_all_copies_in_first_document_and_lines_in_only_two_documents(spark):
    shared_line = "this line is in two documents only"
    docs = documents(
        spark,
        [
            f"{NOTICE}\n{shared_line}\n{NOTICE}",
            f"{shared_line}\n{shared_line}\n{NOTICE}",
            NOTICE,
            None,
        ],
    )
    result = collect_records(
        drop_repeated_lines(docs, counts_col="n_chars").select(
            "doc_id", "text", "n_chars.*"
        )
    )
    assert sorted(tuple(row.values()) for row in result) == [
        (0, f"{NOTICE}\n{shared_line}\n{NOTICE}", 3, 0),
        (1, f"{shared_line}\n{shared_line}", 3, 1),
        (2, "", 1, 1),
        (3, None, 1, 0),
    ]


def test_deduplicates_text_with_many_lines(spark):
    long_text = "\n".join(f"{NOTICE}\nline {n}" for n in range(60_000))
    result = values(
        drop_repeated_lines(documents(spark, [NOTICE, NOTICE, long_text])),
        "text",
        "doc_id",
    )
    assert result == [NOTICE, "", "\n".join(f"line {n}" for n in range(60_000))]


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, [])
    assert (
        drop_repeated_lines(docs).columns == docs.columns
        and drop_repeated_lines(docs).isEmpty()
    )


@pytest.mark.parametrize("bits_per_row, max_false_share", [(16, 0.02), (1, 1.0)])
def test_bloom_filters_have_no_false_negatives_and_bounded_false_positives(
    spark, bits_per_row, max_false_share
):
    df = spark.range(0, 41_000, 1, 5).select((F.col("id") % 40_000).alias("value"))
    candidates = Counter(
        values(find_duplicate_candidates(df, "value", 41_000, bits_per_row), "value")
    )
    assert all(candidates[value] == 2 for value in range(1000))
    assert len(candidates) - 1000 <= max_false_share * 39_000


def test_bloom_filter_over_broadcast_limit_is_probed_in_passes_without_shuffle(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return frames.materialize(df)

    def record_size_and_broadcast(spark, blocks):
        broadcast_sizes.append(blocks.nbytes)
        return original_broadcast(spark, blocks)

    broadcast_sizes = []
    original_broadcast = frames.broadcast_model
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 200_000)
    monkeypatch.setattr(frames, "broadcast_model", record_size_and_broadcast)
    df = spark.range(0, 251_000, 1, 5).select((F.col("id") % 250_000).alias("value"))
    candidates = Counter(
        values(
            find_duplicate_candidates(
                df, "value", 251_000, 16, explain_and_materialize
            ),
            "value",
        )
    )
    assert (
        all(candidates[value] == 2 for value in range(1000))
        and len(candidates) < 1000 + 0.02 * 250_000
    )
    plans = capsys.readouterr().out
    assert (
        len(broadcast_sizes) == plans.count("FileScan") == 3
        and max(broadcast_sizes) <= 200_000
        and "Exchange" not in plans
    )
