import hashlib
import re
import zlib
from itertools import pairwise

from pyspark.sql import functions as F

from gridmorrow.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import make_df, values

LINES = [prose(n, 30) for n in range(40)]
TEXT = "\n".join(LINES)


def split_into_leaves(sentence: str) -> list[str]:
    if len(sentence) <= 400:
        return [sentence]
    chunks, previous = [""], ""
    for token in re.findall(r"(?s)\w{1,24}\s*|.", sentence, re.ASCII):
        chunks[-1] += token
        chunks += [""] * (zlib.crc32((previous + token).encode()) % 16 == 0)
        previous = token
    return [
        chunk[start : start + 400]
        for chunk in chunks
        for start in range(0, len(chunk), 400)
    ]


def compute_merkle_root(text: str | None) -> str:
    def hash_node(level: str, children: list[str]) -> str:
        return hashlib.sha256(":".join([level, *children]).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = filter(None, re.findall(r"[^.!?。]*[.!?。]*\s*", line, re.ASCII))
        leaves = [
            hash_node("sentence", [leaf])
            for sentence in sentences
            for leaf in split_into_leaves(sentence)
        ]
        sections[-1].append(hash_node("paragraph", leaves))
        if not line.strip() or sections[-1][-1] < "4":
            sections.append([])
    return hash_node(
        "text", [hash_node("section", section) for section in sections if section]
    )


def test_fingerprints_match_reference_merkle_roots_and_are_unique_per_text(spark):
    texts = [
        None,
        "",
        "\n",
        " ",
        "a. b",
        "a.  b",
        "a.\nb",
        "b\na.",
        "...",
        "a\r\n",
        "好。好",
        TEXT,
        TEXT,
    ]
    texts += ["\n".join(["same line"] * 40_000), prose(1, 100_000)]
    texts += [
        prose(2, 50_000, "cc").replace(".", "😀"),
        "a " * 900,
        "a " * 900 + "a",
        " " * 900,
    ]
    result = fingerprint_documents(with_conflicting_columns(documents(spark, texts)))
    roots = values(result.drop("tree"), "fingerprint", "doc_id")
    assert roots == [compute_merkle_root(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_similarity_reflects_fraction_of_unchanged_text(spark):
    edited = TEXT[: len(TEXT) * 3 // 4] + prose(98, 300)
    unrelated = prose(99, 900, "bb")
    variants = [TEXT, "\n".join(LINES[::-1]), edited, unrelated, None]
    pairs = make_df(
        spark,
        "n long, a string, b string",
        [(n, TEXT, variant) for n, variant in enumerate(variants)],
    )
    trees = pairs.select(
        "n", build_merkle_tree("a").alias("a"), build_merkle_tree("b").alias("b")
    )
    scores = values(
        trees.select("n", tree_similarity(F.col("a"), F.col("b")).alias("near")),
        "near",
        "n",
    )
    assert scores[0] == 1 > scores[1] > 0.85 > scores[2] > 0.6 and scores[3:] == [0, 0]


def test_small_edit_keeps_similarity_high_without_punctuation_or_spaces(spark):
    unpunctuated = prose(3, 3000).replace(".", "")
    unspaced = "".join(
        chr(0x4E00 + ord(a) * ord(b) % 3000) for a, b in pairwise(unpunctuated)
    )
    edits = [
        (text, edit)
        for text in (unpunctuated, unspaced)
        for edit in (f"{text}x", f"x{text}")
    ]
    trees = make_df(spark, "a string, b string", edits).withColumns(
        {name: build_merkle_tree(name) for name in "ab"}
    )
    assert all(
        0.9 < score < 1
        for (score,) in trees.select(tree_similarity(F.col("a"), F.col("b"))).collect()
    )


def test_diff_locates_insertion_without_flagging_shifted_paragraphs(spark):
    edited = [*LINES[:5], "brand new", *LINES[5:30], "reworded", *LINES[31:]]
    before = documents(spark, [(None, TEXT), (1, TEXT), (1, TEXT), (2, "gone")])
    after = documents(spark, [(None, "\n".join(edited)), (1, TEXT)])
    edits = diff_paragraphs(
        fingerprint_documents(before), fingerprint_documents(after)
    ).collect()
    assert {(row.doc_id, row.change, row.paragraph, row.n_chars) for row in edits} == {
        (None, "added", 5, 9),
        (None, "added", 31, 8),
        (None, "removed", 30, len(LINES[30])),
        (2, "removed", 0, 4),
    }


def test_fingerprinting_uses_no_python_udfs_and_handles_empty_input(spark):
    plan = (
        fingerprint_documents(documents(spark, [TEXT]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    empty_df = fingerprint_documents(documents(spark, []))
    assert empty_df.isEmpty() and diff_paragraphs(empty_df, empty_df).isEmpty()
