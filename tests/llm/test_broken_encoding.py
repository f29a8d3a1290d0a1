"""Tests for invalid UTF-8, which can occur in crawled text. All texts are synthetic and deliberately corrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm import mixing
from gridmorrow.llm.chat_template import load_encoding
from gridmorrow.llm.chat_trees import build_chat_trees, read_conversations
from gridmorrow.llm.decontamination import drop_contaminated, find_contamination
from gridmorrow.llm.fingerprints import fingerprint_documents
from gridmorrow.llm.html_extraction import extract_main_text
from gridmorrow.llm.jaccard_join import JaccardJoin
from gridmorrow.llm.language_id import drop_rejected, fit_language_model
from gridmorrow.llm.line_dedup import drop_repeated_lines
from gridmorrow.llm.quality import fit_quality_model, score_quality
from gridmorrow.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.support import documents, prose
from tests.support import make_df

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
TEXTS = [f"{prose(n, 40)} caf{REPLACEMENT_CHAR} {prose(n + 10, 40)}" for n in range(3)]


def corrupted(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each U+FFFD in the given columns with a Latin-1 byte to produce invalid UTF-8."""
    invalid_byte = F.unhex(F.lit("E9")).cast("string")
    return df.withColumns(
        {
            name: F.replace(name, F.lit(REPLACEMENT_CHAR), invalid_byte)
            for name in columns
        }
    )


def make_corrupted_documents(spark, texts: list[str]) -> DataFrame:
    return corrupted(
        documents(spark, [(n, text, "aa", "web") for n, text in enumerate(texts)]),
        "text",
    )


def column(df: DataFrame, col) -> list:
    return [row[1] for row in sorted(df.select("doc_id", col).collect())]


def test_language_id_preserves_invalid_utf8(spark):
    docs = make_corrupted_documents(spark, TEXTS)
    assert (
        column(drop_rejected(docs, fit_language_model(docs)), F.is_valid_utf8("text"))
        == [False] * 3
    )


def test_decontamination_drops_matching_row_with_invalid_utf8(spark):
    docs = make_corrupted_documents(spark, TEXTS)
    benchmark = corrupted(
        make_df(spark, "item_id long, text string", [(7, TEXTS[1])]), "text"
    )
    assert column(
        drop_contaminated(docs, find_contamination(docs, benchmark)), "doc_id"
    ) == [0, 2]


def test_extracted_text_has_replacement_characters(spark):
    rows = [
        (1, f"//caf{REPLACEMENT_CHAR}.example/", f"<article><p>{TEXTS[0]}</article>")
    ]
    pages = corrupted(
        make_df(spark, "page_id long, url string, html string", rows), "url", "html"
    )
    assert extract_main_text(pages).first().text == TEXTS[0]


def test_formatted_turns_have_replacement_characters(spark):
    rows = [(1, 0, f"user{REPLACEMENT_CHAR}", TEXTS[0])]
    encoding = load_encoding()
    turns = corrupted(
        make_df(spark, "conv_id long, turn int, role string, text string", rows),
        "role",
        "text",
    )
    (turn,) = (
        read_conversations(build_chat_trees(turns, encoding), encoding).first().turns
    )
    assert tuple(turn) == rows[0][2:]


def test_deduplication_handles_invalid_utf8(spark):
    docs = make_corrupted_documents(spark, [TEXTS[0]] * 3 + [TEXTS[1]])
    assert column(drop_repeated_lines(docs, counts_col="lines"), "lines.n_dropped") == [
        0,
        1,
        1,
        0,
    ]
    assert column(JaccardJoin(docs).copies(), "representative") == [0, 0, 0, 3]
    assert len(set(column(fingerprint_documents(docs), "fingerprint"))) == 2


def test_word_counting_and_scoring_handle_invalid_utf8(spark):
    docs = make_corrupted_documents(spark, TEXTS)
    model = fit_quality_model(
        docs, make_df(spark, "doc_id long, quality int", [(0, 0), (1, 1)])
    )
    assert all(
        0 <= score <= 1 for score in column(docs, score_quality(model, "text")["score"])
    )
    assert column(docs, mixing.sampling_attributes()["size"]) == [81] * 3
    assert column(score_texts(docs, fit_suffix_tree(docs)), "n_known") == [82] * 3
