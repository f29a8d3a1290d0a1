import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import queries
from tests.support import assert_same_rows, sample_data_folder


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_data_folder("sf0.001")


def test_deduplicate_lines_matches_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).to_arrow_table()
    assert_same_rows(queries.deduplicate_lines(spark, folder), expected)


def test_language_prediction_has_high_held_out_accuracy(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    predictions = queries.predict_languages(spark, folder).join(docs, "doc_id")
    assert (
        predictions.filter("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.95
    )


def test_quality_prediction_has_high_held_out_recall_for_both_classes(spark):
    folder = sample_data_folder("sf0.01")
    predictions = queries.predict_quality(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    recalls = (
        predictions.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
    )
    assert [recall > 0.8 for _, recall in recalls.collect()] == [True, True]


def test_tree_model_has_higher_held_out_likelihood_than_root_baseline(spark, folder):
    held_out_df = queries.score_likelihood(spark, folder).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_extracted_text_matches_article_content(spark, folder):
    pages = queries.read_table(spark, folder, "pages").join(
        queries.extract_pages(spark, folder), "page_id"
    )
    for page in pages.collect():
        blocks = re.split(
            r"<[^>]+>", re.search(r"<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )


def test_mixture_is_deterministic_and_approximates_corpus_size(spark, folder):
    first_run, second_run = (queries.mix_sources(spark, folder) for _ in range(2))
    assert_same_rows(first_run, second_run)
    sampled_size, corpus_size, max_copies = first_run.agg(
        F.sum("taken"), F.sum("size"), F.max("copies")
    ).first()
    assert sampled_size == pytest.approx(corpus_size, rel=0.05) and max_copies <= 3


def test_flags_every_document_containing_a_benchmark_item(spark, folder):
    benchmark_items = queries.read_table(spark, folder, "benchmark").collect()
    docs = queries.read_table(spark, folder, "documents")
    docs = docs.join(queries.flag_contamination(spark, folder), "doc_id")
    for doc in docs.collect():
        assert {
            item.item_id for item in benchmark_items if item.text in doc.text
        } <= set(doc.item_ids)
    assert 0 < docs.filter("contaminated").count() < 20
