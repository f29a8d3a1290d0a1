"""Queries that run the operators on a directory of Parquet tables, each taking ``(spark, sf_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text). Where a query can be expressed in
SQL, the equivalent DuckDB statement is defined next to it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmorrow.llm import mixing
from gridmorrow.llm.decontamination import (
    build_contamination_report,
    find_contamination,
)
from gridmorrow.llm.frames import materialize, text_or_empty
from gridmorrow.llm.html_extraction import extract_main_text
from gridmorrow.llm.jaccard_join import JaccardJoin
from gridmorrow.llm.language_id import fit_language_model, identify_language
from gridmorrow.llm.line_dedup import drop_repeated_lines
from gridmorrow.llm.quality import fit_quality_model, score_quality
from gridmorrow.llm.sequence_packing import (
    split_into_pieces,
    assign_pieces_to_sequences,
)
from gridmorrow.llm.suffix_tree import fit_suffix_tree, score_texts
from gridmorrow.llm.tokenizing import CachedWordEncoder

GOOD_QUALITY_FROM = 0.7
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
PACKING_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``, which can be on any file system Spark supports."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(3, 1)
    prediction = identify_language(
        spark, fit_language_model(docs.filter(~held_out)), "text"
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["rejected"].alias("rejected"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in the one with the largest id."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, keep="largest_id", counts_col="lines").select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def predict_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(4, 2)
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    score = score_quality(model, "text")["score"]
    predicted = (score >= GOOD_QUALITY_FROM).cast("int").alias("predicted")
    return docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def score_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree, holding out a seventh from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(7, 2)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
        "mean_depth",
    )


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and the path where it was found."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "path",
        "by_vote",
    )


def cyclic_mixture(sampling_attrs: DataFrame) -> DataFrame:
    """Plan a mixture that splits the total word count by source weights 1, 2, 3, 1, ..., capped at 3 epochs."""
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(sampling_attrs), SOURCE_WEIGHT_CYCLE
    )
    return mixing.plan_mixture(
        sampling_attrs,
        mixing.compute_source_targets(materialize(sources), share=1.0, max_epochs=3),
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the cyclic mixture samples from each document."""
    docs = read_table(spark, sf_dir, "documents")
    doc_attrs = materialize(
        docs.select("doc_id", mixing.sampling_attributes().alias("terms"))
    )
    assigned = mixing.assign_copy_counts(
        doc_attrs, F.col("terms"), cyclic_mixture(doc_attrs.select("terms.*"))
    )
    sampled_words = F.col("copies") * F.col("size")
    return assigned.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def join_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, word 5-grams)."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).classes()


def flag_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs = read_table(spark, sf_dir, "documents")
    return build_contamination_report(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's sequence, offset and token id CRC-32.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY
    )
    docs = read_table(spark, sf_dir, "documents")
    pieces = split_into_pieces(
        docs, CachedWordEncoder(Tokenizer.from_file(path)), end_id=0
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
