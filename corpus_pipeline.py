"""Build a training mix from raw documents in five stages, using ``gridmorrow.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the ``documents`` columns. ``sf_dir`` contains the ``documents`` and ``benchmark`` tables.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty
input, and passes extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm import mixing
from gridmorrow.llm.decontamination import drop_contaminated, find_contamination
from gridmorrow.llm.frames import materialize, materialize_and_clean_up
from gridmorrow.llm.jaccard_join import JaccardJoin
from gridmorrow.llm.language_id import fit_and_drop_rejected
from gridmorrow.llm.line_dedup import drop_repeated_lines
from gridmorrow.llm.queries import cyclic_mixture, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labeled rows and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Rows with a null ``lang`` are filtered as usual.
    """
    return fit_and_drop_rejected(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents from all but the newest, and recompute ``n_chars``.

    No rows are dropped, even if their text is null or becomes empty.
    """
    stripped_df = drop_repeated_lines(docs, keep="largest_id")
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id per group.

    Texts without words are treated as duplicates of each other.
    """
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document for each ``epoch`` in which it is sampled, possibly none.

    Null is treated as a separate source, and an existing ``epoch`` column is overwritten.
    """
    attributes = mixing.sampling_attributes()
    plan = cyclic_mixture(
        materialize(docs.select(attributes.alias("terms")).select("terms.*"))
    )
    return mixing.explode_copies(mixing.assign_copy_counts(docs, attributes, plan))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder.

    Once a stage is written, this run's intermediate tables for it are deleted, leaving only the final mix.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
