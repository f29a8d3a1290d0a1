"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit its budget. The remaining budget is filled
with documents ordered by an exponential random key divided by their quality weight, which is a weighted
sample without replacement. The plan is computed on narrow rows and reduces to an epoch count and a
cutoff key per source, so the texts are never sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import lookup_table, materialize, row_key
from gridmorrow.llm.passages import flag_repeated_ngrams
from gridmorrow.llm.prefix_sums import with_exclusive_prefix_sums
from gridmorrow.llm.words import runs, split_words

MIN_WEIGHT = 1e-6


def sampling_attributes(
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
    seed: int = 0,
) -> Column:
    """Return a struct of each row's sampling attributes: ``source``, ``size`` in words, and ``key``.

    ``weight`` measures document quality, e.g. a classifier score. Nulls, NaNs and values below
    ``MIN_WEIGHT`` are treated as ``MIN_WEIGHT``. It defaults to the fraction of the text that is
    alphabetic and not repeated. Null texts have size 0. Keys are derived deterministically from the
    seed, id and text, so they are stable across reruns and task retries. Texts are never truncated.
    """
    text_stats = F.arrow_udf(_compute_text_stats, "size long, weight double")(text_col)
    weight = (
        text_stats["weight"]
        if weight is None
        else F.nanvl(weight.cast("double"), F.lit(0.0))
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), row_key(id_col, text_col)), 12
    )
    key = -F.log((hash_bits + 0.5) / float(1 << 52)) / F.greatest(
        weight, F.lit(MIN_WEIGHT)
    )
    source = F.col(source_col).cast("string")
    return F.struct(
        source.alias("source"), text_stats["size"].alias("size"), key.alias("key")
    )


def compute_source_sizes(attributes: DataFrame) -> DataFrame:
    """Aggregate sampling attributes into a ``source_size`` per ``source``, including the null source."""
    return attributes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin in source name order, nulls last."""
    order_by = [F.asc_nulls_last("source")]
    ranked = with_exclusive_prefix_sums(
        sources.withColumn("one", F.lit(1)), F.lit(0), order_by, {"rank": "one"}
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("one", "rank")


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``target`` word count based on each source's ``weight``.

    A budget of ``share`` times the total word count is allocated in proportion to weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed until none exceeds its
    cap. Sources without a positive weight get a target of 0.

    This is a water-filling allocation. With sources sorted by how soon they reach their cap, each prefix
    of capped sources implies a rate in words per unit weight for the rest. The actual rate is the maximum.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sources.select("source", "source_size", weight.alias("weight"))
    cap = max_epochs * F.col("source_size")
    size_per_weight_desc = F.try_divide("source_size", "weight").desc_nulls_last()
    cumulative = with_exclusive_prefix_sums(
        sources,
        F.lit(0),
        [size_per_weight_desc, "source"],
        {"size_later": "source_size", "weight_later": "weight"},
    )
    eligible_size = F.when(weight > 0, F.col("source_size"))
    total_size, total_eligible_size = sources.agg(
        F.sum("source_size"), F.sum(eligible_size)
    ).first()
    capped_words = max_epochs * ((total_eligible_size or 0) - F.col("size_later")) - cap
    implied_rate = (share * (total_size or 0) - capped_words) / (
        F.col("weight") + F.col("weight_later")
    )
    words_per_weight = (
        cumulative.filter(weight > 0).agg(F.max(implied_rate)).first()[0] or 0.0
    )
    return sources.select(
        "source", "source_size", F.least(cap, words_per_weight * weight).alias("target")
    )


def plan_mixture(attributes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full ``epochs`` and ``last_key``, the inclusive cutoff for its partial epoch.

    Whole documents are sampled as long as they bring the source closer to its target, so the error is
    at most half a document. Rows with the same id and text share a key and are sampled together.
    Prefix sums are range-partitioned, so sources can be arbitrarily skewed.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = materialize(targets.withColumn("epochs", epochs))
    sizes_by_key = materialize(
        attributes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    cumulative = with_exclusive_prefix_sums(
        sizes_by_key, F.col("source"), ["key"], {"size_before": "size"}
    )
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoff_keys = (
        _join_on_source(cumulative, F.col("source"), budgets)
        .filter(F.col("size_before") + F.col("size") / 2 < remaining_budget)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return _join_on_source(budgets, F.col("source"), cutoff_keys)


def assign_copy_counts(
    docs: DataFrame, attributes: Column, plan: DataFrame
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``size``, ``source_size``, ``target`` and ``copies``.

    Rows with no words, or whose source is missing from the plan, get zero copies. Empty input produces
    empty output. Input columns are nested under ``row`` to avoid name collisions.
    """
    rows = docs.select(F.struct("*").alias("row"), attributes.alias("terms"))
    extra_copy = F.coalesce(F.col("terms.key") <= F.col("last_key"), F.lit(False)).cast(
        "long"
    )
    copies = F.when(
        F.col("terms.size") > 0, F.coalesce("epochs", F.lit(0)) + extra_copy
    ).otherwise(0)
    return _join_on_source(rows, F.col("terms.source"), plan).select(
        "row", "terms.size", "source_size", "target", copies.alias("copies")
    )


def explode_copies(assigned: DataFrame, epoch_col: str = "epoch") -> DataFrame:
    """Build the mixed corpus with one row per copy, numbered from 0 in ``epoch_col`` (added or replaced)."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    exploded = assigned.filter(F.col("copies") > 0).select("row", epochs)
    return exploded.select(
        F.col("row").withField(epoch_col, F.col("epoch")).alias("row")
    ).select("row.*")


def _join_on_source(df: DataFrame, source: Column, per_source: DataFrame) -> DataFrame:
    lookup = lookup_table(per_source, F.coalesce(F.octet_length("source"), F.lit(0)))
    lookup = lookup.withColumnRenamed("source", "_source")
    return df.join(lookup, source.eqNullSafe(F.col("_source")), "left").drop("_source")


def _compute_text_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in (
        split_words(texts[chunk_slice])
        for texts in batches
        for chunk_slice in runs(texts)
    ):
        text_indices = words.owners
        sizes = words.counts
        lowercased = words.data | 32
        is_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
            words.data > 127
        )
        n_letter_bytes = np.add.reduceat(
            is_letter, words.text_starts[:-1], dtype=np.int64
        )
        n_word_bytes = np.bincount(text_indices, words.lengths, len(sizes))
        n_repeats = np.bincount(
            text_indices, flag_repeated_ngrams(words, 3, text_indices), len(sizes)
        )
        weights = (
            n_letter_bytes
            / np.maximum(n_word_bytes, 1)
            * (1 - n_repeats / np.maximum(sizes, 1))
        )
        yield pa.StructArray.from_arrays([sizes, weights], ["size", "weight"])
