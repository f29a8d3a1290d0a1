"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language
is clustered with spherical k-means so that different registers and spellings get their own centroids.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if
its distance to that centroid exceeds a threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.frames import (
    broadcast_model,
    to_valid_utf8,
    select_keyed_rows,
    lookup_table,
    row_key,
    configure_arrow_batch_size,
)
from gridmorrow.sources.files import scratch_tables

UNDETERMINED = "und"

# Texts are bucketed by length for comparison: class k covers 2^(k-1) to 2^k - 1 letters.
_LENGTH_CLASSES = 33
_MIN_CLUSTER_TEXTS = 10
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "length_class": pa.int32(),
    }
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for language identification.

    The model holds at most ``max_languages * centroids_per_language * 2**feature_bits`` floats.
    """

    max_ngram: int = 3
    feature_bits: int = 16
    centroids_per_language: int = 4
    iterations: int = 10
    # Maximum number of distinct texts per language used to fit centroids. Document frequencies
    # and rejection thresholds are computed from all labelled texts.
    sample_per_language: int = 1000
    # Fitting raises an error if the number of distinct labels exceeds this limit.
    max_languages: int = 256
    # Reject texts scoring below this fraction of the mean cosine similarity for their language and length.
    min_relative_cosine: float = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: unit-norm centroids (one per column), their languages and the rejection thresholds."""

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    max_distance: dict[str, np.ndarray]

    def verdict(self, text: str | None) -> tuple[str, float, bool, int]:
        """Return the predicted language, cosine similarity, rejection flag and length class for a text."""
        features, counts, n_letters = _count_ngrams(text, self.settings)
        length_class = n_letters.bit_length()
        if not n_letters or not self.languages:
            return UNDETERMINED, 0.0, not n_letters, length_class
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return (
            language,
            cosine,
            bool(1 - cosine > self.max_distance[language][length_class]),
            length_class,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a model on the rows that have a language label and a text with at least one letter.

    Duplicate texts all count toward the statistics but are deduplicated for clustering. If no rows
    are usable, the model has no languages. Other columns are ignored regardless of their names.
    """
    labelled = _select_labelled_texts(docs, text_col, lang_col)
    base_model = _fit_without_rejection(labelled, settings)
    predictions = labelled.select(
        "lang", identify_language(docs.sparkSession, base_model, "text").alias("found")
    )
    return replace(
        base_model, max_distance=_fit_rejection_distances(predictions, base_model)
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Predict a struct of ``lang``, ``score`` (cosine similarity, 0 to 1), ``rejected`` and ``length_class``.

    Texts are never truncated. Rejected texts still report their nearest language, and ties are broken
    by language name. Null texts and texts without letters are labelled ``und``, score 0 and are rejected.
    A model with no languages labels every text ``und`` but rejects only those without letters.
    Invalid UTF-8 bytes are treated as non-letters.
    """
    model_broadcast = broadcast_model(spark, model)

    @F.arrow_udf("lang string, score double, rejected boolean, length_class int")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_broadcast.value.verdict(text.as_py()) for text in texts],
            _PREDICTION_TYPE,
        )

    return predict_language(to_valid_utf8(text))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Drop rows whose text is too far from every known language, preserving all columns."""
    return docs.filter(
        ~identify_language(docs.sparkSession, model, text_col)["rejected"]
    )


def fit_and_drop_rejected(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Fit a model on ``docs`` and filter them as ``drop_rejected`` would, scoring each text only once.

    The same scores are used both to fit and to apply the rejection thresholds. Unlabelled rows are
    filtered like any others, and rows with null or duplicate ids are each evaluated on their own text.
    Duplicate rows are kept or dropped together. Empty input produces empty output.
    """
    spark = docs.sparkSession
    base_model = _fit_without_rejection(
        _select_labelled_texts(docs, text_col, lang_col), settings
    )
    scored = docs.select(
        row_key(id_col, text_col).alias("key"),
        _language_label(lang_col),
        identify_language(spark, base_model, text_col).alias("found"),
    )
    with scratch_tables(spark) as materialize:
        predictions = materialize(scored)
        exceeds_threshold = _exceeds_rejection_distance(
            _fit_rejection_distances(predictions, base_model), F.col("found")
        )
        rejected_keys = lookup_table(
            predictions.filter(F.col("found.rejected") | exceeds_threshold)
            .select("key")
            .distinct()
        )
    return (
        select_keyed_rows(docs, id_col, text_col)
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def _language_label(lang_col: str) -> Column:
    return F.make_valid_utf8(F.col(lang_col).cast("string")).alias("lang")


def _select_labelled_texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    non_null_docs = docs.filter(F.isnotnull(text_col) & F.isnotnull(lang_col))
    return non_null_docs.select(
        to_valid_utf8(text_col).alias("text"), _language_label(lang_col)
    )


def _fit_without_rejection(
    labelled: DataFrame, settings: LanguageSettings
) -> LanguageModel:
    idf = _inverse_document_frequencies(labelled, settings)
    languages, centroids = _fit_centroids(
        _sample_per_language(labelled, settings), idf, settings
    )
    accept_all_thresholds = dict.fromkeys(languages, np.ones(_LENGTH_CLASSES))
    return LanguageModel(settings, idf, centroids, languages, accept_all_thresholds)


def _exceeds_rejection_distance(
    distances: dict[str, np.ndarray], prediction: Column
) -> Column:
    if not distances:
        return F.lit(False)
    thresholds = F.map_from_arrays(
        F.lit(list(distances)), F.array(*map(F.lit, distances.values()))
    )
    return (
        1 - prediction["score"]
        > thresholds[prediction["lang"]][prediction["length_class"]]
    )


def _count_ngrams(
    text: str | None, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return hashed n-grams, their counts and the letter count. Runs of non-letters collapse to one space."""
    code_points = np.frombuffer(
        f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, np.uint32(32))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    multiplier = np.uint32(0x9E3779B1)
    hashes = [code_points * multiplier]
    for offset in range(1, settings.max_ngram):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * multiplier
        )
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - settings.feature_bits), return_counts=True
    )
    return features, counts, int(np.count_nonzero(is_letter))


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return weights / np.linalg.norm(weights)


def _inverse_document_frequencies(
    labelled: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute the smoothed IDF of each feature. An extra sentinel feature tracks the total document count."""
    sentinel_feature = 1 << settings.feature_bits

    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(sentinel_feature + 1, np.int64)
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            features, _, n_letters = _count_ngrams(text, settings)
            if n_letters:
                doc_counts[np.append(features, sentinel_feature)] += 1
        observed_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": observed_features, "texts": doc_counts[observed_features]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(sentinel_feature + 1)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_per_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Take a hash-based sample of about ``sample_per_language`` distinct texts per language."""
    text_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    text_counts = text_counts.limit(settings.max_languages + 1).toArrow()
    if text_counts.num_rows > settings.max_languages:
        raise ValueError(
            f"the labels name more than {settings.max_languages} languages"
        )
    return (
        labelled.join(
            F.broadcast(labelled.sparkSession.createDataFrame(text_counts)), "lang"
        )
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
        )
        .filter(F.col("draw") * F.col("texts") < settings.sample_per_language)
        .select("lang", "draw", "text")
        .distinct()
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> tuple[list[str], np.ndarray]:
    def cluster_language(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors_by_draw = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            features, counts, n_letters = _count_ngrams(row["text"], settings)
            if n_letters:
                vectors_by_draw[row["draw"]] = features, _normalized_tfidf(
                    features, counts, idf
                )
        vectors = [
            vectors_by_draw[draw]
            for draw in sorted(vectors_by_draw)[: settings.sample_per_language]
        ]
        for cluster_id, centroid in enumerate(
            _spherical_k_means(vectors, settings).T if vectors else ()
        ):
            yield pa.record_batch(
                {
                    "lang": [key[0].as_py()],
                    "number": [cluster_id],
                    "centroid": [centroid],
                }
            )

    fitted = sample.groupBy("lang").applyInArrow(
        cluster_language, "lang string, number long, centroid array<float>"
    )
    fitted = fitted.toArrow().sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, len(idf))
    )
    return fitted["lang"].to_pylist(), np.ascontiguousarray(centroids.T)


def _spherical_k_means(
    vectors: list[SparseVector], settings: LanguageSettings
) -> np.ndarray:
    """Return unit-norm centroids as columns. Undersized clusters are dropped and their members reassigned."""
    k = int(
        np.clip(len(vectors) // _MIN_CLUSTER_TEXTS, 1, settings.centroids_per_language)
    )
    features, weights = (np.concatenate(part) for part in zip(*vectors))
    sizes = [len(vector[0]) for vector in vectors]
    assignments = np.arange(len(vectors)) % k
    for _ in range(settings.iterations):
        flat_indices = features.astype(np.int64) * k + np.repeat(assignments, sizes)
        sums = np.bincount(flat_indices, weights, k << settings.feature_bits).reshape(
            -1, k
        )
        sums = sums[
            :,
            np.bincount(assignments, minlength=k)
            >= min(_MIN_CLUSTER_TEXTS, len(vectors)),
        ]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        assignments = np.array(
            [
                (values @ centroids.take(indices, axis=0)).argmax()
                for indices, values in vectors
            ]
        )
    return centroids


def _fit_rejection_distances(
    predictions: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the maximum accepted cosine distance for each language and length class.

    Short texts are inherently far from every centroid, so each length class has its own threshold,
    which is never stricter than that of a longer class. Below the shortest observed class, similarity
    is assumed to scale with the square root of the length, as it does for texts with no repeated n-grams.
    """
    mean_scores = (
        predictions.filter(
            (F.col("lang") == F.col("found.lang")) & (F.col("found.length_class") > 0)
        )
        .groupBy("lang", "found.length_class")
        .agg(
            F.avg(F.col("found.score").cast("decimal(9, 8)"))
            .cast("double")
            .alias("cosine")
        )
        .collect()
    )
    distances = dict(model.max_distance)
    classes = np.arange(_LENGTH_CLASSES)
    for language in {row.lang for row in mean_scores}:
        observed_classes, cosines = zip(
            *sorted(
                (row.length_class, row.cosine)
                for row in mean_scores
                if row.lang == language
            )
        )
        expected_cosines = np.interp(
            classes, observed_classes, np.minimum.accumulate(cosines[::-1])[::-1]
        )
        expected_cosines *= np.sqrt(2.0) ** np.minimum(classes - observed_classes[0], 0)
        distances[language] = 1 - model.settings.min_relative_cosine * expected_cosines
    return distances
