"""Document quality scoring with attention pooling over passages.

Labels are per document, not per passage. The network learns which passages determine the label, so
a low-quality section is not averaged out in a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.attention import Weights, forward, init_weights, train
from gridmorrow.llm.frames import ROW_KEY_TYPE, select_keyed_texts
from gridmorrow.llm.passages import N_FEATURES, extract_passage_features
from gridmorrow.llm.words import to_list_array, runs, split_batches


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The sample holds up to ``sample_documents`` full texts and ``sample_bytes`` bytes."""

    passage_words: int = 64
    width: int = 24
    steps: int = 1500
    sample_documents: int = 5000
    sample_bytes: int = 32 << 20
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """Fitted network weights, with the passage length and feature means used in training."""

    passage_words: int
    centre: np.ndarray
    weights: Weights

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score, passage count, and the index of its highest-attention passage."""
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        output = forward(self.weights, features - self.centre, bag_sizes)
        top_passages = [
            bag.argmax()
            for bag in np.split(output.attention, np.cumsum(bag_sizes)[:-1])
        ]
        return pa.StructArray.from_arrays(
            [output.scores.round(12), bag_sizes, top_passages],
            ["score", "n_passages", "deciding_passage"],
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on documents labelled 1 (good) or 0 (bad) in ``labels``, joined by id.

    Null labels and null ids are ignored, multiple labels for an id are averaged, and rows are
    deduplicated. Identical texts also count once, with the mean label of their ids. If no document
    is labelled, every text scores 0.5. The result is independent of row order and partitioning.
    Other columns in either table are ignored, regardless of name.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    label_by_id = (
        labels.select(
            F.col(id_col).alias("doc_id"),
            F.col(label_col).cast("double").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = texts.join(
        F.broadcast(_sample_training_texts(texts, label_by_id, settings)), "key"
    ).distinct()
    bags, targets = _collect_bags(sample, settings.passage_words)
    rng = np.random.default_rng(settings.seed)
    weights = init_weights(N_FEATURES, settings.width, rng)
    if not bags:
        return QualityModel(
            settings.passage_words, np.zeros(N_FEATURES, np.float32), weights
        )
    feature_means = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
    weights = train(
        weights, [bag - feature_means for bag in bags], targets, settings.steps, rng
    )
    return QualityModel(settings.passage_words, feature_means, weights)


def score_quality(model: QualityModel, text: Column | str) -> Column:
    """Return a struct column of ``score`` (0 to 1), ``n_passages`` and the 0-based ``deciding_passage``.

    Every passage is encoded, so long texts are not truncated. A null or empty text is scored as one
    empty passage. Identical texts get identical scores, and attention ties go to the first passage.
    """

    @F.arrow_udf("score double, n_passages long, deciding_passage long")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            model.assess(texts[chunk]) for texts in batches for chunk in runs(texts)
        )

    return score_batches(text)


def _sample_training_texts(
    texts: DataFrame, label_by_id: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample distinct texts in hash order within both size limits, returning a key and mean label for each."""
    # Average as decimals so the result does not depend on row order.
    mean_label = F.avg(F.col("label").cast("decimal(18, 15)")).cast("double")
    candidates = (
        texts.select("key", "key.doc_id", F.octet_length("text").alias("n_bytes"))
        .join(label_by_id, "doc_id")
        .distinct()
        .groupBy(F.col("key.text_hash").alias("text_hash"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            mean_label.alias("label"),
        )
        .orderBy("text_hash")
        .limit(settings.sample_documents)
        .collect()
    )
    selected = []
    remaining_bytes = settings.sample_bytes
    for row in candidates:
        if row.n_bytes <= remaining_bytes:
            selected.append(((row.doc_id, row.text_hash), row.label))
            remaining_bytes -= row.n_bytes
    return texts.sparkSession.createDataFrame(
        selected, f"key {ROW_KEY_TYPE}, label double"
    )


def _collect_bags(
    sample: DataFrame, passage_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, bag_sizes = extract_passage_features(batch["text"], passage_words)
            bags = to_list_array(features.ravel(), bag_sizes * N_FEATURES)
            yield batch.drop_columns("text").append_column("bag", bags)

    encoded = sample.select("key.text_hash", "label", "text").mapInArrow(
        encode_batches, "text_hash long, label double, bag array<float>"
    )
    table = encoded.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    return [
        bag.values.to_numpy().reshape(-1, N_FEATURES) for bag in table["bag"]
    ], table["label"].to_numpy()
