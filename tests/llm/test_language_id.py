import math
import re
from collections import Counter

import numpy as np
import pytest

from gridmorrow.llm.language_id import (
    LanguageSettings,
    drop_rejected,
    fit_and_drop_rejected,
    fit_language_model,
    identify_language,
)
from tests.llm.support import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import collect_records

LABELLED_TEXTS = [
    (n, prose(n, 20 + n % 200, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 50)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123 ?!", "dd"), (2, prose(0, 50), None)]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, LABELLED_TEXTS + LABELLED_TEXTS[:5] + invalid_rows)
        )
    )


def predict_languages(spark, model, texts: list) -> list[dict]:
    prediction = identify_language(spark, model, "text").alias("found")
    return collect_records(
        documents(spark, texts)
        .select("doc_id", prediction)
        .select("doc_id", "found.*"),
        "doc_id",
    )


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, model):
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        model,
        [prose(1000 + n, 2 + n * 3, lang) for n, lang in enumerate(languages)],
    )
    assert [row["lang"] for row in predictions] == languages
    assert all(0 < row["score"] <= 1 and not row["rejected"] for row in predictions)


def test_scores_match_tf_idf_cosine_similarity_and_ties_break_alphabetically(spark):
    def count_ngrams(text: str) -> Counter:
        cleaned = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return Counter(
            cleaned[i : i + n] for n in (1, 2, 3) for i in range(len(cleaned) - n + 1)
        )

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                gram: weight / math.hypot(*weights.values())
                for gram, weight in weights.items()
            }
        )

    def vectorize(text: str) -> Counter:
        idf = {
            gram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[gram]))
            for gram in count_ngrams(text)
        }
        return l2_normalize(
            {
                gram: (1 + math.log(n)) * idf[gram]
                for gram, n in count_ngrams(text).items()
            }
        )

    rows = LABELLED_TEXTS[:9] + [
        (n, text, "a twin") for n, text, lang in LABELLED_TEXTS[:9] if lang == "cc"
    ]
    doc_freq = Counter(gram for _, text, _ in rows for gram in count_ngrams(text))
    labels = sorted({lang for *_, lang in rows})
    centroids = [
        l2_normalize(
            sum((vectorize(row[1]) for row in rows if row[2] == label), Counter())
        )
        for label in labels
    ]
    settings = LanguageSettings(centroids_per_language=1, feature_bits=20)
    texts = [prose(50 + n, 12, lang).upper() for n, lang in enumerate(SYLLABLES)]
    predictions = predict_languages(
        spark, fit_language_model(documents(spark, rows), settings=settings), texts
    )
    assert [row["lang"] for row in predictions] == ["aa", "bb", "a twin"]
    for text, row in zip(texts, predictions):
        similarities = [
            sum(weight * centroid[gram] for gram, weight in vectorize(text).items())
            for centroid in centroids
        ]
        assert row["score"] == pytest.approx(max(similarities), abs=1e-3)


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES) and len(model.languages) > len(
        SYLLABLES
    )
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)


def test_two_scripts_under_one_label_get_separate_centroids(spark):
    rows = [(n, text, "mixed") for n, text, lang in LABELLED_TEXTS if lang != "cc"]
    configs = (
        LanguageSettings(centroids_per_language=k, sample_per_language=60)
        for k in (1, 2)
    )
    model_k1, model_k2 = (
        fit_language_model(documents(spark, rows), settings=settings)
        for settings in configs
    )
    assert (
        model_k2.verdict(prose(999, 300))[1]
        > model_k1.verdict(prose(999, 300))[1] + 0.15
    )


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, model):
    unknown_lang, *no_letters = predict_languages(
        spark, model, ["это совсем другой язык " * 9, None, "", "12 + 3 = 15"]
    )
    assert unknown_lang["rejected"] and unknown_lang["lang"] in SYLLABLES
    assert [(row["lang"], row["score"], row["rejected"]) for row in no_letters] == [
        ("und", 0.0, True)
    ] * 3


def test_long_text_is_not_truncated(spark, model):
    assert (
        predict_languages(
            spark, model, [prose(1, 30, "aa") + " " + prose(2, 150_000, "bb")]
        )[0]["lang"]
        == "bb"
    )


def test_drop_rejected_preserves_duplicate_rows_and_all_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, prose(5, 40)), (1, prose(5, 40)), (2, None)])
    )
    assert collect_records(drop_rejected(docs, model)) == collect_records(
        docs.filter("doc_id = 1")
    )


def test_fit_and_drop_rejected_matches_separate_fit_and_drop(spark):
    unknown_text = "это совсем другой язык " * 9
    accepted_rows = (
        LABELLED_TEXTS
        + LABELLED_TEXTS[:2]
        + [(None, prose(7, 60), None), (3, prose(8, 20_000), "bb")]
    )
    rejected_rows = [
        (None, unknown_text, None),
        (3, unknown_text, None),
        (4, None, "aa"),
        (5, "", "aa"),
        (6, "1 2", "dd"),
    ]
    docs = with_conflicting_columns(documents(spark, accepted_rows + rejected_rows * 2))
    result = fit_and_drop_rejected(docs).collect()
    assert Counter(row[:3] for row in result) == Counter(accepted_rows)
    assert Counter(result) == Counter(
        drop_rejected(docs, fit_language_model(docs)).collect()
    )


def test_model_without_labels_predicts_und_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = fit_language_model(documents(spark, []))
    predictions = predict_languages(spark, empty_model, ["some words", ""])
    assert [(row["lang"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert not predict_languages(spark, empty_model, [])
    accepted_df = fit_and_drop_rejected(documents(spark, ["some words", "", None]))
    assert [row.text for row in accepted_df.collect()] == ["some words"]


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, LABELLED_TEXTS), settings=LanguageSettings(max_languages=2)
        )
