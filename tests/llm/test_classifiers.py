"""Tests for the quality and language classifiers, evaluated on synthetic held-out texts."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from bankgauge.llm import hashing, language_id, quality, queries
from bankgauge.llm.svm import fit_svm
from bankgauge.llm.training import sample_by_label
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    SYLLABLES,
    column,
    folder,
    make_table_with_ids,
    prose,
    table,
)

LANGUAGES = list(SYLLABLES)

# Corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:4] for _ in range(12)),
]


def is_held_out(doc_id: int, n_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def make_multilingual_docs(count: int) -> list[tuple]:
    return [(i, prose(i, 40, LANGUAGES[i % 4]), LANGUAGES[i % 4]) for i in range(count)]


@pytest.fixture(scope="module")
def language_model():
    return language_id.fit_language_model(
        table("documents", make_multilingual_docs(200))
    )


def test_quality_model_trains_without_held_out_labels(spark, tmp_path):
    true_labels = [int(i % 5 > 0) for i in range(500)]
    texts = [
        text if is_clean else TEXT_CORRUPTIONS[i % 3](text.split())
        for (i, text, _), is_clean in zip(make_multilingual_docs(500), true_labels)
    ]
    docs = make_table_with_ids("documents", [*texts, "", None])
    flipped_labels = [
        label ^ is_held_out(i, 3, 1) for i, label in enumerate(true_labels)
    ]
    scores_df, flipped_scores_df = (
        queries.quality_scores(
            spark,
            folder(
                tmp_path / name,
                documents=docs,
                labels=make_table_with_ids("labels", labels),
            ),
        )
        for name, labels in (("true", true_labels), ("misleading", flipped_labels))
    )
    assert_same_rows(scores_df, flipped_scores_df)
    held_out = values(
        scores_df.filter("held_out AND doc_id < 500"), "doc_id", "predicted"
    )
    assert [i for i, _ in held_out] == [i for i in range(500) if is_held_out(i, 3, 1)]
    assert np.mean([true_labels[i] == predicted for i, predicted in held_out]) >= 0.98
    assert all(0 <= score <= 1 for score in values(scores_df, "score"))


def test_quality_score_defaults_to_half_without_valid_labels():
    docs = make_table_with_ids("documents", ["some text", None])
    model = quality.fit_quality_model(
        docs, table("labels", [(0, None), (0, 7), (None, 1), (1, 1)])
    )
    assert (
        values(quality.score_quality(docs, model), "score", "predicted")
        == [(0.5, 1)] * 2
    )


def test_language_model_trains_without_held_out_documents(spark, tmp_path):
    rows = make_multilingual_docs(400)
    masked_rows = [
        (i, text, "xx" if is_held_out(i, 4, 2) else lang) for i, text, lang in rows
    ]
    data_dir = folder(tmp_path, documents=table("documents", masked_rows))
    predictions_df = queries.language_predictions(spark, data_dir)
    assert values(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (i, is_held_out(i, 4, 2), lang) for i, _, lang in rows
    ]
    assert all(0.9 < score <= 1 for score in values(predictions_df, "score"))


def test_related_languages_share_a_family_and_use_pairwise_classifiers(language_model):
    assert language_model.members == [["de", "en"], ["es", "fr"]]
    docs = table("documents", make_multilingual_docs(200))
    model = language_id.fit_language_model(docs, families={"most": LANGUAGES[:3]})
    assert [weights.shape[1] for weights in model.duel_weights] == [3, 0]
    assert [model.predict(prose("new", 30, lang))[0] for lang in LANGUAGES] == LANGUAGES


def test_language_id_uses_full_text_and_is_undetermined_without_letters(language_model):
    texts = [
        prose(1, 2000, "fr") + prose(2, 50_000, "de"),
        None,
        "",
        "12 + 3 = ½ _ ²",
        "ǅ",
    ]
    predictions_df = language_id.identify_languages(
        make_table_with_ids("documents", texts), language_model
    )
    assert column(predictions_df, "lang_pred")[:4] == ["de", "und", "und", "und"]
    assert column(predictions_df, "lang_pred")[4] in LANGUAGES


def test_drops_unknown_languages_and_keeps_mixed_language_texts(language_model):
    mixed_text = f"{prose(1, 40, 'fr')} {prose(1, 40, 'en')}"
    docs = make_table_with_ids(
        "documents", [prose(1, 40, "es"), mixed_text, "你好 世界 再见", "1234", None]
    )
    assert values(language_id.drop_unidentified(docs, language_model), "doc_id") == [
        0,
        1,
    ]
    untrained_model = language_id.fit_language_model(docs)
    assert values(language_id.drop_unidentified(docs, untrained_model), "doc_id") == [
        0,
        1,
        2,
    ]


def test_single_language_model_always_predicts_that_language():
    model = language_id.fit_language_model(table("documents", [(0, prose(0), "en")]))
    assert model.predict("anything") == ("en", 1.0)


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    labels = np.repeat([1, -1], 100)
    points = (rng.normal(size=(200, 5)) + labels[:, None] * 0.4).astype(np.float32) / 3
    vectors = [(np.arange(5), point) for point in points]

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + (np.maximum(1 - labels * (points @ weights), 0) ** 2).sum()
        )

    optimum = np.zeros(5)
    for _ in range(5000):
        optimum -= 0.005 * (
            optimum
            - 2 * (np.maximum(1 - labels * (points @ optimum), 0) * labels) @ points
        )
    fitted_weights = fit_svm(vectors[:100], vectors[100:], 5, cost=1.0, seed=0)
    assert loss(fitted_weights) == pytest.approx(loss(optimum), rel=1e-3)


def test_sample_is_bounded_keeps_rare_labels_and_ignores_duplicates_and_order():
    rows = [(0, prose("hot"), "en")] * 900 + [(0, prose(i), "en") for i in range(900)]
    rows += [(0, prose(i, 20, "fr"), "fr") for i in range(3)] + [
        (0, None, "de"),
        (0, "x", None),
    ]

    def shuffle_and_sample():
        random.Random(1).shuffle(rows)
        examples_df = table("documents", rows).withColumn("label", col("lang"))
        return sample_by_label(examples_df, 40_000, seed=0)

    sample = shuffle_and_sample()
    assert sample == shuffle_and_sample() and sample.population == {"en": 901, "fr": 3}
    assert Counter(sample.labels)["fr"] == 3 and len(set(sample.texts)) == len(
        sample.texts
    )
    assert 10_000 < sum(len(text.encode()) for text in sample.texts) <= 40_000


def test_long_texts_do_not_drop_or_undersample_a_label():
    lengths_by_lang = {
        "en": [10] * 100 + [2000] * 100,
        "de": [300] * 200,
        "fr": [3000, 6000],
    }
    rows = [
        (i, prose(i, n_words, lang), lang)
        for lang, lengths in lengths_by_lang.items()
        for i, n_words in enumerate(lengths)
    ]
    sample = sample_by_label(
        table("documents", rows).withColumn("label", col("lang")), 30_000, 0
    )
    counts = Counter(sample.labels)
    assert counts["en"] > 30 and counts["de"] >= 3 and counts["fr"] == 1, counts
    assert sample.texts[sample.labels.index("fr")] == prose(0, 3000, "fr")
    for lang in ("en", "de"):
        texts = [
            text for text, label in zip(sample.texts, sample.labels) if label == lang
        ]
        assert len("".join(texts).encode()) <= 10_000


def test_chunked_hashing_preserves_all_ngrams(monkeypatch):
    def count_ngrams() -> list[list]:
        hashes = hashing.character_ngrams(prose(1, 300, "fr"), range(2, 5))
        return [part.tolist() for part in hashing.bucket_counts(hashes, 16)]

    unchunked = count_ngrams()
    monkeypatch.setattr(hashing, "STRETCH_CHARACTERS", 97)
    assert (
        count_ngrams() == unchunked
        and sum(unchunked[1]) == 3 * len(prose(1, 300, "fr")) - 6
    )
