"""Hierarchical language identification: predict the family, then the language within it.

Each text is vectorised as hashed character n-grams of its letters. One-vs-rest linear support
vector machines (SVMs) select the family. Within that family, one-vs-one SVMs vote on each pair of
languages, and the language with the most votes is predicted. The classifiers are trained on a
bounded sample; prediction is a single pass over the full texts.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.llm.hashing import bucket_counts, character_ngrams
from bankgauge.llm.svm import SparseVector, fit_svm
from bankgauge.llm.training import Sample, decode_utf8, sample_by_label

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code. Any other language is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

CHAR_NGRAM_ORDERS = range(1, 5)
NON_LETTERS = (string.digits + string.punctuation).encode()
NON_LETTERS_TO_SPACES = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))

# Log-odds per unit of SVM margin: a margin of 1 maps to a probability of 99.8%.
SCORE_SCALE = 6.0

# A text split evenly between two families scores about 0.5, so it passes this threshold.
MIN_SCORE = 0.3

MAX_MODEL_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. The ``sample_bytes`` budget is split equally between languages.

    Each classifier has 2^``bucket_bits`` weights. A higher ``cost`` penalises training errors more.

    Texts larger than an eighth of a language's budget only fill the space left by shorter ones. If
    none of a language's texts fit, its shortest is used, even if that exceeds ``sample_bytes``.
    """

    sample_bytes: int = 6 * 1024 * 1024
    bucket_bits: int = 17
    cost: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, with one weight column per family and per language pair within it."""

    members: list[list[str]]
    family_weights: np.ndarray
    duel_weights: list[np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and its score: P(family) times its lowest pairwise probability."""
        if not self.members or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = _vectorise_text(
            text, len(self.family_weights).bit_length() - 1
        )
        margins = (values @ self.family_weights.take(indices, axis=0)).astype(float)
        family = margins.argmax()
        family_prob = 1 / np.exp(SCORE_SCALE / 2 * (margins - margins[family])).sum()

        languages = self.members[family]
        lang_margins: list[list[float]] = [[] for _ in languages]
        pair_margins = (
            values @ self.duel_weights[family].take(indices, axis=0)
        ).tolist()
        for (i, j), margin in zip(combinations(range(len(languages)), 2), pair_margins):
            lang_margins[i].append(margin)
            lang_margins[j].append(-margin)
        rank_keys = [
            (sum(m > 0 for m in row), min(row, default=np.inf)) for row in lang_margins
        ]
        best = rank_keys.index(max(rank_keys))
        return languages[best], family_prob / (
            1 + np.exp(-SCORE_SCALE * rank_keys[best][1])
        )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or letters."""
    examples_df = docs.filter(
        col("text").rlike(r"\p{L}") & (col("lang") != UNDETERMINED)
    )
    labelled_df = examples_df.select("text", col("lang").alias("label"))
    return _fit(
        sample_by_label(labelled_df, config.sample_bytes, config.seed), config, families
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on the untruncated ``text``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first.
    """
    return unpack_row(_predict_languages(docs, model), "lang_pred", "score")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents, unchanged, whose identified language scores at least ``min_score``.

    A model with no languages can't score texts, so only those without letters are dropped.
    """
    if not model.members:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return unpack_row(_predict_languages(docs, model).filter(is_identified))


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [local_model.predict(decode_utf8(t.as_py())) for t in texts], result_type
        )

    return pack_row(docs, answer=predict(col("text").cast("binary"))).select(
        "row", "answer.*"
    )


def _vectorise_text(text: str, bits: int) -> SparseVector:
    """Return a unit vector of square-rooted n-gram frequencies, which dampens repeated words."""
    letters = b" ".join(
        text.lower().encode().translate(NON_LETTERS_TO_SPACES).split()
    ).decode()
    indices, counts = bucket_counts(
        character_ngrams(f" {letters} ", CHAR_NGRAM_ORDERS), bits
    )
    return indices, np.sqrt(counts / counts.sum())


def _fit(
    sample: Sample, config: TrainingConfig, families: Mapping[str, tuple[str, ...]]
) -> LanguageModel:
    family_by_language = {
        lang: family for family, group in families.items() for lang in group
    }
    languages_by_family: dict[str, list[str]] = {}
    for lang in sorted(set(sample.labels)):
        languages_by_family.setdefault(family_by_language.get(lang, lang), []).append(
            lang
        )
    members = list(languages_by_family.values())

    n_features = 1 << config.bucket_bits
    n_classifiers = sum(1 + len(group) * (len(group) - 1) // 2 for group in members)
    if n_classifiers * n_features * np.float32().itemsize > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_classifiers} machines are too many to broadcast; lower bucket_bits"
        )
    vectors = [_vectorise_text(text, config.bucket_bits) for text in sample.texts]

    def fit_classifiers(label_splits: list[tuple[set[str], set[str]]]) -> np.ndarray:
        weights = np.zeros((n_features, len(label_splits)), np.float32)
        for column, split in enumerate(label_splits):
            positives, negatives = (
                [
                    vector
                    for vector, label in zip(vectors, sample.labels)
                    if label in class_labels
                ]
                for class_labels in split
            )
            weights[:, column] = fit_svm(
                positives, negatives, n_features, config.cost, config.seed
            )
        return weights

    return LanguageModel(
        members,
        fit_classifiers(
            [(set(group), set(sample.labels) - set(group)) for group in members]
        ),
        [
            fit_classifiers([({a}, {b}) for a, b in combinations(group, 2)])
            for group in members
        ],
    )
