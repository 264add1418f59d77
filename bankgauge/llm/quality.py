"""A quality classifier on learned subword embeddings (after Joulin et al., 2017).

A text is a bag of hashed words, word bigrams and character n-grams. Each hash bucket has a learned
embedding, the text embedding is their mean, and a softmax layer converts it to class
probabilities. The model is trained by stochastic gradient descent on a bounded sample. Scoring is
a single pass over the full texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from bankgauge.llm.expressions import uniform
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.llm.hashing import (
    bucket_counts,
    character_ngrams,
    ngram_hashes,
    word_hashes,
)
from bankgauge.llm.training import Sample, decode_utf8, sample_by_label

LABELS = (0, 1)
CHAR_NGRAM_ORDERS = range(2, 5)

# Replaces a word equal to the previous one; unigrams and bigrams can't capture generic repetition.
REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses at most ``most_labels`` labelled ids and samples up to ``sample_bytes`` of their
    texts, split evenly by label. The model has 2^``bucket_bits`` embeddings of size ``dimensions``.

    Texts larger than an eighth of a label's byte budget only use the space left by shorter ones.
    If none of a label's texts fits, its shortest is used, even if that exceeds ``sample_bytes``.
    """

    most_labels: int = 50_000
    sample_bytes: int = 6 * 1024 * 1024
    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 8
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over the mean-pooled embeddings."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text has label 1."""
        buckets, freqs = _bag_of_features(text, len(self.vectors).bit_length() - 1)
        pooled = freqs @ self.vectors.take(buckets, axis=0)
        return _softmax(pooled @ self.weights + self.bias)[1]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Labels other than 0 and 1 are ignored, as are null ids and texts. An id with both labels is an
    example of both classes. With no training examples, every text scores 0.5.
    """
    label = col("quality").cast("int").alias("label")
    valid_labels = (
        labels.filter(col("quality").isin(*LABELS)).select("doc_id", label).distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(uniform(config.seed, "doc_id"), "doc_id", "label")
        .limit(config.most_labels)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return _fit_sgd(sample_by_label(examples, config.sample_bytes, config.seed), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Scoring uses only ``text``, without truncation. Null text is treated as empty.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scorer = QualityModel(**broadcast_params.value)
        return pa.array(
            [scorer.score(decode_utf8(text.as_py())) for text in texts], pa.float64()
        )

    scored = pack_row(docs, score=score(col("text").cast("binary")))
    return unpack_row(
        scored.withColumn("predicted", (col("score") >= 0.5).cast("int")),
        "score",
        "predicted",
    )


def _bag_of_features(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the text's features and their relative frequencies."""
    buckets, counts = bucket_counts(_hash_features(text), bucket_bits)
    return buckets, counts / counts.sum()


def _hash_features(text: str) -> Iterator[np.ndarray]:
    words = word_hashes(text.encode().split())
    words[1:][words[1:] == words[:-1]] = REPEAT_MARKER
    char_ngrams = character_ngrams(f" {text} ", CHAR_NGRAM_ORDERS)
    yield np.concatenate([words, ngram_hashes(words, 2), next(char_ngrams)])
    yield from char_ngrams


def _fit_sgd(sample: Sample, config: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy by per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(0, 1, (config.dimensions, len(LABELS))).astype(np.float32)
    bias = np.zeros(len(LABELS))
    features = [_bag_of_features(text, config.bucket_bits) for text in sample.texts]

    indices = np.concatenate(
        [rng.permutation(len(features)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(indices):
        lr = config.learning_rate * (1 - step / len(indices))
        buckets, freqs = features[index]
        embeddings = vectors.take(buckets, axis=0)
        pooled = freqs @ embeddings
        error = _softmax(pooled @ weights + bias).astype(np.float32)
        error[sample.labels[index]] -= 1
        # Scale the update so the pooled embedding moves equally for long and short texts.
        vectors[buckets] = embeddings - np.outer(
            freqs / (freqs @ freqs), lr * (weights @ error)
        )
        weights -= lr * np.outer(pooled, error)
        bias -= lr * error

    # Sampling balances the classes, so adjust the bias to restore the true class priors.
    inverse_sampling_rates = [
        (sample.population.get(label, 0) + 1) / (sample.labels.count(label) + 1)
        for label in LABELS
    ]
    return QualityModel(vectors, weights, bias + np.log(inverse_sampling_rates))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
