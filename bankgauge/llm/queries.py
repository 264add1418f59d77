"""Queries that run each corpus operator on a full input table with production settings."""

from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from bankgauge.llm import (
    chat_threads,
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    quality,
    sharding,
    url_filter,
)
from bankgauge.llm.frames import read_table
from bankgauge.llm.partenum import Similarity
from bankgauge.llm.training import in_fold
from bankgauge.session import new_shared_path

SQL_FOLDER = Path(__file__).parent / "sql"

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), folds=3, fold=1)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shard_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest with checksums.

    Shards are balanced by row count, as recorded in ``law``. Changing the shard count reassigns
    all rows, so there is no incremental resharding target and ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, output or new_shared_path(spark), NUM_SHARDS
    ).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_words, "source", "copies"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity of four-word shingles and count their links."""
    docs = read_table(spark, data_dir, "documents")
    clustered = jaccard_join.link_similar_texts(docs, Similarity(4, Fraction(85, 100)))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at 0.93 cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clustered = embedding_dedup.link_similar_vectors(embeddings, threshold=0.93)
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), folds=4, fold=2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training as linear threads with quoted text removed."""
    messages = read_table(spark, data_dir, "conversations")
    return chat_threads.format_threads(chat_threads.link_replies(messages))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as written or with other values, and where."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = decontamination.find_leaks(docs, benchmark)
    return leaks.select("doc_id", "contaminated", "leaked_words", "leaks")
