"""Build shuffled training shards from raw documents.

Each stage consumes the output of the previous one. Its result is written as Parquet to the
cluster's shared folder and read back, so losing an executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py --input /data/corpus --output /data/shards
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bankgauge.llm import decontamination, jaccard_join, language_id, mixing, sharding
from bankgauge.llm.frames import read_table, materialise
from bankgauge.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from bankgauge.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus and drop texts with no letters or no known language."""
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles and keep each cluster's lowest id."""
    return jaccard_join.drop_similar_texts(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold a benchmark item, as written or with other values."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the words."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and assign each row a ``shard`` and a ``slot`` within it."""
    return sharding.shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    sharded = run(build_session(), args.input).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
