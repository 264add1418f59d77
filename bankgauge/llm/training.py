"""Size-bounded, deterministic sampling of labelled texts for training the classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    create_map,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from bankgauge.functions.windows import cumulative_frame
from bankgauge.llm.expressions import uniform
from bankgauge.session import checkpointed

MAX_LABELS = 1000

# Overhead added to each text's size, so that a byte limit also bounds the row count.
ROW_OVERHEAD_BYTES = 200

# A text counts as long if fewer than this many of its size fit in its label's byte budget.
MIN_TEXTS_PER_LABEL = 8


@dataclass(frozen=True)
class Sample:
    """Sampled texts, their labels, and the distinct text count per label in the full corpus."""

    texts: list[str]
    labels: list
    population: dict


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the id hashes to ``fold`` out of ``folds`` stable folds. False for null ids."""
    return (crc32(doc_id.cast("string")) % folds).eqNullSafe(fold)


def decode_utf8(text: bytes | None) -> str:
    """Decode UTF-8, replacing invalid bytes. Null becomes an empty string."""
    return (text or b"").decode("utf-8", "replace")


def sample_by_label(examples: DataFrame, sample_bytes: int, seed: int) -> Sample:
    """Sample up to ``sample_bytes`` of distinct, untruncated texts, with an equal budget per label.

    ``examples`` has ``text`` and ``label``; rows missing either are dropped. Texts are sampled by
    hash, so the result is independent of row order and partitioning.

    Texts larger than an eighth of a label's budget would dominate the sample, so they only use the
    space left by shorter ones. Every label is represented: if none of its texts fits the budget,
    its shortest is used. This is the only case in which the sample can exceed ``sample_bytes``.
    """
    label = col("label")
    size = col("size")
    draw = col("draw")
    with_size = examples.dropna(subset=["text", "label"]).select(
        label,
        col("text").cast("binary"),
        uniform(seed, "text").alias("draw"),
        (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
    )
    sizes = checkpointed(with_size.drop("text").distinct())
    per_label = sizes.groupBy(label).agg(
        F.count("*"), F.min(struct(size, draw))["draw"]
    )
    stats = per_label.orderBy(label).limit(MAX_LABELS + 1).collect()
    if len(stats) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} labels")
    if not stats:
        return Sample([], [], {})

    def map_label(mapping: dict) -> Column:
        return create_map(*[lit(item) for pair in mapping.items() for item in pair])[
            label
        ]

    budget = sample_bytes / len(stats)
    is_long = size * MIN_TEXTS_PER_LABEL > budget
    fits = size <= budget
    available = sizes.groupBy(label).agg(
        F.sum(when(~is_long, size)), count_if(is_long & fits)
    )
    # Downsample each label to about twice its budget, then fill the budget from those candidates.
    short_rates, long_rates = {}, {}
    for name, short_bytes, long_count in available.collect():
        short_rates[name] = 2 * budget / (short_bytes or 1)
        under_budget = (short_bytes or 0) < budget
        long_rates[name] = (
            2 * MIN_TEXTS_PER_LABEL / (long_count or 1) if under_budget else 0.0
        )
    sampling_rate = when(~is_long, map_label(short_rates)).when(
        fits, map_label(long_rates)
    )
    is_fallback = is_long & (
        draw == map_label({name: text_draw for name, _, text_draw in stats})
    )
    candidates = with_size.filter((draw < sampling_rate) | is_fallback).distinct()
    window = Window.partitionBy(label).orderBy(
        when(is_long, size).asc_nulls_first(), draw
    )
    sampled = candidates.withColumn(
        "filled", F.sum(size).over(cumulative_frame(window))
    ).filter(col("filled") <= greatest(lit(budget), size))
    rows = sorted(sampled.select(draw, label, "text").collect())
    population = {name: count for name, count, _ in stats}
    return Sample(
        [decode_utf8(row.text) for row in rows], [row.label for row in rows], population
    )
