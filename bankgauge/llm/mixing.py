"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, and each source gets a target based on its weight. Its sampling
rate is the target divided by its size. A document is emitted floor(rate) times, plus once more if
its hash falls below the rate's fractional part. Rates are joined onto the documents, so the
documents themselves are never grouped by source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bankgauge.llm.expressions import null_safe_join_key, uniform, word_count
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.operators.joins import broadcast_or_salted_join
from bankgauge.operators.ordering import with_row_number
from bankgauge.session import checkpointed


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for the mix.

    ``share`` is the output size as a multiple of the corpus size. Each source's target is capped at
    ``most_repeats`` times its size, and the excess is redistributed to the others by weight.

    Sampling variance can leave a source with few documents far from its target, so ``draws`` hash
    seeds are tried and each source uses the closest. With ``draws=1``, the first is always used.
    """

    share: float = 1.0
    most_repeats: int = 3
    seed: int = 0
    draws: int = 32


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources, sorted by code point with nulls last."""
    sources_df = checkpointed(docs.select("source").distinct())
    ranked_df = with_row_number(sources_df, [asc_nulls_last("source")], "rank")
    weights = lit([float(weight) for weight in cycle])
    return ranked_df.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies`` to emit.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights_df`` has ``source`` and ``weight``.
    A null source is treated like any other, and a null text has no words. A source without words or
    without a positive, finite weight has a target of 0 and no copies. Multiple weights for a source
    are summed. Rows with the same id and text are each counted and get the same number of copies.
    """
    return unpack_row(
        _build_mix_plan(docs, weights_df, config),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, emitting each document unchanged as many times as ``plan_mix`` sets."""
    repeated = explode(array_repeat(lit(True), col("copies")))
    return unpack_row(_build_mix_plan(docs, weights_df, config).select("row", repeated))


def _build_mix_plan(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    packed_df = pack_row(
        docs,
        source=null_safe_join_key(col("source")),
        ticket=xxhash64("doc_id", "text"),
        size=word_count(col("text")),
    )
    sizes_df = checkpointed(packed_df.drop("row"))
    rates_df = _with_best_draw(
        _compute_source_targets(sizes_df, weights_df, config), sizes_df, config
    )
    joined_df = broadcast_or_salted_join(
        packed_df, rates_df, ["source"], spread_by="ticket"
    )
    return joined_df.withColumn("copies", _copy_count(config))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target word count and sampling rate."""
    weight = col("weight").cast("double")
    source_size = col("source_size")
    valid_weights_df = (
        weights_df.filter((weight > 0) & (weight < float("inf")))
        .groupBy(null_safe_join_key(col("source")).alias("source"))
        .agg(F.sum(weight).alias("weight"))
    )
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = checkpointed(
        totals_df.join(valid_weights_df, "source", "left").fillna({"weight": 0.0})
    )
    budget = config.share * (sources_df.agg(F.sum(source_size)).first()[0] or 0)
    cap = source_size * config.most_repeats
    target = least(cap, weight * _words_per_unit_weight(sources_df, cap, budget))
    rate = coalesce(try_divide(target, source_size), lit(0.0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _words_per_unit_weight(sources_df: DataFrame, cap: Column, budget: float) -> float:
    """Compute words per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= level:
            return level
        level = (budget - capped_words) / uncapped_weight


def _with_best_draw(
    targets_df: DataFrame, sizes_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``draw`` that brings each source's sampled word count closest to its target."""
    trials_df = broadcast_or_salted_join(
        sizes_df, targets_df, ["source"], spread_by="ticket"
    ).withColumn("draw", explode(sequence(lit(1), lit(config.draws))))
    totals_df = trials_df.groupBy(*targets_df.columns, "draw").agg(
        F.sum(col("size") * _copy_count(config)).alias("taken")
    )
    best_trial = F.min(struct(F.abs(col("taken") - col("target")), "draw"))
    return totals_df.groupBy(*targets_df.columns).agg(best_trial["draw"].alias("draw"))


def _copy_count(config: MixConfig) -> Column:
    base_copies = floor("rate")
    has_extra_copy = uniform(config.seed, "draw", "ticket") < col("rate") - base_copies
    return (base_copies + has_extra_copy.cast("int")).cast("int")
