"""Detect benchmark contamination in documents, including items with changed numbers, names or units.

Items and documents are split into sliding windows. Each window is hashed twice, verbatim and as a
template (see ``templates``), and the two sides are joined on the hash. A template match only counts
if its slot values are consistent: wherever the item repeats a value, the document must repeat its
own, and distinct names must stay distinct. Consecutive matches are merged into spans, and a span
that is long enough is reported as a leak.

The corpus is prefiltered on hashes alone. Only texts with a hit go through full matching.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    forall,
    greatest,
    inline,
    least,
    lit,
    mode,
    nvl2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bankgauge.functions.windows import preceding_frame, cumulative_frame
from bankgauge.llm import templates
from bankgauge.llm.expressions import digest
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.llm.screening import with_bloom_membership, sparse_join
from bankgauge.session import checkpointed


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection. Matching always ignores case, punctuation and line breaks.

    Windows have ``window`` words. A shorter item is a single window, and items with fewer than
    ``shortest_item`` words are skipped as too generic. A template window with fewer than
    ``fewest_fixed`` non-slot words would match any table of numbers, so it only counts when aligned
    with a window of the same item that meets the minimum. A span may contain gaps of up to
    ``longest_gap`` unmatched words. It is a leak once it matches ``leak_words`` words, or
    ``leak_share`` of its item.

    In scripts without spaces a clause is matched as one word, but its length for ``shortest_item``
    is estimated from its letter count.
    """

    window: int = 8
    shortest_item: int = 5
    fewest_fixed: int = 3
    longest_gap: int = 3
    leak_words: int = 13
    leak_share: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``leaked_words`` and ``leaks`` columns to every document.

    Each leak has zero-based ``start`` and ``stop`` word offsets, the ``item_id``, the ``matched``
    word count and a ``reparameterised`` flag. ``docs`` needs ``doc_id`` and ``text``; ``benchmark``
    needs ``item_id`` and ``text``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows
    each get a result. Ids may be null. A window shared by several items counts if it matches any of
    them. Attribution prefers a verbatim match, then the shortest item, then the smallest id.
    """
    docs_with_leaks = _with_leaks(docs, benchmark, config)
    leaks = coalesce("leaks", array())
    leaked_words = aggregate(
        leaks, lit(0).cast("long"), lambda acc, leak: acc + leak["matched"]
    )
    flagged = docs_with_leaks.select(
        "row",
        col("leaks").isNotNull().alias("contaminated"),
        leaked_words.alias("leaked_words"),
        leaks.alias("leaks"),
    )
    return unpack_row(flagged, "contaminated", "leaked_words", "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that ``find_leaks`` would not flag, with their original columns."""
    return unpack_row(
        _with_leaks(docs, benchmark, config).filter(col("leaks").isNull())
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows = checkpointed(_build_item_windows(benchmark, config))
    index = checkpointed(_build_window_index(item_windows))
    distinctive_index = index.filter("telling")
    window_types = index.select("width", "telling").distinct().collect()
    widths = sorted({row.width for row in window_types})
    texts = pack_row(
        docs, doc_id=col("doc_id"), text=col("text"), digest=digest("text")
    )

    def build_doc_windows(df: DataFrame) -> DataFrame:
        width = explode(lit(widths).cast("array<int>"))
        return _hash_windows(_tokenise(df).withColumn("width", width))

    hashes = build_doc_windows(texts).select("doc_id", "digest", "hash")
    hits = sparse_join(
        hashes, distinctive_index.select("hash").distinct(), "hash", "doc_id", "semi"
    )
    candidate_digests = checkpointed(hits.select("digest").distinct())
    flagged = with_bloom_membership(
        texts.select("digest", "text"), candidate_digests, "digest"
    )
    candidate_texts = flagged.filter("listed").dropDuplicates(["digest"])

    doc_windows = build_doc_windows(candidate_texts).select(
        "digest", "start", "hash", "values"
    )
    matches = sparse_join(doc_windows, distinctive_index, "hash", "digest")
    if not all(row.telling for row in window_types):
        matches = _extend_matches(
            checkpointed(matches), doc_windows, index.filter(~col("telling"))
        )
    leaks = _merge_leak_spans(
        _filter_consistent_matches(matches.repartition("digest"), item_windows), config
    )
    return sparse_join(texts.drop("text"), leaks, "digest", "doc_id", "left")


def _tokenise(texts: DataFrame) -> DataFrame:
    """Add the parallel token arrays ``words`` and ``template``."""
    spaced = col("spaced")
    token_arrays = struct(
        templates.words(spaced).alias("words"),
        templates.template(spaced).alias("template"),
    )
    # The generator blocks pushdown of later filters and projections, which would tokenise again.
    return texts.withColumn("spaced", templates.spaced(col("text"))).select(
        *texts.columns, inline(array(token_arrays))
    )


def _hash_windows(texts: DataFrame) -> DataFrame:
    """Emit two rows per window of ``width`` words: its verbatim ``hash`` and its template hash."""
    start, width = col("start"), col("width")
    last_start = size("words") - width
    windows = (
        texts.filter(last_start >= 0)
        .withColumn("as_template", explode(lit([False, True])))
        .withColumn("start", explode(sequence(lit(0), last_start)))
    )
    tokens = when(col("as_template"), col("template")).otherwise(col("words"))
    return windows.withColumns(
        {
            "tokens": F.slice(tokens, start + 1, width),
            "values": F.slice("words", start + 1, width),
        }
    ).withColumn("hash", xxhash64("as_template", "tokens"))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the benchmark windows, each with its item, the item's ``form`` and its own ``slots``.

    Within an item, slots with the same value share a ``variable``. Items share a form if they have
    the same template and repeat values at the same positions. ``telling`` flags distinctive
    windows: those that are verbatim, or have enough fixed words to count on their own.
    """
    n_words = size("words")
    is_long_enough = templates.estimate_word_count(col("words")) >= config.shortest_item
    items = _tokenise(benchmark.select("item_id", "text")).filter(is_long_enough)
    token_pairs = arrays_zip("template", "words")
    variables = transform(
        token_pairs,
        lambda pair: when(
            templates.is_slot(pair["template"]), array_position(token_pairs, pair)
        ),
    )
    items_with_form = items.withColumn("variables", variables).withColumns(
        {
            "form": xxhash64("template", "variables"),
            "width": least(n_words, lit(config.window)),
        }
    )
    token_info = transform(
        "tokens",
        lambda token, offset: struct(
            offset.alias("at"),
            token.alias("kind"),
            col("variables")[col("start") + offset].alias("variable"),
        ),
    )
    windows = _hash_windows(items_with_form).select(
        *("hash", "as_template", "width", "values", "form", "item_id"),
        n_words.alias("item_words"),
        col("start").alias("item_start"),
        F.filter(token_info, lambda token: templates.is_slot(token["kind"])).alias(
            "slots"
        ),
    )
    is_verbatim = ~col("as_template")
    n_slots = size("slots")
    is_distinctive = is_verbatim | (n_slots <= col("width") - config.fewest_fixed)
    # A template window without slots is redundant, except to anchor non-distinctive windows.
    by_item = Window.partitionBy("form", "item_id", "as_template")
    is_mixed = bool_or(is_distinctive).over(by_item) & bool_or(~is_distinctive).over(
        by_item
    )
    is_needed = is_verbatim | (is_distinctive & (n_slots > 0)) | is_mixed
    return windows.withColumns({"telling": is_distinctive, "needed": is_needed}).filter(
        "needed"
    )


def _build_window_index(item_windows: DataFrame) -> DataFrame:
    """Deduplicate verbatim windows by hash, and template windows by hash, form and position."""
    position = when(col("as_template"), struct("form", "item_start")).alias("place")
    entry = struct(
        "item_words",
        "item_id",
        "form",
        "item_start",
        "width",
        "as_template",
        "telling",
        "slots",
    )
    return (
        item_windows.groupBy("hash", position)
        .agg(F.min(entry).alias("entry"))
        .select("hash", "entry.*")
    )


def _extend_matches(
    matches: DataFrame, windows: DataFrame, generic_index: DataFrame
) -> DataFrame:
    """Add matches of non-distinctive windows that align with an existing match of the same form."""
    shift = col("start") - col("item_start")
    alignments = matches.filter("as_template").select(
        "digest", "form", shift.alias("shift")
    )
    expected = (
        sparse_join(alignments.distinct(), generic_index, "form", "digest")
        .withColumn("start", col("shift") + col("item_start"))
        .drop("shift")
    )
    observed = sparse_join(
        windows, generic_index.select("hash").distinct(), "hash", "digest", "semi"
    )
    return matches.unionByName(observed.join(expected, ["digest", "start", "hash"]))


def _filter_consistent_matches(
    matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Keep the matched windows in which, for some item, no changed slot conflicts with another slot.

    Slots are compared within one alignment of form and text, so a text may contain several variants.
    Only windows with conflicts are checked against the form's individual items, one of which must
    have the same values in the conflicting slots.
    """
    slots = matches.withColumn("slot", explode_outer("slots")).select(
        *matches.drop("slots", "values").columns,
        (col("start") - col("item_start")).alias("shift"),
        "slot.*",
        col("values")[col("slot.at")].alias("found"),
    )

    def varies_within(value_col: str, group_col: str) -> Column:
        by_group = Window.partitionBy("digest", "form", "shift", "kind", group_col)
        return F.min(value_col).over(by_group) != F.max(value_col).over(by_group)

    def hash_slot_value(offset: Column, value: Column) -> Column:
        return when(
            offset.isNotNull(), xxhash64("form", "item_start", offset, value)
        ).alias("filling")

    name_collision = (col("kind") == templates.NAME) & varies_within(
        "variable", "found"
    )
    conflict = when(
        varies_within("found", "variable") | name_collision, struct("at", "found")
    )
    first_conflict = array_min("at_odds")
    checked_matches = (
        slots.withColumn("at_odds", conflict)
        .groupBy(*matches.drop("slots", "values").columns)
        .agg(collect_list("at_odds").alias("at_odds"))
        .select("*", hash_slot_value(first_conflict["at"], first_conflict["found"]))
    )
    original_values = (
        item_windows.withColumn("at", explode("slots.at"))
        .groupBy(hash_slot_value(col("at"), col("values")[col("at")]), "values")
        .agg(F.min("item_id").alias("original_id"))
    )
    valid_matches = (
        sparse_join(checked_matches, original_values, "filling", "digest", "left")
        .filter(
            forall("at_odds", lambda slot: slot["found"] == col("values")[slot["at"]])
        )
        .withColumn("item_id", nvl2("filling", "original_id", "item_id"))
    )
    # An unchanged window also has a verbatim match, which sorts first.
    best_match = F.min(
        struct(col("as_template").alias("changed"), "item_words", "item_id")
    )
    return valid_matches.groupBy("digest", "start", "width").agg(
        best_match["changed"].alias("changed"),
        best_match["item_id"].alias("item_id"),
        F.min("item_words").alias("item_words"),
        bool_or("telling").alias("telling"),
    )


def _merge_leak_spans(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Merge each text's consecutive windows into spans and keep those meeting the leak threshold."""
    start = col("start")
    stop = col("start") + col("width")
    by_position = Window.partitionBy("digest").orderBy("start", "width")
    prev_max_stop = F.max(stop).over(preceding_frame(by_position))
    windows_with_span = windows.withColumns(
        {
            "opens": coalesce(start - prev_max_stop > config.longest_gap, lit(True)),
            "new_words": greatest(stop - greatest(start, prev_max_stop), lit(0)),
        }
    ).withColumn("passage", count_if("opens").over(cumulative_frame(by_position)))
    spans = windows_with_span.groupBy("digest", "passage").agg(
        F.min(start).alias("start"),
        F.max(stop).alias("stop"),
        mode("item_id", deterministic=True).alias("item_id"),
        F.sum("new_words").alias("matched"),
        bool_or("changed").alias("reparameterised"),
        F.min("item_words").alias("item_words"),
        bool_or("telling").alias("telling"),
    )
    min_matched = least(lit(config.leak_words), col("item_words") * config.leak_share)
    leak = struct("start", "stop", "item_id", "matched", "reparameterised")
    return (
        spans.filter(col("telling") & (col("matched") >= min_matched))
        .groupBy("digest")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
