"""Reconstruct linear dialogue threads from conversations by matching quoted text.

In email and forum threads, a message often doesn't reply to the previous one, and much of its text
is quoted. Quoted passages are hashed and joined to the original passages of earlier messages to
identify each message's parent. The quotations are then stripped, and the reply tree is split into
threads in which every message replies to the previous one.

Every passage is hashed, but only those matching a Bloom filter of the quoted ones are shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    format_string,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bankgauge.functions.windows import cumulative_frame
from bankgauge.llm.expressions import digest, null_safe_join_key
from bankgauge.llm.quotations import (
    QUOTE_HINT_PATTERN,
    parse_quote_levels,
    extract_unquoted_text,
    extract_passages,
)
from bankgauge.llm.screening import with_bloom_membership
from bankgauge.llm.training import decode_utf8
from bankgauge.operators.joins import salted_join
from bankgauge.operators.ordering import with_running_totals
from bankgauge.session import checkpointed

UNKNOWN_ROLE = "unknown"
MESSAGE_FORMAT = "<|%s|>\n%s<|end|>\n"
MESSAGES_PER_PART = 256

# Grouping key for a quotation: all passages that one message quotes at one nesting level.
QUOTATION_KEY = ["conversation", "message_no", "level", "outermost"]


def link_replies(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and link each one to the message it replies to.

    ``message_no`` numbers a conversation's messages from 1 in turn order, and ``content`` is the
    text without quotations. ``reply_to`` is the parent's number: the most-quoted earlier message at
    the shallowest level; otherwise the parent inferred from nested quotations in other messages;
    otherwise the previous message, with ``linked_by_quote`` false. The first reply to a message
    continues its ``thread`` at the next ``position``. Any other reply starts a new thread, which is
    identified by the number of its first message.

    A quoted passage counts towards every earlier message containing it as original text, weighted
    by its length divided by its number of sources. Ties go to the latest message, or to the
    earliest at nested levels, where the source must also precede the enclosing level's source.

    Rows are deduplicated on ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Null turns sort last, and ties are broken by a hash. Rows with a null ``conv_id`` form
    one conversation. Null text is treated as empty. Quotations with no source in the conversation
    are dropped without creating a link.
    """
    input_df = messages_df.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    keyed_df = input_df.withColumns(
        {
            "conversation": null_safe_join_key(col("conv_id")),
            "message": digest(
                *[null_safe_join_key(col(name)) for name in input_df.columns]
            ),
        }
    )
    message_keys_df = keyed_df.select(
        "conversation", "turn", "message", lit(1).alias("one")
    ).distinct()
    numbered_df = checkpointed(
        with_running_totals(
            message_keys_df,
            ["conversation"],
            [asc_nulls_last("turn"), "message"],
            ["one"],
        ).select("conversation", "message", col("running_one").alias("message_no"))
    )
    parents_df = checkpointed(
        _resolve_quoted_parents(*_extract_quotes_and_originals(keyed_df, numbered_df))
    )
    return (
        keyed_df.dropDuplicates(["message"])
        .join(
            _with_thread_positions(numbered_df, parents_df).drop("conversation"),
            "message",
        )
        .withColumn("content", _strip_quotations(col("text")))
        .select(
            *("conv_id", "turn", "role", "content", "message_no"),
            *("reply_to", "linked_by_quote", "thread", "position"),
        )
    )


def format_threads(
    linked_df: DataFrame,
    message_format: str = MESSAGE_FORMAT,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate each ``link_replies`` thread into ordered ``messages`` and training ``text``.

    Long threads are split across rows numbered by ``part``. ``branches_from`` is the parent's
    number for a row's first message. ``message_format`` takes the role and the content. Null roles
    are rendered as "unknown", and messages with empty content are omitted from the text.
    """
    message_struct = struct("message_no", "turn", "role", "content")
    part = floor(col("position") / messages_per_part).alias("part")
    threads_df = linked_df.groupBy("conv_id", "thread", part).agg(
        min_by("reply_to", "position").alias("branches_from"),
        count("*").alias("n_messages"),
        count_if("linked_by_quote").alias("n_quote_links"),
        sort_array(collect_list(message_struct)).alias("messages"),
    )

    def format_message(message: Column) -> Column:
        role = coalesce(message["role"], lit(UNKNOWN_ROLE))
        return when(
            message["content"] != "",
            format_string(message_format, role, message["content"]),
        )

    return threads_df.withColumn(
        "text", array_join(transform("messages", format_message), "")
    )


def _extract_quotes_and_originals(
    keyed_df: DataFrame, numbered_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the quoted passages, and the candidate originals with their ``source`` messages."""

    def explode_passages(df: DataFrame) -> DataFrame:
        passages_df = df.select(
            "conversation", "message", inline(_hash_passages(col("text")))
        )
        return passages_df.withColumn("passage", xxhash64("conversation", "hash"))

    def with_message_numbers(passages_df: DataFrame) -> DataFrame:
        distinct_df = passages_df.repartition("message").distinct()
        return distinct_df.join(numbered_df.drop("conversation"), "message").drop(
            "message"
        )

    quoting_df = keyed_df.filter(col("text").rlike(QUOTE_HINT_PATTERN))
    quotes_df = checkpointed(
        with_message_numbers(explode_passages(quoting_df).filter(col("level") > 0))
    )
    unquoted_df = with_bloom_membership(
        explode_passages(keyed_df).filter(col("level") == 0), quotes_df, "passage"
    )
    originals_df = with_message_numbers(
        unquoted_df.filter("listed").select("conversation", "message", "hash")
    )
    return quotes_df, checkpointed(
        originals_df.withColumnRenamed("message_no", "source")
    )


def _weight_quoted_passages(quotes_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the quoted passages that have an earlier source, each with its ``weight``.

    ``favourite`` is the source that wins a tie. ``ceiling`` is the cumulative weight of a passage
    and all more frequent passages in the same quotation.
    """
    passage_key = ["conversation", "hash"]
    source_stats_df = originals_df.groupBy(passage_key).agg(
        F.min("source").alias("first"), count("*").alias("authors")
    )
    # A message's quotations sort before its original text, so it is never its own latest source.
    passage_window = Window.partitionBy(passage_key).orderBy(
        "message_no", asc_nulls_first("source")
    )
    matched_df = (
        quotes_df.select(*passage_key, "message_no", "level", "length")
        .unionByName(
            originals_df.withColumn("message_no", col("source")),
            allowMissingColumns=True,
        )
        .withColumn("latest", F.max("source").over(cumulative_frame(passage_window)))
        .filter(col("source").isNull() & col("latest").isNotNull())
    )
    message_window = Window.partitionBy("conversation", "message_no")
    frequency_window = Window.partitionBy(QUOTATION_KEY).orderBy(
        desc("authors"), "length", "hash"
    )
    preferred_source = when(col("outermost"), col("latest")).otherwise(col("first"))
    return (
        salted_join(matched_df, source_stats_df, passage_key, spread_by="message_no")
        .withColumn("outermost", col("level") == F.min("level").over(message_window))
        .withColumn("weight", col("length") / col("authors"))
        .select(
            *(*QUOTATION_KEY, "hash", "weight"),
            preferred_source.alias("favourite"),
            F.sum("weight").over(cumulative_frame(frequency_window)).alias("ceiling"),
        )
    )


def _select_most_quoted_parent(
    weighted_df: DataFrame, originals_df: DataFrame
) -> DataFrame:
    """Select each quotation's ``parent``: the earlier message with the highest matched weight.

    A source of the rarest passage is scored first as a baseline. Messages matching only passages
    whose upper bound (``ceiling``) doesn't beat the baseline are pruned, so the sources of
    boilerplate phrases rarely need to be enumerated.
    """

    def build_rank_key(score: Column, source: Column) -> Column:
        tiebreaker = when(col("outermost"), source).otherwise(-source)
        return struct(
            F.round(score, 6).alias("evidence"),
            tiebreaker.alias("tie"),
            source.alias("source"),
        )

    def match_passages(candidates_df: DataFrame, passages_df: DataFrame) -> DataFrame:
        pairs_df = candidates_df.join(passages_df, QUOTATION_KEY)
        return pairs_df.join(originals_df, ["conversation", "hash", "source"], "semi")

    def score_candidates(matches_df: DataFrame) -> DataFrame:
        scores_df = matches_df.groupBy(*QUOTATION_KEY, "source").agg(
            F.sum("weight").alias("evidence")
        )
        return scores_df.select(
            *QUOTATION_KEY, build_rank_key(col("evidence"), col("source")).alias("rank")
        )

    initial_candidates_df = weighted_df.groupBy(QUOTATION_KEY).agg(
        max_by("favourite", "ceiling").alias("source")
    )
    baseline_df = checkpointed(
        score_candidates(match_passages(initial_candidates_df, weighted_df))
    )
    bounded_df = weighted_df.join(baseline_df, QUOTATION_KEY)
    can_beat_baseline = build_rank_key(col("ceiling"), col("favourite")) > col("rank")
    matches_df = salted_join(
        bounded_df.filter(can_beat_baseline),
        originals_df,
        ["conversation", "hash"],
        spread_by="message_no",
    ).filter(col("source") < col("message_no"))
    remaining_matches_df = match_passages(
        matches_df.select(*QUOTATION_KEY, "source").distinct(),
        bounded_df.filter(~can_beat_baseline),
    )
    return (
        baseline_df.unionByName(
            score_candidates(matches_df.unionByName(remaining_matches_df))
        )
        .groupBy(QUOTATION_KEY)
        .agg(F.max("rank")["source"].alias("parent"))
    )


def _resolve_quoted_parents(quotes_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return each message's ``parent``, where one can be inferred from quotations."""
    sources_df = _select_most_quoted_parent(
        checkpointed(_weight_quoted_passages(quotes_df, originals_df)), originals_df
    )
    # The source of each nested level is the parent of the enclosing level's source.
    level_window = Window.partitionBy("conversation", "message_no").orderBy("level")
    enclosing_source = lag("parent").over(level_window)
    candidate_links_df = sources_df.select(
        "conversation",
        coalesce(enclosing_source, "message_no").alias("child"),
        enclosing_source.isNull().alias("first_hand"),
        "parent",
    )
    return (
        candidate_links_df.filter(col("parent") < col("child"))
        .groupBy("conversation", col("child").alias("message_no"))
        .agg(F.max(struct("first_hand", "parent"))["parent"].alias("parent"))
    )


def _with_thread_positions(numbered_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Add ``reply_to``, ``linked_by_quote``, ``thread`` and ``position`` to numbered messages.

    Only quotations create branches, so a conversation absent from ``parents_df`` is one thread.
    """
    join_keys = ["conversation", "message_no"]
    message_index = col("message_no") - 1
    previous_message_no = nullif(message_index, lit(0))
    flagged_df = with_bloom_membership(numbered_df, parents_df, "conversation")
    replies_df = checkpointed(
        flagged_df.filter("listed")
        .join(parents_df, join_keys, "left")
        .select(
            *numbered_df.columns,
            coalesce("parent", previous_message_no).alias("reply_to"),
            col("parent").isNotNull().alias("linked_by_quote"),
        )
    )
    linear_df = flagged_df.filter(~col("listed")).select(
        *numbered_df.columns,
        previous_message_no.alias("reply_to"),
        lit(False).alias("linked_by_quote"),
        lit(1).cast("long").alias("thread"),
        message_index.alias("position"),
    )
    return replies_df.join(_resolve_threads(replies_df), join_keys).unionByName(
        linear_df
    )


def _resolve_threads(replies_df: DataFrame) -> DataFrame:
    """Compute each message's ``thread`` and ``position`` by pointer doubling.

    In each iteration, a message that hasn't reached its thread's root replaces its pointer with
    that of the ancestor it points to. No task needs to hold an entire conversation.
    """
    message_no = col("message_no")
    first_replies_df = replies_df.groupBy("conversation", "reply_to").agg(
        F.min(message_no).alias("message_no")
    )
    pointers_df = replies_df.select("conversation", message_no).join(
        first_replies_df, ["conversation", "message_no"], "left"
    )
    is_root = col("reply_to").isNull()
    state_df = pointers_df.select(
        "conversation",
        message_no,
        coalesce("reply_to", message_no).alias("thread"),
        (~is_root).cast("long").alias("position"),
        is_root.alias("arrived"),
    )
    while (state_df := checkpointed(state_df)).filter(~col("arrived")).count():
        ancestors_df = state_df.toDF(
            "conversation", "thread", "onward", "further", "then_arrived"
        )
        joined_df = state_df.filter(~col("arrived")).join(
            ancestors_df, ["conversation", "thread"]
        )
        distance = col("position") + col("further")
        state_df = state_df.filter("arrived").union(
            joined_df.select(
                "conversation", message_no, "onward", distance, "then_arrived"
            )
        )
    return state_df.drop("arrived")


def _hash_passages(text: Column) -> Column:
    passage_type = pa.struct(
        {"level": pa.int32(), "hash": pa.int64(), "length": pa.int32()}
    )

    @arrow_udf("array<struct<level int, hash long, length int>>")
    def hash_passages_udf(texts: pa.Array) -> pa.Array:
        passages = [
            extract_passages(parse_quote_levels(decode_utf8(value.as_py())))
            for value in texts
        ]
        return pa.array(passages, pa.list_(passage_type))

    return hash_passages_udf(text.cast("binary"))


def _strip_quotations(text: Column) -> Column:
    @arrow_udf("string")
    def strip_quotations_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_unquoted_text(parse_quote_levels(decode_utf8(value.as_py())))
                for value in texts
            ],
            pa.string(),
        )

    return strip_quotations_udf(text.cast("binary"))
