"""Tests for quote-based conversation threading. All chat turns are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bankgauge.llm.chat_threads import format_threads, link_replies
from bankgauge.llm.quotations import (
    QUOTE_HINT_PATTERN,
    parse_quote_levels,
    extract_unquoted_text,
    extract_passages,
)
from tests.compare import values
from tests.llm.corpus import prose, table

FORUM_POSTS = [
    "Which kettle should I buy? Mine leaks at the lid.",
    "Take the steel one. It lasts for years.",
    "Ann wrote:\n> WHICH kettle should I\n> buy? Mine leaks\n> at the lid.\n\nMend the lid!",
    "> > Which kettle should I buy?\n> Take the steel one.\nSteel gets too hot.",
    "Wear a glove.",
    "[quote=Cy]Mend the lid[/quote] With what?\n> Never said by anyone.\nGlue?",
]


def conversation(conv_id: int, texts: list[str | None]) -> list[tuple]:
    return [(conv_id, 10 * turn, "user", text) for turn, text in enumerate(texts)]


@pytest.mark.parametrize(
    "text, own",
    [
        ("a > b\n\nc", "a > b\n\nc"),
        ("> quoted\r\nfirst\r\n>> deeper\r\n\r\nsecond\r\n", "first\n\nsecond"),
        ("Am Montag schrieb Ann:\n\n> zitiert\nAntwort", "Antwort"),
        ("Ann wrote:\nno quotation follows", "Ann wrote:\nno quotation follows"),
        ("[QUOTE][quote=Ann]deep[/quote]\nshallow[/quote]mine[/quote]", "mine"),
        ("```\n>>> 1 + 1\n```\n> quoted", "```\n>>> 1 + 1\n```"),
        ("> nothing of my own", ""),
    ],
)
def test_extracts_unquoted_text(text, own):
    assert extract_unquoted_text(parse_quote_levels(text)) == own


@given(
    st.lists(
        st.sampled_from([*"> \t\r\na", "[quote]", "[QUOTE=Ann]", "[/quote]", "```"])
    )
)
def test_quote_hint_pattern_has_no_false_negatives(fragments):
    text = "".join(fragments)
    assert re.search(QUOTE_HINT_PATTERN, text) or not any(
        level for level, _ in parse_quote_levels(text)
    )


def test_groups_replies_into_threads_by_quoted_text():
    rows = conversation(1, FORUM_POSTS) * 2 + conversation(2, FORUM_POSTS[3:])
    linked_df = link_replies(table("conversations", rows))
    columns = ("message_no", "reply_to", "linked_by_quote", "thread", "position")
    assert values(linked_df.filter("conv_id = 1"), *columns) == [
        (1, None, False, 1, 0),
        (2, 1, True, 1, 1),
        (3, 1, True, 3, 0),
        (4, 2, True, 1, 2),
        (5, 4, False, 1, 3),
        (6, 3, True, 3, 1),
    ]
    assert values(linked_df.filter("conv_id = 2"), *columns) == [
        (1, None, False, 1, 0),
        (2, 1, False, 1, 1),
        (3, 2, False, 1, 2),
    ]
    assert values(
        format_threads(linked_df).filter("thread = 3"), "branches_from", "text"
    ) == [(1, "<|user|>\nMend the lid!<|end|>\n<|user|>\nWith what?\n\nGlue?<|end|>\n")]


def test_infers_parent_of_message_without_quotes_from_nested_quotes():
    texts = [
        "Thanks. Is it raining?",
        "Thanks. Who has my pen?",
        "It pours.",
        ">> Is it raining?\n> It pours.\nOh no.",
        "> Thanks. Who has my pen?\nI do.",
    ]
    linked_df = link_replies(table("conversations", conversation(1, texts)))
    assert [parent for _, parent in values(linked_df, "turn", "reply_to")] == [
        None,
        1,
        1,
        3,
        2,
    ]


def quote_text(text: str) -> str:
    return re.sub("(?m)^", "> ", text)


def test_repeated_passage_scores_every_message_that_contains_it():
    lines = [f"{prose(i, 6)}." for i in range(11)]
    draft = "\n".join(lines[:10])
    revised = "\n".join([*lines[:9], lines[10]])
    drafts = [
        draft,
        "Change the end.",
        revised,
        "Any news?",
        quote_text(revised),
        quote_text(draft),
    ]
    repeated_question = [
        "Rain?",
        "Hello.",
        "It pours.",
        "Rain?",
        ">> Rain?\n> It pours.",
        "> Rain?",
    ]
    rows = conversation(1, drafts) + conversation(2, repeated_question)
    actual = values(
        link_replies(table("conversations", rows)), "conv_id", "turn", "reply_to"
    )
    assert [parent for *_, parent in actual] == [
        None,
        1,
        2,
        3,
        3,
        1,
        None,
        1,
        1,
        3,
        3,
        4,
    ]


def test_boilerplate_reply_links_match_brute_force_scoring():
    rng = random.Random(1)
    lines = [f"{prose(i, 4)}." for i in range(9)]
    bodies, quotes = (
        ["\n".join(rng.sample(lines, rng.randint(1, 5))) for _ in range(120)]
        for _ in "ab"
    )
    body_passages = [set(extract_passages(parse_quote_levels(text))) for text in bodies]
    frequency = Counter(passage for passages in body_passages for passage in passages)

    def find_expected_parent(turn: int) -> int | None:
        quoted = set(extract_passages(parse_quote_levels(quotes[turn])))
        scores = [
            (
                round(
                    sum(
                        passage[2] / frequency[passage] for passage in quoted & passages
                    ),
                    6,
                ),
                message_no,
            )
            for message_no, passages in enumerate(body_passages[:turn], 1)
        ]
        return max(scores)[1] if scores else None

    texts = [f"{quote_text(quote)}\n{body}" for quote, body in zip(quotes, bodies)]
    linked_df = link_replies(table("conversations", conversation(1, texts)))
    actual = [parent for _, parent in values(linked_df, "turn", "reply_to")]
    assert actual == [find_expected_parent(turn) for turn in range(120)]


def test_splits_long_interleaved_dialogues_into_complete_threads():
    bodies = [prose(turn, 8) for turn in range(90)]
    texts = [
        bodies[0],
        *[f"> {bodies[max(turn - 2, 0)]}\n{bodies[turn]}" for turn in range(1, 90)],
    ]
    linked_df = link_replies(
        table("conversations", conversation(1, texts)).repartition(5)
    )
    parts = (
        format_threads(linked_df, messages_per_part=20)
        .orderBy("thread", "part")
        .collect()
    )
    assert [part.n_messages for part in parts] == [20, 20, 6, 20, 20, 4]
    contents = [message.content for part in parts for message in part.messages]
    assert contents == [bodies[0], *bodies[1::2], *bodies[2::2]]


def test_handles_nulls_tied_turns_and_duplicates():
    rows = [
        *[(1, 0, "user", "Hello")] * 2,
        *[
            (1, None, None, "Late"),
            (1, 1, "assistant", None),
            (None, 0, "user", "Lost"),
        ],
        *[(2, 0, "user", "Same"), (2, 0, "assistant", "Same")],
    ]
    threads_df = format_threads(link_replies(table("conversations", rows)), "%s: %s;")
    actual = values(threads_df, "conv_id", "n_messages", "text")
    assert actual[:2] == [
        (None, 1, "user: Lost;"),
        (1, 3, "user: Hello;unknown: Late;"),
    ]
    assert actual[2][:2] == (2, 2)


def test_empty_input_returns_no_threads():
    assert format_threads(link_replies(table("conversations", []))).count() == 0
