"""Tests for benchmark leak detection. All questions and documents are synthetic."""

import pytest
from pyspark.sql.functions import lit

from bankgauge.llm import templates
from bankgauge.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import values
from tests.llm.corpus import column, make_table_with_ids, prose, table

RACE_QUESTION_TEMPLATE = (
    "{0} runs {2} {4} and then {1} runs {3} {4} further than {5}. "
    "How far did {6} and {7} run in all?"
)
ITEMS = [
    RACE_QUESTION_TEMPLATE.format("Ann", "Bob", 5, 3, "km", "Ann", "Ann", "Bob"),
    prose("long item", 50),
    "Name the largest moon of Saturn.",
    "Is it true?",
    None,
]

# Case name -> (snippet embedded in the document, leaked item ID, whether it is reparameterised).
CASES = {
    "as written": (ITEMS[0], 0, False),
    "in capitals, on several lines": (ITEMS[0].upper().replace(" ", " -\n"), 0, False),
    "with a capital on every word": (ITEMS[1].title(), 1, False),
    "with other values": (
        RACE_QUESTION_TEMPLATE.format(
            "Zoë", "Li", "1,200.5", "twelve", "miles", "Zoë", "Zoë", "Li"
        ),
        0,
        True,
    ),
    "with ever new names": (
        RACE_QUESTION_TEMPLATE.format("Al", "Bo", 7, 8, "m", "Cy", "Di", "Ed"),
        None,
        None,
    ),
    "with two people merged": (
        RACE_QUESTION_TEMPLATE.format("Al", "Al", 7, 8, "m", "Al", "Al", "Al"),
        None,
        None,
    ),
    "thirteen words of an item": (" ".join(ITEMS[1].split()[20:33]), 1, False),
    "twelve words of an item": (" ".join(ITEMS[1].split()[20:32]), None, None),
    "with every tenth word changed": (
        " ".join(
            "other" if i % 10 == 9 else word for i, word in enumerate(ITEMS[1].split())
        ),
        1,
        False,
    ),
    "a short item": (ITEMS[2], 2, False),
    "too short an item": (ITEMS[3], None, None),
    "a table of numbers and names": ("Ann 5 km Bob 3 km " * 10, None, None),
}


@pytest.fixture(scope="module")
def found() -> dict[str, list]:
    texts = [
        f"{prose(name, 30)} {snippet} {prose(name, 9)}"
        for name, (snippet, *_) in CASES.items()
    ]
    leaks_df = find_leaks(
        make_table_with_ids("documents", texts),
        make_table_with_ids("benchmark", ITEMS * 2),
    )
    return dict(zip(CASES, column(leaks_df, "leaks")))


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_leaks(found, case):
    _, item_id, reparameterised = CASES[case]
    leaks = [(leak.item_id, leak.start, leak.reparameterised) for leak in found[case]]
    assert leaks == ([] if item_id is None else [(item_id, 30, reparameterised)])


def test_word_and_template_tokens_are_aligned(spark):
    text = templates.spaced(
        lit("How did Zoë's 3.5kg cat run two miles in the USA, in a day?")
    )
    words, template = (
        spark.range(1).select(templates.words(text), templates.template(text)).first()
    )
    assert (
        " ".join(words) == "how did zoë s 3.5 kg cat run two miles in the usa in a day"
    )
    assert " ".join(template) == (
        "how did <name> s <number> <unit> cat run <number> <unit> in the usa in a day"
    )


def test_detects_multiple_variants_of_an_item_in_one_document():
    variants = [
        RACE_QUESTION_TEMPLATE.format(a, b, 1, 2, "m", a, a, b)
        for a, b in (("Al", "Bo"), ("Cy", "Di"))
    ]
    docs = make_table_with_ids("documents", [f" {prose(1, 10)} ".join(variants)])
    (row,) = find_leaks(docs, make_table_with_ids("benchmark", ITEMS)).collect()
    assert [(leak.start, leak.stop) for leak in row.leaks] == [(0, 22), (32, 54)]
    assert row.contaminated and row.leaked_words == 44


def test_drops_only_contaminated_documents():
    shared_prefix = prose("instruction", 9)
    items = [f"{shared_prefix} {prose(('item', i), 6 + i)}" for i in range(30)]
    snippets = [shared_prefix if i % 7 else items[i % 30] for i in range(300)]
    rows = [(i, f"{prose(i, 80)} {snippets[i]} {prose(-i - 1, 5)}") for i in range(300)]
    docs = table("documents", [*rows, *[rows[0]] * 100, (None, items[3]), (None, None)])
    clean_df = drop_contaminated(
        docs, table("benchmark", [(None, item) for item in items])
    )
    assert values(clean_df, "doc_id") == [None, *[i for i in range(300) if i % 7]]
    assert (
        drop_contaminated(docs, make_table_with_ids("benchmark", [])).count()
        == docs.count()
    )


@pytest.mark.parametrize("ids", [(0, 1), (None, None)])
def test_window_is_compared_with_every_item_sharing_its_template(ids):
    make_question = "{} has {} apples and {} has {} apples. How many apples do they have in all?".format
    benchmark_df = table(
        "benchmark",
        zip(ids, [make_question("Ann", 5, "Bob", 5), make_question("Cy", 3, "Di", 7)]),
    )
    texts = [
        make_question("Ed", 4, "Flo", 9),
        make_question("Ed", 4, "Flo", 4),
        make_question("Ed", 4, "Flo", 9)[:45],
    ]
    leaks = column(
        find_leaks(make_table_with_ids("documents", texts), benchmark_df), "leaks"
    )
    actual = [
        [(leak.item_id, leak.matched) for leak in doc_leaks] for doc_leaks in leaks
    ]
    assert actual == [[(ids[1], 17)], [(ids[0], 17)], []]


def test_value_unchanged_from_any_item_of_a_template_is_not_a_conflict():
    make_item = "we load {} red crates onto {} old carts and take them all to the fair for {}".format
    benchmark_df = make_table_with_ids(
        "benchmark", [make_item(5, 2, 5), make_item(6, 3, 6)]
    )
    docs = make_table_with_ids("documents", [make_item(6, 4, 9), make_item(7, 4, 9)])
    assert column(find_leaks(docs, benchmark_df), "leaked_words") == [17, 14]


def test_detects_mostly_numeric_question_with_different_numbers():
    make_question = (
        "What is the mean of {}, {}, {}, {}, {}, {}, {}, {}, {} and {}?".format
    )
    variant = make_question(*range(50, 60))
    numbers_only = variant.removeprefix("What is the mean of ")
    non_contiguous = f"What is the mean of 1, 2, 3 {prose(1, 2)} {numbers_only}"
    docs = make_table_with_ids(
        "documents", [f"{prose(0, 5)} {variant}", numbers_only, non_contiguous]
    )
    leaks_df = find_leaks(
        docs, make_table_with_ids("benchmark", [make_question(*range(12, 40, 3))])
    )
    assert column(leaks_df, "leaked_words") == [16, 0, 0]


def test_detects_long_questions_with_few_clauses_in_scripts_without_spaces():
    items = [
        "小明有五个苹果，他给了小红两个，请问小明现在还剩下几个苹果？",
        "太陽系でいちばん大きい惑星の名前は何ですか。",
        "ดาวเคราะห์ดวงใดใหญ่ที่สุดในระบบสุริยะ",
        "这是真的吗？",
    ]
    texts = [f"练习：{item} 答案见下页。" for item in [*items, "小明有五个苹果。"]]
    leaks_df = find_leaks(
        make_table_with_ids("documents", texts), make_table_with_ids("benchmark", items)
    )
    assert column(leaks_df, "contaminated") == [True, True, True, False, False]
