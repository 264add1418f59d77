"""Tests for extracting the main text from web pages. All pages are synthetic."""

import html
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from bankgauge.llm import dom
from bankgauge.llm.dom import match_trees, parse, build_skeleton
from bankgauge.llm.html_extraction import extract_main_text
from tests.llm.corpus import column, prose, table

EXTRACTION_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<p>a &amp;lt; b&nbsp;&#233;&#x41; &bogus; 1 < 2</p>": "a &lt; b éA &bogus; 1 < 2",
    "<p>un<b>broken</b>\n\t a<br>b<p><i>never closed<div>c": "unbroken a b never closed c",
    "<title>x</title><style>p{}</style><SCRIPT>'</p>'</SCRIPT>kept": "kept",
    "<!DOCTYPE html><!-- <p>x</p> --><p title='a>b'>kept": "kept",
    "<p>before<script>never closed<p>hidden": "before",
    "<header>Site</header><nav>Home</nav><p>body</p><aside>x</aside><footer>y</footer>": "body",
    "<div class='cookie-banner'>x</div><div id=mainMenu>y</div><div class=has-sidebar>a": "a",
    "<p>body <span class=ad><span>buy</span> now</span>goes on</p><p hidden>x": "body goes on",
    "<h2 id=related-work>a</h2><pre><span class=comment># b</span></pre>": "a # b",
    "<div><a href=/>x</a> <a href=/>y</a></div><p>See <a href=/>this</a> too": "See this too",
    "<p>outside</p><main><h1>Title</h1><form>Name <input></form><p>body</main>": "Title body",
    "<div class=content-sidebar-wrap><main>body</main><div>x</div></div>": "body",
    "<form><p>outside</p><article><p><a href=/>all link</a></article></form>": "all link",
    "<article><header><h1>a</h1></header><p>b</p><article>x</article></article>": "a b",
    "<article><h2>x</h2></article><article><h1>a</h1>b</article>": "a b",
    "<article class=comments-open>a</article><article class=comment>x</article>": "a",
    "<article><ul><li>a<li>b</ul><table><tr><td>c</table><div class=comments>x</div>d": "a b c d",
    "<div><p>Lead</p><div><p>and a far longer body</p></div></div>": "Lead and a far longer body",
    "<div>" * 5000 + "deep": "deep",
}


def extract_texts(pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [
        (i, host and f"https://{host}/{i}", page)
        for i, (host, page) in enumerate(pages)
    ]
    extracted_df = extract_main_text(table("pages", rows))
    texts = column(extracted_df, "text")
    assert column(extracted_df, "n_chars") == [len(text) for text in texts]
    return texts


def make_page_without_semantic_markup(seed: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic layout tags or class names, and a teaser that varies by seed."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>The Daily Example</div>{'<div class=z>Flash sale today</div>' * (seed % 2)}"
        f"<div><div><h1>Story {seed}</h1></div><div>{prose(-seed - 1, 6)}</div>"
        f"<div class=k>{body}<p>Tell your friends about us.</p></div></div>"
        "<div>All rights kept.</div>"
    )


def test_single_page_hosts_and_null_urls_fall_back_to_markup_heuristics():
    pages = [(f"{i}.example", page) for i, page in enumerate(EXTRACTION_CASES)]
    null_url_pages = [(None, page) for page in EXTRACTION_CASES] * 3
    assert extract_texts(pages + null_url_pages) == list(EXTRACTION_CASES.values()) * 4


def test_learns_an_extraction_template_per_host():
    stories = [
        [prose((seed, part), 30) for part in range(1 + seed % 4)] for seed in range(12)
    ]
    pages = [
        ("news.example", make_page_without_semantic_markup(seed, story))
        for seed, story in enumerate(stories)
    ]
    unrelated_pages = [
        ("news.example", "<section><p>Another layout altogether.</section>"),
        ("other.example", "<div>The Daily Example</div>"),
    ]
    assert extract_texts(pages + unrelated_pages) == [
        *[" ".join([f"Story {seed}", *story]) for seed, story in enumerate(stories)],
        *["Another layout altogether.", "The Daily Example"],
    ]


def test_removes_boilerplate_but_keeps_duplicate_pages_and_recurring_prose():
    duplicate_pages = [
        ("a.example", f"<div class=ad>{i}</div><p>The same story.") for i in range(5)
    ]
    diary_pages = [
        (
            "b.example",
            f"<article><h1>Diary</h1><p>Dear all,<p>day {i}<div>Print this</div>",
        )
        for i in range(5)
    ]
    assert extract_texts(duplicate_pages + diary_pages) == [
        *["The same story."] * 5,
        *[f"Diary Dear all, day {i}" for i in range(5)],
    ]


def test_tree_matching_preserves_labels_parents_and_order():
    left = ("r", 0, [("a", 1, [("x", 2, [])]), ("b", 3, [("x", 4, []), ("y", 5, [])])])
    right = ("r", 0, [("b", 1, [("x", 2, []), ("y", 3, [])]), ("a", 4, [("x", 5, [])])])
    assert sorted(match_trees(left, right)) == [(0, 0), (3, 1), (4, 2), (5, 3)]


def test_matches_both_ends_of_very_long_sibling_lists():
    left, right = (
        build_skeleton(
            parse(f"<h1>a</h1>{'<div><p>b</div>' * n_siblings}<h2>c</h2>")[0]
        )[0]
        for n_siblings in (9000, 7000)
    )
    pairs = match_trees(left, right)
    assert len(pairs) == 14_003 and {(1, 1), (18_002, 14_002)} <= set(pairs)


def test_matches_shifted_node_in_long_sibling_list():
    sibling = "<div><p>b</div>"
    left, right = (
        build_skeleton(parse(f"{sibling * offset}<h2>c</h2>{sibling * 60}")[0])[0]
        for offset in (80, 40)
    )
    pairs = match_trees(left, right)
    assert len(pairs) == 202 and (161, 81) in pairs


def test_sibling_pair_limit_does_not_change_match_count(monkeypatch):
    rng = random.Random(1)
    fragments = [
        "<h2>a</h2>",
        "<p>b</p>",
        "<div><p>c</div>",
        "<div><h3>d</h3><p>e</div>",
        "<ul></ul>",
    ]
    trees = [
        build_skeleton(parse("".join(rng.choices(fragments, k=120)))[0])[0]
        for _ in range(10)
    ]
    matches = list(map(match_trees, trees, trees[1:]))
    assert all(
        list(node_ids) == sorted(set(node_ids))
        for pairs in matches
        for node_ids in zip(*pairs)
    )
    monkeypatch.setattr(dom, "MOST_SIBLING_PAIRS", 120 * 120)
    assert list(map(len, matches)) == list(map(len, map(match_trees, trees, trees[1:])))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]))))
def test_escaped_paragraphs_round_trip(paragraphs):
    _, blocks = parse(
        "".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs)
    )
    assert " ".join(block.text for block in blocks) == " ".join(
        " ".join(paragraphs).split()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-=\"'&#;x9 ", "p", "td", "a", "script", "class", "ad"])
    )
)
def test_parses_malformed_markup(fragments):
    skeleton, _ = build_skeleton(parse("".join(fragments))[0])
    assert match_trees(skeleton, skeleton)
