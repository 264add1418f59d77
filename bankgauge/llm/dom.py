"""Lenient parsing of HTML into a tree of block elements, and matching between such trees."""

import html
import re
from dataclasses import dataclass, field

import numpy as np

# Inline elements flow within a line of text; void elements never have content.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags, and keywords in a role, class or id, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())

# Articles use a narrower keyword set because their classes often list accompanying features.
SECONDARY_ARTICLE_WORDS = frozenset(
    "ad advert comment promo related reply sponsored teaser".split()
)

# Modifier classes such as "has-sidebar" or "tag-cookies" don't identify an element's own role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)

# Deeper elements are flattened into their ancestor, much as in browsers.
MAX_NESTING_DEPTH = 200

# Above this many sibling pairs, switch to the vectorised matcher, which is faster at that size.
MOST_SIBLING_PAIRS = 4096

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Only elements with the same ``label`` (tag and class) can match."""

    tag: str
    label: str
    parent: "Element | None"
    furniture: bool = False
    children: list["Element"] = field(default_factory=list)

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        lineage = [self]
        while lineage[-1].parent:
            lineage.append(lineage[-1].parent)
        return lineage


@dataclass(slots=True)
class Block:
    """A text block directly inside an element, with its link density (excluding spaces)."""

    element: Element
    text: str
    linked_share: float


# An element as (label, node id, children), with ids assigned in document order.
Skeleton = tuple[str, int, list["Skeleton"]]


def parse(page: str) -> tuple[Element, list[Block]]:
    """Parse a page into its tree and ordered non-empty blocks, unescaped and whitespace-normalised."""
    root = Element("", "", None)
    open_elements, blocks = [root], []
    text_buffer: list[str] = []
    link_chars, in_link, hidden_inline = 0, False, []

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(
                Block(
                    open_elements[-1], text, link_chars / (len(text) - text.count(" "))
                )
            )
        text_buffer.clear()
        link_chars = 0

    parts = (
        _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", page)) + [None] * _MARKUP.groups
    )
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * (_MARKUP.groups + 1)):
        if text and not hidden_inline:
            text_buffer.append(html.unescape(text))
            link_chars += sum(map(len, text_buffer[-1].split())) if in_link else 0
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag == "br":
            text_buffer.append(" ")
        elif tag in INLINE_TAGS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            if hidden_inline[-1:] == [tag]:
                hidden_inline = hidden_inline[:-1] if closing else [*hidden_inline, tag]
            elif not (
                closing
                or hidden_inline
                or tag in VOID_TAGS
                or open_elements[-1].tag == "pre"
            ):
                hidden_inline = [tag] if _classify_element(tag, attributes)[1] else []
        else:
            if text_buffer:
                flush_block()
            hidden_inline = []
            in_link = in_link and not closing
            if closing:
                _close_element(open_elements, tag)
            elif tag not in VOID_TAGS:
                _open_element(open_elements, tag, attributes)
    flush_block()
    return root, blocks


def _open_element(open_elements: list[Element], tag: str, attributes: str) -> None:
    tags_to_close = ("p", *CLOSED_BY.get(tag, ()))
    while open_elements[-1].tag in tags_to_close:
        open_elements.pop()
    if len(open_elements) <= MAX_NESTING_DEPTH:
        if tag == "main":
            # Ancestors of <main> are layout wrappers, even if their names suggest boilerplate.
            for ancestor in open_elements:
                ancestor.furniture = False
        parent = open_elements[-1]
        label, is_boilerplate = _classify_element(tag, attributes)
        parent.children.append(
            Element(tag, label, parent, is_boilerplate or parent.furniture)
        )
        if attributes[-2:] not in ("/", " /", '"/', "'/"):
            open_elements.append(parent.children[-1])


def _close_element(open_elements: list[Element], tag: str) -> None:
    """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth].tag == tag:
            del open_elements[depth:]
            return


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is marked as boilerplate or hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag, tag in BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, which just repeats its text.
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = [name for key in name_attributes for name in values.get(key, "").split()]
    label = ".".join([tag, *_NAME_PART.findall(names[0])]) if names else tag
    has_boilerplate_name = any(
        word.lower()
        in (
            SECONDARY_ARTICLE_WORDS if tag in ("article", "main") else BOILERPLATE_WORDS
        )
        for name in names
        if not MODIFIER_CLASS_PATTERN.search(name)
        for word in _NAME_PART.findall(name)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return label, tag in BOILERPLATE_TAGS or has_boilerplate_name or is_hidden


def build_skeleton(root: Element) -> tuple[Skeleton, dict[Element, int]]:
    """Return the tree structure without text, and a mapping from element to node id.

    Consecutive leaves with the same label, such as an article's paragraphs, collapse into one node
    because their count varies between pages. Each boilerplate subtree also collapses into one node.
    """
    node_ids: dict[Element, int] = {}

    def build_node(element: Element) -> Skeleton:
        node_id = node_ids[element] = len(node_ids)
        children: list[Skeleton] = []
        for child in () if element.furniture else element.children:
            last_label, last_id, last_children = (
                children[-1] if children else (None, 0, [])
            )
            if child.label == last_label and not (child.children or last_children):
                node_ids[child] = last_id
            else:
                children.append(build_node(child))
        return element.label, node_id, children

    return build_node(root), node_ids


def match_trees(ours: Skeleton, theirs: Skeleton) -> list[tuple[int, int]]:
    """Return pairs of matched node ids, using simple tree matching (Yang, 1991).

    The result is a maximum matching that preserves labels, parents and sibling order.
    """
    (label, node_id, children), (their_label, their_node_id, their_children) = (
        ours,
        theirs,
    )
    if label != their_label:
        return []
    pairs = [(node_id, their_node_id)]
    if len(children) * len(their_children) <= MOST_SIBLING_PAIRS:
        return pairs + _match_siblings(children, their_children)
    return pairs + _match_siblings_hirschberg(children, their_children)


def _match_siblings(
    ours: list[Skeleton], theirs: list[Skeleton]
) -> list[tuple[int, int]]:
    """Find the maximum-weight common subsequence, weighting sibling pairs by matched node count."""
    dp_row: list[list[tuple[int, int]]] = [[]] * (len(theirs) + 1)
    for child in ours:
        prev_row, dp_row = dp_row, [[]]
        for col, other in enumerate(theirs):
            best = max(prev_row[col + 1], dp_row[col], key=len)
            if child[0] == other[0]:
                best = max(best, prev_row[col] + match_trees(child, other), key=len)
            dp_row.append(best)
    return dp_row[-1]


def _match_siblings_hirschberg(
    ours: list[Skeleton], theirs: list[Skeleton]
) -> list[tuple[int, int]]:
    """Match siblings by divide and conquer (Hirschberg, 1975).

    The total weight equals that of ``_match_siblings``. Weights are computed once per pair of
    shapes, and only one row of the dynamic programming table is kept at a time.
    """
    (our_shapes, our_examples), (their_shapes, their_examples) = _group_by_shape(
        ours
    ), _group_by_shape(theirs)
    weights = np.zeros((len(our_examples), len(their_examples)), np.int32)
    # Cache large matches: recomputing them would double the work at every level with many siblings.
    match_cache = {}
    for row, child in enumerate(our_examples):
        for col, other in enumerate(their_examples):
            if child[0] == other[0]:
                weights[row, col] = len(matched := match_trees(child, other))
                if len(matched) ** 2 > MOST_SIBLING_PAIRS:
                    match_cache[child[1], other[1]] = matched

    def score_prefixes(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        best = np.zeros(len(cols) + 1, np.int32)
        for row in rows:
            best[1:] = np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + weights[row][cols])
            )
        return best

    pairs = []
    stack = [(0, len(ours), 0, len(theirs))]
    while stack:
        start, stop, their_start, their_stop = stack.pop()
        rows, cols = our_shapes[start:stop], their_shapes[their_start:their_stop]
        if not len(cols):
            continue
        if len(rows) == 1:
            child = ours[start]
            other = theirs[their_start + weights[rows[0]][cols].argmax()]
            pairs += match_cache.get((child[1], other[1])) or match_trees(child, other)
            continue
        mid = len(rows) // 2
        scores = (
            score_prefixes(rows[:mid], cols)
            + score_prefixes(rows[mid:][::-1], cols[::-1])[::-1]
        )
        split = their_start + int(scores.argmax())
        stack += [
            (start + mid, stop, split, their_stop),
            (start, start + mid, their_start, split),
        ]
    return pairs


def _group_by_shape(siblings: list[Skeleton]) -> tuple[np.ndarray, list[Skeleton]]:
    """Group siblings by structure, returning each one's shape id and one example per shape."""

    def get_shape_key(node: Skeleton) -> tuple:
        return node[0], *map(get_shape_key, node[2])

    seen: dict[tuple, tuple[int, Skeleton]] = {}
    shape_ids = [
        seen.setdefault(get_shape_key(node), (len(seen), node))[0] for node in siblings
    ]
    return np.array(shape_ids), [example for _, example in seen.values()]
