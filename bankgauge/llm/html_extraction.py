"""Extract the main text of web pages using per-host wrapper induction.

One page per host is selected as the pattern. Every page's tree is aligned to it, which assigns each
text block a slot. Text that recurs in the same slot across the host's pages is treated as template
text. The innermost container that holds most of the remaining, variable text is the host's content
region.

Menus and adverts also vary between pages, so a page's own markup takes precedence: elements marked
as boilerplate are dropped, and a marked article is treated as the content.
"""

import json
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from bankgauge.llm.dom import (
    HEADING_TAGS,
    Block,
    Element,
    match_trees,
    parse,
    build_skeleton,
)
from bankgauge.llm.frames import materialise, unpack_row
from bankgauge.llm.training import decode_utf8
from bankgauge.llm.url_filter import extract_host
from bankgauge.operators.joins import broadcast_or_salted_join
from bankgauge.session import checkpointed

# Elements that define page layout rather than text structure.
CONTAINER_TAGS = frozenset({"", "center", "div", "main", "td"})

# The pattern is the page with the most distinct element signatures, preferring pages up to this size.
MAX_PATTERN_BYTES = 256 * 1024
ELEMENT_SIGNATURE_PATTERN = r"""<[a-zA-Z]++(?: class=["']?[a-zA-Z]++)?"""

# Outside an article, a text block above this link density is treated as navigation.
MAX_LINK_DENSITY = 0.7


class AlignedBlock(NamedTuple):
    """A text block and its position in the host's pattern, as far as it could be aligned."""

    text: str
    slot: int | None
    containers: list[int]
    # Nearest container of a plain paragraph or heading; None for text in its own wrapper element.
    home: int | None
    # Whether the markup identifies the block as content (pinned) and as article body text (prose).
    pinned: bool
    prose: bool


ALIGNED_BLOCK = pa.struct(
    {
        "text": pa.string(),
        "slot": pa.int32(),
        "containers": pa.list_(pa.int32()),
        "home": pa.int32(),
        "pinned": pa.bool_(),
        "prose": pa.bool_(),
    }
)
ALIGNED_PAGE = pa.struct(
    {"slots": pa.list_(pa.int32()), "blocks": pa.list_(ALIGNED_BLOCK)}
)


def extract_main_text(
    pages: DataFrame,
    fewest_pages: int = 3,
    constant_share: float = 0.75,
    content_share: float = 0.6,
) -> DataFrame:
    """Replace ``html`` with its main ``text`` and ``n_chars``, grouping pages by ``url`` host.

    A block is template text if it appears in the same slot on at least ``constant_share`` of the
    host's pages, and on at least ``fewest_pages``. Pages are deduplicated by content before
    counting, so copies of an article don't turn it into template text. Plain paragraphs and headings
    in a marked article are never template text. The content container holds at least
    ``content_share`` of the host's variable text. Headlines, and plain paragraphs directly inside
    its ancestor containers, also count as content.

    Character references are decoded, and whitespace and block boundaries collapse to one space.
    Null or empty HTML gives empty text. Malformed markup is parsed on a best-effort basis. A page
    without a host is processed using only its own markup. Duplicate rows are preserved.
    """
    pages_with_host = pages.select(
        struct(*[pages[f"`{name}`"] for name in pages.drop("html").columns]).alias(
            "row"
        ),
        extract_host(col("url")).alias("host"),
        coalesce("html", lit("")).alias("html"),
        xxhash64("url", "html").alias("page"),
    )
    pages_with_pattern = broadcast_or_salted_join(
        pages_with_host,
        _select_host_patterns(pages_with_host),
        ["host"],
        "page",
        "left",
    )
    aligned = materialise(
        pages_with_pattern.select(
            "row",
            "host",
            "page",
            _align_page_column(col("html"), col("pattern")).alias("aligned"),
        ).select("row", "host", "page", "aligned.*")
    )
    wrappers = _induce_wrappers(aligned, fewest_pages, constant_share, content_share)
    pages_with_wrapper = broadcast_or_salted_join(
        aligned, wrappers, ["host"], "page", "left"
    )

    def is_content(block: Column) -> Column:
        is_template = (
            array_contains("template", _slot_text_hash(block)) & ~block["prose"]
        )
        # Containers with most of the text are nested, so the last in document order is innermost.
        content_region = array_max("regions")
        is_outside_region = (
            array_contains("slots", content_region)
            & ~array_contains(block["containers"], content_region)
            & ~array_contains("regions", block["home"]).eqNullSafe(True)
            & ~block["pinned"]
        )
        return ~coalesce(is_template | is_outside_region, lit(False))

    text = array_join(F.filter("blocks", is_content)["text"], " ")
    texts = pages_with_wrapper.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
    return unpack_row(texts, "text", "n_chars")


def _select_host_patterns(pages: DataFrame) -> DataFrame:
    """Select one pattern page per host and return its skeleton as JSON."""

    @arrow_udf("string")
    def to_skeleton_json(pages: pa.Array) -> pa.Array:
        trees = (parse(decode_utf8(page.as_py()))[0] for page in pages)
        return pa.array(
            [json.dumps(build_skeleton(tree)[0]) for tree in trees], pa.string()
        )

    n_signatures = size(
        array_distinct(regexp_extract_all("html", lit(ELEMENT_SIGNATURE_PATTERN), 0))
    )
    rank_key = struct(octet_length("html") <= MAX_PATTERN_BYTES, n_signatures, "page")
    return (
        pages.where(col("host") != "")
        .select("host", "html", rank_key.alias("merit"))
        .groupBy("host")
        .agg(max_by("html", "merit").cast("binary").alias("html"))
        .select("host", to_skeleton_json("html").alias("pattern"))
    )


def _align_page_column(page: Column, pattern: Column) -> Column:
    """Align a page to its pattern, returning matched ``slots`` and candidate content ``blocks``."""

    @arrow_udf(from_arrow_type(ALIGNED_PAGE))
    def align(pages: pa.Array, patterns: pa.Array) -> pa.Array:
        texts = (decode_utf8(raw_html.as_py()) for raw_html in pages)
        return pa.array(
            list(map(_align_page, texts, patterns.to_pylist())), ALIGNED_PAGE
        )

    return align(page.cast("binary"), pattern)


def _align_page(page: str, pattern: str | None) -> tuple[list[int], list[AlignedBlock]]:
    root, blocks = parse(page)
    skeleton, node_ids = build_skeleton(root)
    slots = dict(match_trees(skeleton, json.loads(pattern))) if pattern else {}
    visible = [
        (block, block.element.lineage())
        for block in blocks
        if not block.element.furniture
    ]
    areas = _find_main_areas([lineage for _, lineage in visible]) or {root}
    in_article = any(area.tag == "article" for area in areas)

    aligned = []
    for block, lineage in visible:
        if _is_content_candidate(block, lineage, areas):
            element = block.element
            container_slots = [
                slots.get(node_ids[node])
                for node in lineage
                if node.tag in CONTAINER_TAGS
            ]
            is_plain = (
                element.label == element.tag != "div" or element.tag in HEADING_TAGS
            )
            aligned.append(
                AlignedBlock(
                    block.text,
                    slots.get(node_ids[element]),
                    containers=[slot for slot in container_slots if slot is not None],
                    home=container_slots[0] if is_plain else None,
                    pinned=in_article or element.tag == "h1",
                    prose=in_article and is_plain,
                )
            )
    return list(slots.values()), aligned


def _find_main_areas(lineages: list[list[Element]]) -> set[Element]:
    """Find the outermost articles with an <h1>, falling back to any outermost article, then <main>."""
    headlines = [lineage for lineage in lineages if lineage[0].tag == "h1"]
    for tag, candidates in (
        ("article", headlines),
        ("article", lineages),
        ("main", lineages),
    ):
        matches = (
            [element for element in lineage if element.tag == tag]
            for lineage in candidates
        )
        if areas := {elements[-1] for elements in matches if elements}:
            return areas
    return set()


def _is_content_candidate(
    block: Block, lineage: list[Element], areas: set[Element]
) -> bool:
    depth = next(
        (depth for depth, element in enumerate(lineage) if element in areas), None
    )
    if depth is None:
        return False
    # Some sites wrap the whole page in a form, so only check tags inside the content area.
    area_tag = lineage[depth].tag
    inner_tags = [element.tag for element in lineage[:depth]]
    is_title = bool(area_tag) and block.element.tag in HEADING_TAGS
    if "form" in inner_tags or ("header" in inner_tags and not is_title):
        return False
    if area_tag == "article":
        # Nested articles are treated as comments on the outer article.
        return "article" not in inner_tags
    return block.linked_share <= MAX_LINK_DENSITY


def _slot_text_hash(block: Column) -> Column:
    """Hash a block's slot together with its text."""
    return xxhash64(block["slot"], block["text"])


def _induce_wrappers(
    aligned: DataFrame, fewest_pages: int, constant_share: float, content_share: float
) -> DataFrame:
    """Infer each host's ``template`` (slot-text hashes) and the ``regions`` enclosing its content."""
    block_features = transform(
        "blocks",
        lambda block: struct(
            when(
                block["slot"].isNotNull() & ~block["prose"], _slot_text_hash(block)
            ).alias("filling"),
            length(block["text"]).alias("length"),
            block["containers"].alias("containers"),
        ),
    )
    distinct_pages = checkpointed(
        aligned.where((col("host") != "") & (size("blocks") > 0))
        .groupBy("host", xxhash64("blocks.text").alias("content"))
        .agg(F.min(block_features).alias("blocks"))
    )
    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("pages"))
    block_hashes = explode(array_distinct(array_compact("blocks.filling")))
    frequent_hashes = (
        distinct_pages.select("host", block_hashes.alias("filling"))
        .groupBy("host", "filling")
        .count()
        .where(col("count") >= fewest_pages)
    )
    # Each collected hash occurs on most of its host's pages, so the list is about one page's worth.
    templates = checkpointed(
        broadcast_or_salted_join(frequent_hashes, page_counts, ["host"], "filling")
        .where(col("count") >= constant_share * col("pages"))
        .groupBy("host")
        .agg(collect_list("filling").alias("template"))
    )

    def is_variable(block: Column) -> Column:
        return ~array_contains("template", block["filling"]).eqNullSafe(True)

    container_lengths = (
        broadcast_or_salted_join(distinct_pages, templates, ["host"], "content", "left")
        .select("host", inline(F.filter("blocks", is_variable)))
        .select("host", "length", explode("containers").alias("slot"))
        .groupBy("host", "slot")
        .agg(F.sum("length").alias("length"))
        .groupBy("host")
        .agg(
            collect_list(struct("slot", "length")).alias("held"),
            F.max("length").alias("all"),
        )
    )
    content_containers = F.filter(
        "held", lambda x: x["length"] >= content_share * col("all")
    )
    regions = container_lengths.select(
        "host", content_containers["slot"].alias("regions")
    )
    return regions.join(templates, "host", "full")
