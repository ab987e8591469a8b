"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node. A classifier estimates the log odds that it is content from text shape features
and the surrounding markup; this sets its capacity from the source or to the sink. Edges connect consecutive
blocks and similar DOM siblings. The minimum cut lets context override low-confidence predictions:
a short line between paragraphs is kept, and a sentence between menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from rollcall.llm.batches import make_elementwise_udf
from rollcall.llm.corpus import string_or_empty, sample_by_hash
from rollcall.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    common_ancestor,
    parse_page,
)
from rollcall.llm.logistic import fit_logistic
from rollcall.llm.min_cut import find_source_side

# Default weights for the features from `_extract_shape_features`, before any fitting.
SHAPE_WEIGHTS = (-2.8, 1.0, -4.0, 0.8, -3.0)
_MAX_SHAPE_LOG_ODDS = 2.5

# Tags, ARIA roles and words in class names or ids that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply search share sidebar social sponsor subscribe widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Boilerplate markers that also appear on whole-page wrappers.
_LAYOUT_MARKERS = frozenset(("form", "sidebar"))
# Words after a qualifier describe what an element contains or relates to, not what it is, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
_TABLE_HEADER_TAGS = frozenset(("th", "thead", "tr"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A letter after a digit indicates an auto-generated name, where a word such as "ad" is a false positive.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*")
_LEGAL_NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Page regions in increasing order of content confidence, and each one's contribution to a block's log odds.
_FURNITURE, _UNMARKED, _CONTENT, _MAIN, _ARTICLE = range(5)
_REGION_LOG_ODDS = {
    _FURNITURE: -8.0,
    _UNMARKED: 0.0,
    _CONTENT: 1.5,
    _MAIN: 3.5,
    _ARTICLE: 5.5,
}
# Penalties for blocks outside the page's article or main element (if it has one), and for link-only blocks.
_OUTSIDE_ODDS, _LINK_ODDS = -5.5, -2.0
_PROSE_TAG_LOG_ODDS = dict.fromkeys(("p", "blockquote", "pre", *HEADING_TAGS), 1.0) | {
    "h1": 2.5
}

# Cut costs, in log odds, for adjacent blocks with the same parent and for similar siblings.
_ADJACENCY, _KINSHIP = 1.2, 1.0
_CAPACITY_PER_LOG_ODDS = 1000


def extract_main_text(
    pages: DataFrame, shape_weights: Sequence[float] = SHAPE_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is parsed
    leniently. Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently.
    """
    extract_udf = make_elementwise_udf(
        lambda html: extract_page_text(html, shape_weights), "string"
    )
    return pages.withColumn("text", extract_udf(string_or_empty("html")))


def fit_shape_weights(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 20_000
) -> tuple[float, ...]:
    """Fit the shape feature weights on blocks labelled by their markup, for use on pages without such markup.

    Samples about ``max_pages`` pages by ``page_id`` and trains on at most ``max_blocks`` of their blocks.
    Returns the default weights unless the sample contains both content and boilerplate.
    """

    def label_blocks(html: str) -> list[tuple[list[float], bool]]:
        block_regions = _assign_block_regions(html)
        return [
            (_extract_shape_features(block), region == _ARTICLE)
            for block, region in block_regions
            if region in (_ARTICLE, _FURNITURE)
        ]

    label_udf = make_elementwise_udf(
        label_blocks, "array<struct<shape: array<double>, is_content: boolean>>"
    )
    examples = (
        sample_by_hash(pages, "page_id", max_pages)
        .select(
            "page_id",
            posexplode(label_udf(string_or_empty("html"))).alias("place", "block"),
        )
        .orderBy(xxhash64("page_id", "place"))
        .take(max_blocks)
    )
    is_content = [example.block.is_content for example in examples]
    if len(set(is_content)) < 2:
        return SHAPE_WEIGHTS
    # Pages from the same site are highly correlated, so the effective sample size is far below the example count.
    regularization = 1 + len(examples) / 50
    return fit_logistic(
        [example.block.shape for example in examples],
        is_content,
        SHAPE_WEIGHTS,
        regularization,
    )


def extract_page_text(html: str, shape_weights: Sequence[float] = SHAPE_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    block_regions = _assign_block_regions(html)
    article_region = _select_article_region(block_regions)
    node_scores = []
    for block, region in block_regions:
        shape_score = sum(
            weight * feature
            for weight, feature in zip(shape_weights, _extract_shape_features(block))
        )
        log_odds = max(
            -_MAX_SHAPE_LOG_ODDS,
            min(
                shape_score + _PROSE_TAG_LOG_ODDS.get(block.element.box.tag, 0.0),
                _MAX_SHAPE_LOG_ODDS,
            ),
        )
        is_outside = region < article_region and article_region >= _MAIN
        log_odds += (
            _REGION_LOG_ODDS[min(region, article_region)]
            + _OUTSIDE_ODDS * is_outside
            + _LINK_ODDS * block.link_share
        )
        node_scores.append(round(log_odds * _CAPACITY_PER_LOG_ODDS))
    blocks = [block for block, _ in block_regions]
    edges = (
        (a, b, round(cost * _CAPACITY_PER_LOG_ODDS))
        for a, b, cost in _build_block_edges(blocks)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, find_source_side(node_scores, edges))
        if is_content
    )


def _select_article_region(block_regions: list[tuple[Block, int]]) -> int:
    """Return the highest-confidence region, or the content region with the title if it has far more non-link text."""
    chars_by_region, title_region = Counter(), _FURNITURE
    for block, region in block_regions:
        if block.element.box.tag == "h1":
            title_region = max(title_region, region)
        else:
            chars_by_region[region] += len(block.text) * (1 - block.link_share)
    if title_region >= _CONTENT and chars_by_region[title_region] > 2 * sum(
        size for region, size in chars_by_region.items() if region > title_region
    ):
        return title_region
    return max(title_region, _UNMARKED, *chars_by_region)


def _extract_shape_features(block: Block) -> list[float]:
    """Return the features: intercept, log word count, link density, sentence-ending flag and legal-notice flag."""
    text = block.text
    # For writing systems without spaces, estimate one word per eight bytes.
    n_words = max(text.count(" ") + 1, len(text.encode()) / 8)
    is_legal_notice = n_words < 40 and any(
        phrase in text.lower() for phrase in _LEGAL_NOTICE_PHRASES
    )
    return [
        1.0,
        math.log(n_words),
        block.link_share,
        float(text[-1] in '.!?…。"”'),
        float(is_legal_notice),
    ]


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to the previous one, decaying with tree distance, and to its last similar sibling."""
    last_index_by_key: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        box = block.element.box
        if i:
            previous_box = blocks[i - 1].element.box
            tree_distance = (
                box.depth
                + previous_box.depth
                - 2 * common_ancestor(box, previous_box).depth
            )
            yield i - 1, i, _ADJACENCY / max(tree_distance - 1, 1)
        sibling_key = (
            box.parent,
            box.tag,
            box.attributes.get("class"),
            box.attributes.get("id"),
        )
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], i, _KINSHIP
        last_index_by_key[sibling_key] = i


def _assign_block_regions(html: str) -> list[tuple[Block, int]]:
    """Return each block with its region. In a header nested inside content, only headings count as content."""
    (root, *elements), blocks = parse_page(
        html,
        lambda inline: not _ADVERT_WORDS.isdisjoint(_extract_attribute_words(inline)),
    )
    regions = {root: _UNMARKED}
    in_header = {root: False}
    articles = {root: None}
    for element in elements:
        parent_region = regions[element.parent]
        article = articles[element.parent]
        attribute_words = _extract_attribute_words(element)
        markers = (
            attribute_words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        )
        is_content_header = markers == {"header"} and parent_region >= _CONTENT
        is_marked = markers and not (
            is_content_header or _is_wrapper(element, markers, root)
        )
        is_boilerplate = (
            parent_region == _FURNITURE or is_marked or _is_comment(element, article)
        )
        regions[element] = (
            _FURNITURE
            if is_boilerplate
            else max(parent_region, _classify_region(element, attribute_words))
        )
        in_header[element] = (
            in_header[element.parent]
            or is_content_header
            and element.tag not in _TABLE_HEADER_TAGS
        )
        articles[element] = article or (element if element.tag == "article" else None)

    def resolve_region(element: Element) -> int:
        return (
            _FURNITURE
            if in_header[element] and element.box.tag not in HEADING_TAGS
            else regions[element]
        )

    return [(block, resolve_region(block.element)) for block in blocks]


def _is_wrapper(element: Element, markers: set[str], root: Element) -> bool:
    """Return whether an element wraps the main content despite its boilerplate ``markers``."""
    is_layout = markers <= _LAYOUT_MARKERS
    if 2 * element.n_chars <= root.n_chars or "header" in markers:
        return is_layout and element.holds_main
    return (
        element.holds_title
        or element.holds_main
        or is_layout
        and element.n_articles == root.n_articles == 1
    )


def _is_comment(element: Element, article: Element | None) -> bool:
    """Return whether an element is a user comment, which HTML represents as a smaller article inside the main one."""
    is_nested = element.tag == "article" and article is not None
    return (
        is_nested
        and not element.holds_title
        and article.holds_title
        and 2 * element.n_chars < article.n_chars
    )


def _extract_attribute_words(element: Element) -> set[str]:
    """Return the words in an element's class, id and role attributes.

    Ignores attributes on <html> and <body>, which describe page layout, and heading ids, which repeat the heading text.
    """
    if element.tag in ("html", "body") or not element.attributes:
        return set()
    attribute_names = (
        ("class", "role") if element.tag in HEADING_TAGS else ("class", "id", "role")
    )
    attribute_text = _GENERATED_NAME.sub(
        "", " ".join(element.attributes.get(name) or "" for name in attribute_names)
    )
    tokenized_names = (
        map(str.lower, _NAME_WORD.findall(name)) for name in attribute_text.split()
    )
    return {
        word
        for words in tokenized_names
        for word in takewhile(lambda word: word not in _QUALIFIERS, words)
    }


def _classify_region(element: Element, attribute_words: set[str]) -> int:
    role = element.attributes.get("role") or element.tag
    return {"article": _ARTICLE, "main": _MAIN}.get(
        role, _CONTENT if attribute_words & _CONTENT_WORDS else _UNMARKED
    )
