"""The HTML pages in this file are synthetic test data."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.html_extraction import (
    SHAPE_WEIGHTS,
    extract_main_text,
    fit_shape_weights,
    extract_page_text,
)
from rollcall.llm.min_cut import find_source_side
from rollcall.llm.queries import page_texts
from tests.llm.corpora import make_corpus_df
from tests.support import assert_same_rows

LONG_PARAGRAPH = "The ferry left at dawn, and by noon the islands were no more than a line of haze behind the gulls."
NAV_LINKS = "".join(
    f'<div><a href="/{name}">{name}</a></div>' for name in ("Home", "News", "Sport")
)
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <svg> <![ <!-- --> <? &# < > </ = ' x <article> <br/>".split()

PAGES = {
    "furniture around and inside an article": (
        f"""<title>Tab</title><style>p {{}}</style><header><h1>Site</h1>{LONG_PARAGRAPH}</header><nav>{NAV_LINKS}</nav>
        <div id="cookieBar">{LONG_PARAGRAPH}</div><main><article><header><h1>Title</h1><p>By someone</p></header>
        <p>{LONG_PARAGRAPH}</p><div class="ad-slot"><p>{LONG_PARAGRAPH}</p></div><script>a = "</p>";</script><p>Ok</p>
        <ul><li><a href="/source">A link</a><li>Item</ul><footer>{LONG_PARAGRAPH}</footer></article>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</p></article></section><p>Unmarked teaser.</p></main>
        <aside><p>{LONG_PARAGRAPH}</p></aside><form><p>{LONG_PARAGRAPH}</p><button>Send</button></form><footer>{LONG_PARAGRAPH}</footer>""",
        f"Title\n{LONG_PARAGRAPH}\nOk\nA link\nItem",
    ),
    "a main element without an article": (
        f"""<div><p>{LONG_PARAGRAPH}</p></div><main><div>{NAV_LINKS}</div><div class="entry-header"><h2>Stew</h2>3 May</div>
        <p>{LONG_PARAGRAPH}</p><ul><li>Salt<li>Leeks<li>Barley<li>Mutton</ul></main>""",
        f"Stew\n{LONG_PARAGRAPH}\nSalt\nLeeks\nBarley\nMutton",
    ),
    "no telling markup": (
        f"<div>{NAV_LINKS}</div><div><div>{LONG_PARAGRAPH}</div><div>{LONG_PARAGRAPH}</div></div><div>&copy; 2024 Ferries</div>",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ),
    "a short line is held by its neighbours": (
        f"<div>{LONG_PARAGRAPH}</div><div>Then came rain</div><div>{LONG_PARAGRAPH}</div>",
        f"{LONG_PARAGRAPH}\nThen came rain\n{LONG_PARAGRAPH}",
    ),
    "the same line amid links is not": (
        f"{NAV_LINKS}<div>Then came rain</div>{NAV_LINKS}",
        "",
    ),
    "a wrapper with a misleading name": (
        f'<body class="menu"><form><div class="has-sidebar"><h1>Title</h1><p>{LONG_PARAGRAPH}<div class="sidebar">More.</div>',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "names that say what an article has or is about": (
        f'<article class="post tag-cookies has-comments"><h2>Title</h2><p>{LONG_PARAGRAPH}<div class="comments has-posts">Hi.',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "generated names and the anchors of headings": (
        f'<article><p id="4ad2">{LONG_PARAGRAPH}<h2 id="related-work">Related work</h2><p class="css-1ad3x">Ok<p id="ad2">Buy.',
        f"{LONG_PARAGRAPH}\nRelated work\nOk",
    ),
    "a layout around the only article": (
        f'<div class="layout sidebar-left"><article><h2>Title</h2><p>{LONG_PARAGRAPH}</article><div class="sidebar">More.</div>',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "a form around a main element that its comments outweigh": (
        f'<form><main><h1>Title</h1><p>{LONG_PARAGRAPH}</main></form><div id="comments"><article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>',
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "the only article element is a teaser": (
        f'<main><h1>Title</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<section><article><a href="/next">Next story</a></article></section>',
        f"Title\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ),
    "a comment as a nested article": (
        f"<article><h1>Title</h1><article><p>{LONG_PARAGRAPH}</article><article><p>Well said, thank you.</article></article>",
        f"Title\n{LONG_PARAGRAPH}",
    ),
    "an advert inside a paragraph": (
        '<article><p>Before <span class="ad">Buy <b>now</b></span> after.<pre>a <span class="comment"># b</span></pre>',
        "Before after.\na # b",
    ),
    "the header row of a table": (
        '<article><table><tr class="header"><th>Port<th>Time<tr><td>North pier<td>9</table></article>',
        "Port\nTime\nNorth pier\n9",
    ),
    "references, spaces and inline tags": (
        "<article><p> Fi<b>sh</b> &amp;\n\tchips&#x21; &lt;p&gt; &eacute;<!-- x --><p><b>Open<br>line</article>",
        "Fish & chips! <p> é\nOpen\nline",
    ),
    "hidden text": (
        '<article><p hidden>No<p>Yes <span style="display: none">no</span>yes<noscript><p>No</p></noscript>!</article>',
        "Yes yes!",
    ),
    "deep nesting and stray end tags": (
        "</p></i><article>" + "<div><b>" * 20_000 + "Deep" + "</i>" * 20_000,
        "Deep",
    ),
    "an absurd reference": (f"<article>&#{'9' * 5000};</article>", "�"),
}


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), min_size=2, max_size=8), st.data())
def test_min_cut_finds_minimum_cost_labelling(node_weights, data):
    nodes = st.integers(0, len(node_weights) - 1)
    edges = [
        edge
        for edge in data.draw(st.lists(st.tuples(nodes, nodes, st.integers(0, 6))))
        if edge[0] != edge[1]
    ]

    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(node_weights, labels)
            if label != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), -sum(labels)

    assert tuple(find_source_side(node_weights, edges)) == min(
        product([False, True], repeat=len(node_weights)), key=compute_cost
    )


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_content(case):
    page, expected = PAGES[case]
    assert extract_page_text(page) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_accepts_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = "<nav>Menu</nav><article>" + f"<p>{LONG_PARAGRAPH}" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, f"<p>{LONG_PARAGRAPH}"),
        (3, LONG_PARAGRAPH),
        (3, LONG_PARAGRAPH),
        (4, long_page),
    ]
    pages_df = make_corpus_df(spark, rows, ("page_id", "html")).withColumnRenamed(
        "label", "text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, LONG_PARAGRAPH),
        (3, LONG_PARAGRAPH),
        (3, LONG_PARAGRAPH),
        (4, "\n".join([LONG_PARAGRAPH] * 20_000)),
    ]
    assert_same_rows(
        extract_main_text(pages_df, fit_shape_weights(pages_df)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_weights_fitted_on_semantic_markup_generalize_to_plain_pages(spark):
    verse = "<div>Grey sea.</div>" * 5
    training_rows = [
        (page_id, f"<aside>{LONG_PARAGRAPH[:-1]}</aside><article>{verse}</article>")
        for page_id in range(50)
    ]
    weights = fit_shape_weights(
        make_corpus_df(spark, training_rows, ("page_id", "html"))
    )
    assert extract_page_text(verse) == ""
    assert extract_page_text(verse, weights).count("Grey sea.") == 5


def test_empty_table_returns_default_weights_and_no_rows(spark):
    pages_df = make_corpus_df(spark, [], ("page_id", "html"))
    assert fit_shape_weights(pages_df) == SHAPE_WEIGHTS
    assert extract_main_text(pages_df).collect() == []


@pytest.mark.sample
def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
