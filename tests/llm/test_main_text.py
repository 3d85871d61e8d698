import html
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import layouts, samples
from tillmark.llm import queries
from tillmark.llm.dom import parse
from tillmark.llm.main_text import extract_main_text, main_text, measure

FIRST = samples.generate_text(1, 60)
SECOND = samples.generate_text(2, 45)
OTHER = samples.generate_text(3, 12)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(6))
# Synthetic fragments for generating deliberately malformed HTML.
FRAGMENTS = [*'<>/&"= x', "<p>", "</div>", "<a href>", "<![", "<!--", "&#", "9" * 5000]

LAYOUTS = {
    "no hints at all": f"""<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><p>{OTHER} <a href=x>more</a></div></div><div>{OTHER}</div>""",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>{OTHER}</table>",
    "longer comments": f"""<div>{ARTICLE_HTML}</div><section id="readerComments">
        {f"<article><p>{FIRST}</p></article>" * 9}</section>""",
    "furniture inside": f"""<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">
        {OTHER}</div><p>Short.<span hidden>x</span><aside>{OTHER}</aside><ul>{LINKS}</ul><p>{SECOND}
        <form><label>Mail</label><input></form><footer>{OTHER}</footer></article>""",
    "a form around all": f"<form><nav>{LINKS}</nav><div class='has-sidebar'>{ARTICLE_HTML}</div></form>",
    "a title outside": f"""<header><h1>Site</h1></header><div><h1>Title</h1><div><p>{FIRST}<p>Short.
        <p>{SECOND}</div></div><div>{OTHER}</div>""",
    "two parts": f"""<div><div><h1>Title</h1><p>{FIRST}</div></div><ul>{LINKS}</ul>
        <div><div><p>Short.<p>{SECOND}</div></div><div>{OTHER}</div>""",
    "uneven sections": f"""<div><h1>Title</h1><div class=part><p>{FIRST}</div>
        <div class=part><h2>Short.</h2><p>{SECOND}</div><div class=x7>{LINKS}</div></div>""",
    "unnamed comments": f"""<div class=a1>{ARTICLE_HTML}</div><div class=b2>
        {f"<div><a href=u>name</a><p>{SECOND}</p></div>" * 5}</div>""",
    "unnamed comments inside": f"""<article>{ARTICLE_HTML}<div><h3>Two answers</h3>
        {f"<div><b>name</b><p>{FIRST}</p></div>" * 2}</div></article>""",
    "nested articles": f"<article>{ARTICLE_HTML}<article><p>{FIRST}</article></article>",
    "a header in main": f"""<main><header><h1>Title</h1></header><div><p>{FIRST}<p>Short.
        <p>{SECOND}</div></main><div>{OTHER}</div>""",
    "the site's name as h1": f"""<div><h1>Name of the site</h1>{OTHER}</div>
        <div>{ARTICLE_HTML.replace("h1", "h2")}</div>""",
    "a longer notice": f"<div>{f'<p>{FIRST}' * 5}</div><article>{ARTICLE_HTML}</article>",
    "more links than story": f"<div>{ARTICLE_HTML}<ul>{LINKS * 60}</ul></div>",
    "a post's header": f"""<div><div class="post-header"><h1>Title</h1></div><p>{FIRST}<p>Short.
        <p>{SECOND}</div>""",
    "line breaks": f"<ul>{LINKS}</ul><div><h1>Title</h1>{FIRST}<br><br>Short.<br>{SECOND}</div>",
    "scripts": f"""<head><title>T</title><style>p {{}}</style></head>
        <script>a = "</p>{FIRST}"</script><!-- <p>{FIRST}</p> -->
        <main>{ARTICLE_HTML}<noscript>{OTHER}</noscript></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    "marking, least", [*zip(layouts.MARKUP_STYLES, (0.99, 0.95, 0.9))]
)
def test_exact_match_rate_on_random_layouts_meets_threshold(marking, least):
    pages = [layouts.Page(seed, marking) for seed in range(300)]
    assert (
        sum(main_text(page.html).split("\n") == page.blocks for page in pages)
        >= least * 300
    )


@pytest.mark.parametrize(
    "before, after", [("", ""), (FIRST, SECOND)], ids=["alone", "in between"]
)
def test_labelled_steps_are_not_classified_as_comments(before, after):
    steps = f"<div><b>Step</b><p>{OTHER}</p></div>" * 3
    text = main_text(
        f"<article><h1>Title</h1><p>{before}<div>{steps}</div><p>{after}</article>"
    )
    assert text.split("\n") == [
        *filter(None, ["Title", before, *["Step", OTHER] * 3, after])
    ]


def test_decodes_entities_once_and_joins_inline_text():
    page = "<p> A&amp;lt;B &#x1F600;\n\t un<b>break</b>able <a href=x>link</a>,<svg>1</svg> end"
    assert main_text(page) == "A&lt;B 😀 unbreakable link, end"


def test_text_density_matches_formula():
    nodes = parse(
        f"<div><p>{'x' * 30}<p>{'y' * 6}<a href=z>link</a></div><p>{'w' * 10}"
    )
    measure(nodes)
    block = nodes[1]
    assert (block.chars, block.link_chars, block.tags, block.links) == (40, 4, 3, 1)
    base = math.log(40 / 36 * 4 + 4 / 50 * 40 + math.e)
    assert block.density == pytest.approx(40 / 3 * math.log(40 / 4 * 3 / 1, base))
    assert block.density_sum == pytest.approx(
        sum(child.density for child in block.children)
    )


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_whitespace_normalized_blocks(page):
    text = main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_returns_article_blocks(spark, medium_data):
    expected = Counter()
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert samples.row_multiset(queries.page_texts(spark, medium_data)) == expected


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain 😀 & 1 < 2 &amp": "plain 😀 & 1 < 2 &",
        "<p>cut short<script>var a": "cut short",
        "<p>unfinished" + "<a " * 50_000: "unfinished",
        "<div>" * 20_000 + "deep": "deep",
        "<p>line" * 20_000: "\n".join(["line"] * 20_000),
    }
    pages_df = samples.documents(
        spark, [(None, "old")] * 2 * len(expected_by_html), html=[*expected_by_html] * 2
    )
    actual = samples.row_multiset(extract_main_text(pages_df), "text", "n_chars")
    assert actual == Counter(
        (text, len(text)) for text in [*expected_by_html.values()] * 2
    )
    assert extract_main_text(samples.documents(spark, [], html=[])).isEmpty()
