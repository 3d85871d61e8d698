"""Extract the main text of web pages using composite text density.

Articles have many characters per tag and little link text. Each node is scored on that basis, and
the node with the highest sum of child densities is the main content. See Sun, Song and Liao,
"DOM based content extraction via text density" (2011). Pages are independent: no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import e, log
from operator import indexOf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import make_text_udf, valid_text
from tillmark.llm.dom import HEADINGS, TEXT, Node, parse
from tillmark.llm.threads import remove_comment_threads

# Minimum density sum of an additional content subtree, as a fraction of the main subtree's.
_MIN_SHARE = 0.5
# Thresholds for detecting menus within an article: minimum link count, minimum fraction of link
# text, and the sentence length that every run of non-link text must stay below.
_MENU_LINKS = 3
_MENU_SHARE = 0.7
_SENTENCE_CHARS = 50
# Elements that can be part of an article but never its root.
_TEXT_BLOCK_TAGS = {"p", "pre", "blockquote", "li", "ul", "ol", "dl", "dd", *HEADINGS}
# Density sums decay by a factor for each element exited on the path from the headline. Exiting a
# landmark is penalized more heavily, because landmarks explicitly mark the main content.
_LANDMARK_TAGS = ("article", "main")
_BEYOND_ELEMENT, _BEYOND_LANDMARK = 0.5, 0.02


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's main `text`, and add its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by one newline; `<br>` ends a block. Null, empty and boilerplate-only pages produce an empty
    string. Each row is processed independently, regardless of its length or nesting depth.
    Other columns pass through, but existing `text` and `n_chars` columns are overwritten.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(map(main_text, documents.to_pylist()), pa.string())

    extracted_df = pages.withColumn(
        "text", make_text_udf(extract, "string")(valid_text("html"))
    )
    return extracted_df.drop("html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = remove_comment_threads(parse(html))
    measure(nodes)
    content = {root for root in _content_roots(nodes) if root.link_chars < root.chars}
    for node in nodes:
        if node.parent in content and not _is_menu(node):
            content.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content)


def measure(nodes: list[Node]) -> None:
    """Compute each node's counts, composite density and sum of child densities in place."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        if node.tag == TEXT:
            node.longest_plain = node.chars - node.link_chars
        parent.longest_plain = max(parent.longest_plain, node.longest_plain)
        parent.tags += node.tags + (node.tag != TEXT)
    page_link_ratio = max(1, body.link_chars) / max(1, body.chars)
    for node in nodes:
        if node.chars:
            node.density = composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted to favour low link density relative to the page."""
    chars, tags = node.chars, max(1, node.tags)
    inverse_link_ratio = chars / max(1, node.link_chars) * tags / max(1, node.links)
    link_weight = chars / max(1, chars - node.link_chars) * node.link_chars
    return (
        chars
        / tags
        * log(inverse_link_ratio, log(link_weight + page_link_ratio * chars + e))
    )


def _content_roots(nodes: list[Node]) -> Iterator[Node]:
    """Yield the article root around the highest density sum, then any additional content roots.

    Sums are weighted by proximity to the headline, so a long notice does not outrank a short
    article. The threshold is the minimum density on the path from the body to the best subtree.
    A side branch that meets it adds its own best subtree, if that has a large enough density sum
    and similar markup.
    """
    headline, section = _find_headline(nodes)
    weighted_sums = _weighted_sums(nodes, section)
    best_subtree = {node: node for node in nodes}
    for node in reversed(nodes[1:]):
        best_subtree[node.parent] = max(
            best_subtree[node.parent], best_subtree[node], key=weighted_sums.get
        )
    main_node = best_subtree[nodes[0]]
    path = list(_self_and_ancestors(main_node))
    threshold = min(node.density for node in path)
    path = path[_article_level(path, section) :]
    yield path[0]
    yield from _article_siblings(path[0], headline, threshold)

    for child, parent in pairwise(path):
        for branch in parent.children:
            candidate = best_subtree[branch]
            is_content = (
                candidate.density_sum >= _MIN_SHARE * main_node.density_sum
                and candidate.is_like(main_node)
            )
            if branch is not child and branch.density >= threshold and is_content:
                yield candidate


def _find_headline(nodes: list[Node]) -> tuple[Node | None, Node | None]:
    """Return the longest `h1` (or else `main`) and its nearest landmark or ancestor with body text."""
    candidates = (
        n for n in nodes if n.tag in ("h1", "main") and n.link_chars < n.chars
    )
    headline = max(
        candidates, key=lambda n: (n.tag == "h1", n.in_article, n.chars), default=None
    )
    for node in _self_and_ancestors(headline):
        has_body_text = node.chars - node.link_chars - headline.chars >= _SENTENCE_CHARS
        if has_body_text or node.tag in _LANDMARK_TAGS:
            return headline, node
    return headline, None


def _weighted_sums(nodes: list[Node], section: Node | None) -> dict[Node, float]:
    weights, weight = {}, 1.0
    for node in _self_and_ancestors(section):
        weights[node] = weight
        weight *= _BEYOND_LANDMARK if node.tag in _LANDMARK_TAGS else _BEYOND_ELEMENT
    for node in nodes:
        weights.setdefault(node, weights.get(node.parent, 1.0))
    return {node: weight * node.density_sum for node, weight in weights.items()}


def _article_level(path: list[Node], section: Node | None) -> int:
    """Return the article root's index in `path`, which may start at a nested table or box."""
    is_article_root = (
        n.tag == "article" if path[0].in_article else n.tag not in _TEXT_BLOCK_TAGS
        for n in path
    )
    levels = [indexOf(is_article_root, True)]
    if section in path[:-1] and not path[0].in_article:
        section_path = enumerate(path[: path.index(section) + 1])
        levels += (
            level
            for level, node in section_path
            if any(c.tag == "p" for c in node.children)
        )
    return max(levels)


def _article_siblings(
    article: Node, headline: Node | None, threshold: float
) -> Iterator[Node]:
    """Yield the siblings that belong to an article: its title, lead and similar sections."""
    siblings = article.parent.children if article.parent else [article]
    article_index = siblings.index(article)
    # If the article starts with its own heading, treat a headline elsewhere as the site name.
    has_title = any(child.tag in HEADINGS for child in article.children[:1])
    headline_nodes = {
        n
        for n in _self_and_ancestors(headline)
        if n.links < _MENU_LINKS and not has_title
    }
    title_indices = (
        i
        for i in range(article_index)
        if siblings[i].tag in HEADINGS or siblings[i] in headline_nodes
    )
    title_index = max(title_indices, default=None)
    if title_index is not None:
        yield siblings[title_index]
        yield from (
            lead
            for lead in siblings[title_index:article_index]
            if lead.density >= threshold
        )
    if not article.in_article and (
        title_index is not None or article.style or article.tag == "section"
    ):
        sections = (node for node in siblings[title_index:] if node.is_like(article))
        yield from (node for node in sections if node.longest_plain >= _SENTENCE_CHARS)


def _is_menu(node: Node) -> bool:
    mostly_links = (
        node.links >= _MENU_LINKS and node.link_chars > _MENU_SHARE * node.chars
    )
    return mostly_links and node.longest_plain < _SENTENCE_CHARS


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
