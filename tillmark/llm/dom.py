"""Lenient HTML parsing into a tree of block elements, with markup-based boilerplate removal."""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline formatting elements and page-level wrappers, which do not become tree nodes.
_TRANSPARENT_TAGS = set(
    """abbr acronym b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark
    nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
# Elements whose content is not readable text.
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad adbox ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs
    colophon comment commentlist comments consent cookie cookies copyright disclaimer footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination paywall
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
# Classes that describe the page's state or topic rather than the element, e.g. `has-sidebar`.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate references to eight digits (already beyond Unicode), as `int` rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
}
TEXT = "#text"


class Node:
    """A block element or text node. `style` holds the CSS class, and counts cover the subtree."""

    def __init__(self, tag: str, parent: "Node | None", style: str = ""):
        self.tag = tag
        self.parent = parent
        self.style = style
        self.furniture = False
        self.children: list[Node] = []
        self.text = ""
        self.hidden = tag in _NON_TEXT_TAGS or (parent is not None and parent.hidden)
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.chars = self.link_chars = self.tags = self.links = self.longest_plain = 0
        self.density = self.density_sum = 0.0

    def is_like(self, other: "Node") -> bool:
        """Return whether both elements have the same tag, class and `in_article` flag."""
        same_markup = self.tag == other.tag and self.style == other.style
        return same_markup and self.in_article == other.in_article


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Bad markup is repaired, never rejected."""
    builder = _TreeBuilder()
    builder.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
    builder.close()
    _mark_boilerplate_containers(builder.nodes)
    return _remove_boilerplate(builder.nodes)


def _mark_boilerplate_containers(nodes: list[Node]) -> None:
    """Flag elements with multiple boilerplate children and no other content except subheadings."""
    boilerplate_counts = Counter()
    content_nodes = set()
    for node in reversed(nodes[1:]):
        if node.furniture or (
            node not in content_nodes and boilerplate_counts.get(node, 0) > 1
        ):
            node.furniture = True
            boilerplate_counts[node.parent] += 1
        elif (node.text or node in content_nodes) and (
            node.tag == "h1" or node.tag not in HEADINGS
        ):
            content_nodes.add(node.parent)


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop hidden and boilerplate subtrees, and attach the remaining nodes to their parents.

    A non-header element with most of the text and an `h1` or `main` is a page wrapper and is kept.
    """
    subtree_chars, title_containers = Counter(), set()
    for node in reversed(nodes):
        subtree_chars[node] += node.chars
        subtree_chars[node.parent] += subtree_chars[node]
        if node.tag in ("h1", "main") or node in title_containers:
            title_containers.update((node, node.parent))
    body = nodes[0]
    content_nodes = {body: None}
    for node in nodes[1:]:
        is_wrapper = (
            node in title_containers
            and node.tag != "header"
            and 2 * subtree_chars[node] > subtree_chars[body]
        )
        if (
            node.parent in content_nodes
            and not node.hidden
            and (is_wrapper or not node.furniture)
        ):
            content_nodes[node] = None
            node.parent.children.append(node)
    return list(content_nodes)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        self._open = Counter()
        self._run: list[str] = []
        self._link_chars = self._links = 0
        self._in_link = False
        self._muted: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_run()
        elif tag == "a" or tag in _TRANSPARENT_TAGS:
            if self._muted[-1:] == [tag] or self._mutes(tag, dict(attrs)):
                self._muted.append(tag)
            if tag == "a":
                self._in_link = any(name == "href" for name, _ in attrs)
                self._links += self._in_link
        else:
            self._open_block(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._muted[-1:] == [tag]:
            self._muted.pop()
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._close_block() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._current.hidden and not self._muted:
            self._run.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do. Reparsing it takes quadratic time."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._current.parent:
            self._close_block()
        self.end_run()

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if self._current.hidden:
            return
        if text := " ".join("".join(self._run).split()):
            node = Node(TEXT, self._current)
            node.text, node.chars = text, len(text)
            node.link_chars = min(self._link_chars, len(text))
            node.links = node.tags = max(self._links, int(node.link_chars > 0))
            self.nodes.append(node)
        self._run, self._link_chars, self._links = [], 0, 0

    def _mutes(self, tag: str, attributes: dict) -> bool:
        """Return whether to skip an inline element's text because it is hidden or boilerplate."""
        if not attributes or tag in ("html", "body") or self._open["pre"]:
            return False
        return _is_hidden(attributes) or _is_boilerplate(
            tag, attributes, self._current.in_article
        )

    def _open_block(self, tag: str, attributes: dict) -> None:
        if tag not in _NON_TEXT_TAGS:
            self.end_run()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_block()
        # A nested article is a comment or a teaser, so treat it as boilerplate.
        is_nested_article = tag == "article" and self._current.in_article
        in_content = self._current.in_article or self._open["main"] > 0
        is_boilerplate = is_nested_article or _is_boilerplate(
            tag, attributes, in_content
        )
        self._current = Node(tag, self._current, attributes.get("class") or "")
        self._current.furniture = is_boilerplate
        self._current.hidden |= _is_hidden(attributes)
        self.nodes.append(self._current)
        self._open[tag] += 1

    def _close_block(self) -> str:
        node = self._current
        if not node.hidden:
            self.end_run()
            self._in_link, self._muted = False, []
        self._current = node.parent
        self._open[node.tag] -= 1
        return node.tag


def _is_hidden(attributes: dict) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_boilerplate(tag: str, attributes: dict, in_article: bool) -> bool:
    """Check for boilerplate markers. An article's header is exempt because it holds the title."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and not (in_article and tag in HEADINGS):
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        words = set(
            map(
                str.lower, _CLASS_WORD.findall(_DESCRIPTIVE_CLASS.sub("", class_and_id))
            )
        )
        markers |= _BOILERPLATE_WORDS & words | _BOILERPLATE_ROLES & {
            attributes.get("role")
        }
        in_article |= not words.isdisjoint(("article", "entry", "post", "story"))
    return bool(markers - {"header"} if in_article else markers)
