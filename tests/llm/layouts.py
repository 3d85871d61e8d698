"""Synthetic web pages for tests, randomly assembled from common page components."""

import random
from collections.abc import Iterator

from tests.llm import samples

# How page sections are marked up: semantic elements, descriptive class names, or no hints.
MARKUP_STYLES = ("elements", "classes", "nothing")

_ELEMENTS = {
    "top": "header",
    "menu": "nav",
    "side": "aside",
    "bottom": "footer",
    "story": "article",
    "middle": "main",
}
_CLASSES = {
    "top": ["site-header", "masthead", "topbar"],
    "menu": ["nav", "mainMenu", "links"],
    "side": ["sidebar", "widget-area", "col-right"],
    "bottom": ["footer", "colophon", "bottom"],
    "story": ["post", "entry-content", "story"],
    "middle": ["main", "content", "container"],
    "notice": ["cookie-notice", "alert", "disclaimer"],
    "advert": ["ad", "adbox", "sponsored"],
    "thread": ["comments", "discussion", "responses"],
    "remark": ["comment", "item"],
    "body": ["text", "body"],
}


class Page:
    """A generated page with its `html` and the expected text `blocks` of its article."""

    def __init__(self, seed: int, markup_style: str):
        self._chance = random.Random(seed)
        self._marking = markup_style
        self._classes = {
            part: (
                f"c{index}" if markup_style == "nothing" else self._chance.choice(names)
            )
            for index, (part, names) in enumerate(_CLASSES.items())
        }
        self.blocks: list[str] = []
        headline = self._block("h1", 3, 9)
        body = "".join(self._body())
        body = self._part("body", body) if self._sometimes() else body
        comments = (
            self._part("thread", "".join(self._remarks()))
            if self._sometimes(0.6)
            else ""
        )
        nested, trailing = (comments, "") if self._sometimes() else ("", comments)
        main = self._part(
            "middle", self._part("story", headline + body + nested) + trailing
        )
        sidebar = self._part(
            "side", f"<h3>About</h3><p>{self._words(10, 60)}</p>{self._links()}"
        )
        columns = self._chance.choice([main, sidebar + main, main + sidebar])
        notice = self._part(
            "notice", f"<p>{self._words(15, 50)}</p><button>OK</button>"
        )
        parts = [
            self._part("top", f"<a href='/'>Site</a><p>{self._words(3, 8)}</p>"),
            self._part("menu", self._links()),
            f"<div>{columns}</div>" if self._sometimes(0.5) else columns,
            self._part("bottom", f"<p>{self._words(5, 40)}</p>{self._links()}"),
        ]
        parts.insert(self._chance.choice([0, 2, 4]), notice)
        title = f"{self.blocks[0]} | Site" if self._sometimes(0.7) else "Site"
        self.html = f"<html><head><title>{title}</title></head><body>{''.join(parts)}</body></html>"

    def _body(self) -> Iterator[str]:
        yield self._block("p", 10, 120)
        for _ in range(self._chance.choice([0, 1, 2, 4, 8, 16])):
            match self._chance.randrange(12):
                case 0:
                    yield self._block("h2", 2, 6)
                case 1:
                    yield f"<ul>{self._blocks(4, 'li', 2, 30)}</ul>"
                case 2:
                    yield f"<blockquote>{self._blocks(2, 'p', 10, 80)}</blockquote>"
                case 3:
                    rows = (
                        f"<tr>{self._blocks(3, 'td', 1, 25)}</tr>" for _ in range(3)
                    )
                    yield f"<table>{''.join(rows)}</table>"
                case 4:
                    yield f"<div>{self._blocks(3, 'p', 20, 100)}</div>"
                case 5 if self._marking != "nothing":
                    yield self._part("advert", self._words(5, 20))
                case 6:
                    self.blocks.append(text := self._words(20, 60))
                    first, rest = text.split(" ", 1)
                    yield f"<p><a href='/more'>{first}</a> {rest}</p>"
            yield self._block("p", 3, 120)

    def _remarks(self) -> Iterator[str]:
        yield "<h3>What readers say</h3>"
        template = self._chance.choice(
            ["<a href='/u'>{}</a>", "<b>{}</b>", "<div>{} wrote:</div>"]
        )
        for _ in range(self._chance.randint(2, 9)):
            author = template.format(self._words(1, 2))
            yield self._part("remark", f"{author}<p>{self._words(5, 80)}</p>")

    def _part(self, part: str, content: str) -> str:
        if self._marking == "elements" and part in _ELEMENTS:
            return f"<{_ELEMENTS[part]}>{content}</{_ELEMENTS[part]}>"
        return f"<div class='{self._classes[part]}'>{content}</div>"

    def _links(self) -> str:
        count = self._chance.randint(3, 9)
        items = (
            f"<li><a href='/{n}'>{self._words(1, 4)}</a></li>" for n in range(count)
        )
        return f"<ul>{''.join(items)}</ul>"

    def _blocks(self, count: int, tag: str, min_words: int, max_words: int) -> str:
        return "".join(self._block(tag, min_words, max_words) for _ in range(count))

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        self.blocks.append(self._words(min_words, max_words))
        return f"<{tag}>{self.blocks[-1]}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        return samples.generate_text(
            self._chance.getrandbits(32), self._chance.randint(min_words, max_words)
        )

    def _sometimes(self, probability: float = 0.3) -> bool:
        return self._chance.random() < probability
