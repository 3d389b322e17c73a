"""The article of a web page, found by composite text density.

Every element of the page has a density: its characters outside links for each of its tags. The
element whose children have the largest sum of densities lies in the article, and the smallest density
on the way from it to the body is the threshold. Of every subtree that reaches the threshold the part
with the largest sum is kept whole, so an article may consist of many sections. Headings and other
short texts around the kept parts fall below the threshold but belong to the article too. Parts that
say what they are, such as menus, forms or comments, count for nothing and are left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S)
_LABEL = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
#: Words in an element's class, id or role that mark it as no part of the article.
LABELS_LEFT_OUT = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: A class with one of these words, such as ``no-sidebar``, ``ad-free`` or ``has-menu``, says nothing about the element itself.
ABOUT_OTHERS = {"free", "has", "hide", "no", "non", "not", "with", "without"}
#: A header with one of these words belongs to the article.
OF_ARTICLE = {"article", "entry", "post", "story"}
#: Labels of things that may be longer than an article; any other label is taken back where it hides nearly all of the text.
NEVER_ARTICLE = {
    "ad", "ads", "advert", "advertisement", "comment", "comments", "cookie", "cookies", "disqus", "notice", "popup", "promo", "sponsored",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end an open one of the same kind, and the elements in which they stand.
ENDS_ITSELF = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ()}
#: Elements that may hold anything. Outside an article element, short ones before or after the kept parts are no part of it.
GENERAL = {"div", "article"}


class Element:
    """An element with its text pieces and children in page order, and what lies below it."""

    __slots__ = ("name", "parent", "parts", "left_out", "chars", "linked", "tags", "total", "densest", "whole", "holds", "marked")

    def __init__(self, name: str, parent: Element | None, left_out: bool) -> None:
        self.name, self.parent, self.left_out = name, parent, left_out
        self.parts: list[str | Element] = []
        self.chars = self.linked = self.tags = 0
        self.total = 0.0
        self.densest = self  # the block in this subtree with the largest total
        self.whole = self.holds = False  # kept as it is, or above an element that is
        self.marked: Element | None = None  # the outermost element that only its label leaves out

    def density(self) -> float:
        """Characters outside links for each tag."""
        return (self.chars - self.linked) / max(1, self.tags)


def _marks(attributes: str) -> set[str]:
    """Words that mark an element as no part of the article, from its class, id and role."""
    found: set[str] = set()
    for value in _LABEL.findall(attributes) if "=" in attributes else []:
        for label in value.lower().split():
            words = set(re.split(r"[^a-z]+", label))
            if not words & ABOUT_OTHERS:
                found |= words & LABELS_LEFT_OUT | (words & {"header"} if not words & OF_ARTICLE else set())
    return found


def parse(page: str, kept: frozenset[int] = frozenset()) -> list[Element]:
    """All elements in the order of their start tags; the first is the page. Labels don't leave out those at ``kept``.

    An element that its label leaves out counts its characters outside links in ``chars``.
    """
    top = Element("page", None, False)
    elements, open_, at = [top], top, 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not open_.left_out:
            open_.parts.append(html.unescape(text) if "&" in text else text)
        elif open_.marked and open_.name not in RAW | {"a"}:
            open_.marked.chars += len(text.strip())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            closed = open_
            while closed.parent and closed.name != name:
                closed = closed.parent
            open_ = closed.parent or open_
            continue
        if name not in INLINE:
            open_ = _end_implied(open_, name)
        marks = _marks(tag[3]) if name not in ("html", "body", "article", "main") and len(elements) not in kept else set()
        if _within(open_, "article"):
            marks.discard("header")
        elif name == "header" and not OF_ARTICLE & set(re.split(r"[^a-z]+", tag[3].lower())):
            marks.add("header")
        element = Element(name, open_, open_.left_out or name in LEFT_OUT or bool(marks))
        if element.left_out and name not in LEFT_OUT:
            element.marked = open_.marked if open_.left_out else None if marks & NEVER_ARTICLE else element
        elements.append(element)
        open_.parts.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            open_ = element
    return elements


def _end_implied(open_: Element, name: str) -> Element:
    """Where a block element goes: it ends an open paragraph, and an open element of its own kind."""
    for kind in dict.fromkeys(("p", name)):
        holders, e = ENDS_ITSELF.get(kind), open_
        while holders is not None and e.parent and e.name != kind and e.name not in holders and (e.name in INLINE or e.name in ENDS_ITSELF):
            e = e.parent
        if holders is not None and e.name == kind:
            open_ = e.parent or open_
    return open_


def _within(e: Element | None, name: str) -> bool:
    while e and e.name != name:
        e = e.parent
    return e is not None


def _elements(page: str) -> list[Element]:
    """The elements of a page. A label leaves none out that holds over three quarters of the text outside links."""
    kept: frozenset[int] = frozenset()
    while True:
        elements = parse(page, kept)
        texts = sum(len(p.strip()) for e in elements if e.name != "a" for p in e.parts if isinstance(p, str))
        marked = {k: e.chars for k, e in enumerate(elements) if e.marked is e}
        most = max(marked, key=marked.get, default=None)
        if most is None or 4 * marked[most] <= 3 * (texts + sum(marked.values())):
            return elements
        kept |= {most}


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by spaces; empty if the page has no text outside left-out parts."""
    elements = _elements(page or "")
    for e in reversed(elements):
        e.chars += sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.name == "a":
            e.linked = e.chars
        inner = [p for p in e.parts if isinstance(p, Element) and not p.left_out]
        e.total = sum(p.density() for p in inner if p.name not in VOID) or e.density()
        if e.parent and not e.left_out:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
            e.parent.tags += e.tags + 1
        e.densest = max([e, *(p.densest for p in inner)], key=lambda b: -1.0 if b.name in INLINE else b.total)
    _mark(elements)
    pieces: list[str] = []
    _collect(elements[0], pieces)
    return _SPACE.sub(" ", "".join(pieces)).strip()


def _mark(elements: list[Element]) -> None:
    """Find the threshold and the subtrees that are kept whole."""
    e = elements[0].densest
    threshold = e.density()
    while e.parent and e.name != "body":
        e = e.parent
        threshold = min(threshold, e.density())
    ahead = [elements[0]]
    while ahead:
        e = ahead.pop()
        if not e.whole and e.density() >= threshold:
            e.densest.whole = True
        if not e.whole:
            ahead += [p for p in e.parts if isinstance(p, Element) and not p.left_out]
    for e in reversed(elements):
        if e.parent and (e.whole or e.holds):
            e.parent.holds = True


def _around(e: Element) -> list[str | Element]:
    """What belongs to the article of an element that holds kept parts: these and the texts around them, but no lists of links."""
    lines = [list(g) for _, g in groupby(e.parts, lambda p: id(p) if isinstance(p, Element) and p.name not in INLINE | VOID else 0)]
    kept = [k for k, line in enumerate(lines) if any(isinstance(p, Element) and (p.whole or p.holds) for p in line)]
    found: list[str | Element] = []
    for k, line in enumerate(lines):
        chars = sum(len(p.strip()) if isinstance(p, str) else p.chars for p in line)
        links = sum(p.linked for p in line if isinstance(p, Element))
        general = isinstance(line[0], Element) and line[0].name in GENERAL
        if k in kept or 2 * links <= chars and (not general or kept[0] < k < kept[-1] or _within(e, "article")):
            found += line
    return found


def _collect(top: Element, pieces: list[str]) -> None:
    ahead: list[str | Element] = [top]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.left_out:
            edge = [] if part.name in INLINE else [" "]
            ahead += edge + (_around(part) if part.holds else part.parts)[::-1] + edge


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (with ``html``).

    A null or empty html gives an empty text. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            found = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), *found], ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars long")
