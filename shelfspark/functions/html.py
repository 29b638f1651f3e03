"""What stored shop pages say, as Spark columns.

Pages are loose HTML: upper-case tags, any quoting, unclosed ``<p>``, comments
with decoy product blocks, scripts that hold markup. Which link or price
belongs to an element depends on where the element ends, and nesting is beyond
Spark's expressions. So a page's tags are read once, in an Arrow-batched
function beside the scan, into a list of elements in document order with their
depth and content; every field is then a lookup in that list. Character
references are decoded once, as browsers do.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The Python code of this module runs inside tasks; executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_CONTENT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: A start or end tag; quoted attribute values may hold '>'.
TAG = re.compile(r"<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end a paragraph left open.
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Element(NamedTuple):
    """``begin`` and ``end`` bound the content between its tags in the page's
    text; ``after`` is the place in the page's list at which the elements inside
    it end."""

    name: str
    depth: int
    tag: str
    begin: int
    end: int
    after: int

    def attribute(self, name: str) -> str | None:
        """The decoded value; the last one if it is given twice."""
        found = [m for m in ATTRIBUTE.finditer(self.tag) if m[1].lower() == name]
        return unescape(found[-1][2] or found[-1][3] or found[-1][4] or "") if found else None


class Page(NamedTuple):
    """A page without comments and scripts, and its elements in document order."""

    text: str
    elements: list[Element]

    def where(self, name: str | None = None, token: str | None = None, value: str | None = None, inside: int | None = None) -> Iterator[int]:
        """Places of the elements of a name, with a word in their class or with
        exactly that class, in the whole page or inside one element."""
        for i in range(0 if inside is None else inside + 1, len(self.elements) if inside is None else self.elements[inside].after):
            element = self.elements[i]
            if name in (None, element.name):
                kind = None if token is value is None else element.attribute("class") or ""
                if (token is None or token in kind.split()) and (value is None or value == kind):
                    yield i

    def content(self, i: int) -> str:
        """The text of an element, without tags."""
        return element_text(self.text[self.elements[i].begin:self.elements[i].end])


def read_page(html: str) -> Page:
    """List all elements of a page in one pass over its tags.

    An end tag closes the nearest open element of its name with all inside it,
    and is ignored if there is none. What is never closed runs to the end of its
    parent; a paragraph also ends at a block, a list item at the next one."""
    page = NOT_CONTENT.sub("", html)
    found, spans, stack, count = [], [], [], Counter()

    def close(name: str, at: int) -> None:
        while True:
            last = stack.pop()
            count[found[last][0]] -= 1
            spans[last][1:] = at, len(found)
            if found[last][0] == name:
                return

    for tag in TAG.finditer(page):
        name = tag[2].lower()
        if tag[1]:
            if count[name]:
                close(name, tag.start())
            continue
        if name in ENDS_P and count["p"]:
            close("p", tag.start())
        if name == "li" and count["li"]:
            around = next(found[i][0] for i in reversed(stack) if found[i][0] in ("li", "ul", "ol"))
            if around == "li":
                close("li", tag.start())
        found.append((name, len(stack), tag[3]))
        spans.append([tag.end(), tag.end(), len(found)])
        if name not in VOID and not tag[3].endswith("/"):
            stack.append(len(found) - 1)
            count[name] += 1
    for i in stack:
        spans[i][1:] = len(page), len(found)
    return Page(page, [Element(*tag, *span) for tag, span in zip(found, spans, strict=True)])


def element_text(content: str) -> str:
    """The text of an element's content: tags removed, references decoded once."""
    return unescape(TAG.sub("", content) if "<" in content else content)


def product_links(html: str, token: str = "image_container") -> list[str]:
    """The href of the first link inside each element of that class."""
    page = read_page(html)
    links = [next(page.where("a", inside=i), None) for i in page.where(token=token)]
    return [href for i in links if i is not None and (href := page.elements[i].attribute("href")) is not None]


def next_link(html: str) -> str | None:
    """The href of the link in the first list item of class 'next'."""
    page = read_page(html)
    item = next(page.where("li", token="next"), None)
    link = None if item is None else next(page.where("a", inside=item), None)
    return None if link is None else page.elements[link].attribute("href")


def book_fields(html: str, level: int = 3) -> dict[str, str | None]:
    """The fields of a detail page; those without an element are left out.

    All but the category come from the main product block. The category is item
    ``level`` of the breadcrumb list."""
    page, out = read_page(html), {}
    crumbs = next(page.where("ul", token="breadcrumb"), None)
    items = [] if crumbs is None else [*page.where("li", inside=crumbs)]
    if len(items) >= level:
        out["category"] = page.content(items[level - 1]).strip()
    main = next(page.where("div", value="col-sm-6 product_main"), None)
    if main is None:
        return out
    first = lambda *a, **k: next(page.where(*a, inside=main, **k), None)
    if (title := first("h1")) is not None:
        out["name"] = page.content(title)
    if (rating := first("p", token="star-rating")) is not None:
        out["stars"] = next(iter(page.elements[rating].attribute("class").split()[1:]), None)
    if (price := first("p", token="price_color")) is not None:
        out["price"] = page.content(price)[1:]  # after the currency sign
    if (stock := first("p", value="instock availability")) is not None:
        out["availability"] = page.content(stock).strip()[:8]
    return out


def from_page(read: Callable[[str], Any], html: Column, kind: str) -> Column:
    """What ``read`` finds in each page, as a column of type ``kind``; NULL for NULL."""
    @F.arrow_udf(kind)
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([None if p is None else read(p) for p in pages.to_pylist()], arrow)

    arrow = {"string": pa.string(), "array<string>": pa.list_(pa.string())}.get(kind) or pa.struct([(f.split(":")[0], pa.string()) for f in kind[7:-1].split(",")])
    return column(html)
