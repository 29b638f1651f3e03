"""A small tree-building reader of the shop's pages on the standard library's
``html.parser``, used to check the regex extraction independently."""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"img", "br", "meta", "link", "input", "hr", "source", "wbr", "area", "base", "col"}
CLOSES_P = {"p", "div", "ul", "ol", "li", "h1", "h2", "h3", "h4", "h5", "h6", "table", "section",
            "article", "aside", "header", "footer", "form", "blockquote", "pre", "hr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children = []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def classes(self):
        return (self.attrs.get("class") or "").split()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and self._open("p"):
            self._close("p")
        if tag == "li" and self._open("li", stop={"ul", "ol"}):
            self._close("li")
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.cur.tag == tag:
            self.cur = self.cur.parent

    def handle_endtag(self, tag):
        if self._open(tag):
            self._close(tag)

    def handle_data(self, data):
        if self.cur.tag in ("script", "style"):
            return
        self.cur.children.append(data)

    def _open(self, tag, stop=()):
        n = self.cur
        while n is not None and n.tag != "#root":
            if n.tag == tag:
                return True
            if n.tag in stop:
                return False
            n = n.parent
        return False

    def _close(self, tag):
        while self.cur.tag != tag:
            self.cur = self.cur.parent
        self.cur = self.cur.parent


def parse(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _first(nodes):
    return next(iter(nodes), None)


def book_fields(html: str) -> dict:
    root = parse(html)
    main = _first(n for n in root.iter() if n.tag == "div" and n.attrs.get("class") == "col-sm-6 product_main")
    out = {"name": None, "category": None, "stars": None, "price": None, "availability": None}
    ul = _first(n for n in root.iter() if n.tag == "ul" and "breadcrumb" in n.classes())
    if ul is not None:
        items = [n for n in ul.iter() if n.tag == "li"]
        if len(items) >= 3:
            out["category"] = items[2].text().strip()
    if main is None:
        return out
    h1 = _first(n for n in main.iter() if n.tag == "h1")
    if h1 is not None:
        out["name"] = h1.text()
    star = _first(n for n in main.iter() if n.tag == "p" and "star-rating" in n.classes())
    if star is not None:
        words = star.classes()
        out["stars"] = words[1] if len(words) > 1 else None
    price = _first(n for n in main.iter() if n.tag == "p" and "price_color" in n.classes())
    if price is not None:
        out["price"] = price.text()[1:]
    avail = _first(n for n in main.iter() if n.tag == "p" and n.attrs.get("class") == "instock availability")
    if avail is not None:
        out["availability"] = avail.text().strip()[:8]
    return out


def listing_hrefs(html: str) -> list[str]:
    root = parse(html)
    hrefs = []
    for n in root.iter():
        if "image_container" in n.classes():
            a = _first(x for x in n.iter() if x.tag == "a")
            if a is not None and "href" in a.attrs:
                hrefs.append(a.attrs["href"])
    return hrefs


def page_no(url: str):
    m = re.search(r"/page-([0-9]+)\.html$", url)
    return int(m.group(1)) if m else None


def next_href(html: str):
    root = parse(html)
    li = _first(n for n in root.iter() if n.tag == "li" and "next" in n.classes())
    if li is None:
        return None
    a = _first(x for x in li.iter() if x.tag == "a")
    return a.attrs.get("href") if a is not None else None
