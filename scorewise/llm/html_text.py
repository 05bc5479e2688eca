"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to the elements around it, half as many with each step. An element's points are
discounted by the share of its text that stands in links. The best container is kept with those of its siblings that score
nearly as well, and with the text directly beside it that is not mostly links. Page furniture is known by its element, and never counts,
or by the words of its class, id and role. Those words only lower the points of what is inside: an element around the best container is
no furniture, whatever it is called, and any other element so marked is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.common import read_table

#: Elements without main text.
FURNITURE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "dialog", "head", "menu",
             "title", "noframes", "textarea"}
#: Elements that can stand in a head; any other ends a head that is still open.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "script", "style", "template"}
#: Words in a class, id or role that mark menus, notices, adverts and comments.
MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
         "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "widget"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: A new element of these ends an open one of the same group.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold the paragraphs of a text; any other passes the points of its own text to the element around it.
CONTAINERS = {"div", "section", "article", "main", "body"}
#: Text inside an element marked as furniture gives this share of its points, but never less than the least weight.
MARKED_WEIGHT, LEAST_WEIGHT = 0.25, 1e-6
SIBLING_SHARE = 0.2
#: Text beside the best container is kept when less than this share of it stands in links.
LINKED_SHARE = 0.25


class Node:
    __slots__ = ("tag", "parent", "hidden", "marked", "weight", "points", "text", "linked", "kept")

    def __init__(self, tag: str, parent: Node | None, hidden: bool = False, marked: bool = False):
        self.tag, self.parent, self.hidden, self.marked = tag, parent, hidden, marked
        self.weight = max(LEAST_WEIGHT, (parent.weight if parent else 1) * (MARKED_WEIGHT if marked else 1))
        self.points, self.text, self.linked, self.kept = 0.0, 0, 0, False

    def score(self) -> float:
        """Points by the share of text outside links; none without text outside marked elements."""
        return self.points * (1 - self.linked / self.text) * (2 if self.tag in ("article", "main") else 1) if self.text else 0.0


class PageTree(HTMLParser):
    """Block elements of a page and its blocks of text in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.node = Node("html", None)
        #: All elements, each after the one around it, and how many of each name are open.
        self.nodes, self.open = [self.node], Counter()
        self.blocks: list[tuple[Node, str, int]] = []
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.node.hidden:
            linked = min(self.linked, len(text))
            self.blocks.append((self.node, text, linked))
            self.node.text += len(text)
            self.node.linked += linked
        self.pieces, self.linked = [], 0

    def close_to(self, tags: set[str], until: set[str]) -> None:
        if not self._inside(*tags):
            return
        node = self.node
        while node.parent and node.tag not in tags and node.tag not in until:
            node = node.parent
        if node.parent and node.tag in tags:
            while self.node is not node.parent:
                self.open[self.node.tag] -= 1
                self.node = self.node.parent

    def leave_head(self) -> None:
        self.flush()
        self.close_to({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.node.tag == "head" and tag not in IN_HEAD or tag == "body" and self._inside("head"):
            self.leave_head()
        if tag == "br":
            self.pieces.append(" ")
        self.in_link = tag == "a" or self.in_link and tag not in BLOCKS
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        furniture, marked = tag in FURNITURE, bool(words & MARKS) and tag not in ("html", "body", "article", "main")
        if tag in VOID and tag != "hr" or not (tag in BLOCKS or furniture or marked):
            return
        self.flush()
        if tag in BLOCKS and tag not in ("html", "hr"):
            self.close_to(ENDS.get(tag, {"p"}), {"table", "ul", "ol", "dl", "article"} if tag in ENDS else {"div", "article"})
        if tag == "header" and not self._inside("article", "main"):
            furniture = True
        if tag != "hr":
            self.node = Node(tag, self.node, self.node.hidden or furniture, marked)
            self.nodes.append(self.node)
            self.open[tag] += 1

    def _inside(self, *tags: str) -> bool:
        return any(self.open[t] for t in tags)

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if tag in BLOCKS or self._inside(tag):
            self.flush()
            self.close_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.node.tag == "head" and data.strip():
            self.leave_head()
        self.pieces.append(data)
        self.linked += len(data) if self.in_link else 0


def parsed(html: str) -> PageTree:
    """The page's tree. A tag that the page ends in is dropped, as browsers do."""
    page, complete = PageTree(), html.rfind(">") + 1
    unfinished = re.compile("<[A-Za-z/!?]").search(html, complete)
    page.feed(html[:unfinished.start()] if unfinished else html)
    page.close()
    page.flush()
    return page


def main_text(html: str | None) -> str:
    """The page's main blocks, joined by line ends; empty if there are none."""
    page = parsed(html or "")
    for node, text, _ in page.blocks:
        above = node if node.tag in CONTAINERS or not node.parent else node.parent
        above.points += node.weight * (1 + text.count(",") + min(len(text) / 100, 3))
    for node in reversed(page.nodes[1:]):
        node.parent.points += node.points / 2
        if not node.marked:
            node.parent.text += node.text
            node.parent.linked += node.linked
    best = max(page.nodes, key=Node.score)
    if not best.score():
        return "\n".join(t for n, t, _ in page.blocks if n.weight == 1)
    # An element around the best one that has no other text is its wrapper, and may have siblings that continue the text.
    while best.parent and not best.marked and best.parent.text == best.text:
        best = best.parent
    least, around = SIBLING_SHARE * best.score(), set()
    above = best
    while above:
        around.add(above)
        above = above.parent
    beside = set()
    for node in page.nodes:
        sibling = node.parent is best.parent and node.parent is not None
        if node in around:
            node.kept = node is best
        elif not node.marked:
            node.kept = node.parent.kept or sibling and node.points > 0 and node.score() >= least
        if node is best.parent or sibling and not node.marked and not node.points:
            beside.add(node)
    return "\n".join(t for n, t, linked in page.blocks if n.kept or n in beside and linked < LINKED_SHARE * len(t))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds `text`, the main text of `html`, to pages. Null and empty pages have an empty text; an older `text` is replaced."""
    rows = pages.select(*(c for c in pages.columns if c.lower() != "text"))
    at = next(i for i, c in enumerate(rows.columns) if c.lower() == "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(h.as_py()) for h in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(extract, rows.withColumn("text", F.lit(None).cast("string")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
