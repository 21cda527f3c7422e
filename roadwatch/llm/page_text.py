"""Main text of web pages, found by scoring the containers of their paragraphs.

Every block of text passes points for its length and commas to the elements
that hold it, fewer the further away they are.  A container's points are
discounted by the share of its text that is links.  If the best container lies in
an article or in the page's main element, all of that is kept, however its text
is dealt over sections; else the container is kept with the text beside it.
Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and
reader comments never count.

Some of these are told by a class or id.  Such a name counts if nothing in it says
otherwise ("sidebar-left", but not "has-sidebar"), and only while there is text
outside the element: a form or banner around a whole page is the page.

Rules for odd rows: a null, empty or text-free page gives an empty text; markup
that is cut short or never closed is read as far as it goes.  Repeated pages
and null ids keep their rows.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import map_batches, read_table

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# Elements whose content is not text of the page.
RAW_ELEMENTS = "script|style|noscript|template|textarea|title|svg|math|iframe|object"
# Elements that never hold the main text.
UNWANTED_ELEMENTS = frozenset(["nav", "footer", "aside", "button", "select", "dialog", "menu", "head"])
# Words in a class or id that mark an element as something beside the main text.
UNWANTED_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup
    promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split()
)
# Words that leave the meaning of such a name as it is.
NEUTRAL_WORDS = frozenset(
    """area bar block body bottom box btn button buttons col column container content entry footer form global group
    header holder inner item items js left link links list main message outer overlay page panel post posts primary
    region right row secondary section site slot text thread top unit user view wp wrap wrapper""".split()
)
# A named element goes if there is at least this share of its text outside it, a form if it has under half of all text.
OUTSIDE_SHARE = 0.1
# Elements beside the best one stay if less than this share of their text is links.
MOST_LINKED = 0.5
# Elements that hold the whole page.
PAGE_ELEMENTS = frozenset(["#page", "html", "body"])
# Elements that run inside a line of text and don't end a block.
INLINE_ELEMENTS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture q
    rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr""".split()
)
VOID_ELEMENTS = frozenset("area base br col embed hr input link meta param".split())
# An element of these kinds ends an open one of the same kind, up to the given container.
SELF_CLOSING = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_ELEMENTS})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)/?>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME = re.compile(r"""[^\s"']+""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Share of an ancestor in a block's points, from the nearest on.
ANCESTOR_SHARES = (1.0, 0.5, 1 / 6, 1 / 9)
POINTS_OF_ELEMENT = {"article": 25.0, "main": 15.0}
SIBLING_SHARE = 0.2


class Page:
    """The block elements of a page and the blocks of text they hold, in page order."""

    def __init__(self, source: str):
        self.tags, self.parents, self.unwanted = ["#page"], [0], [False]
        # Forms and elements with a telling name; whether they go shows once all text is known.
        self.doubtful: list[int] = []
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.at, end = 0, 0
        for token in TOKEN.finditer(source):
            self.add_text(source[end : token.start()])
            end = token.end()
            tag = (token[3] or token[6] or "").lower()
            if tag:
                self.add_tag(tag, bool(token[2] or token[5]), token[4] or token[7] or "")
        self.add_text(source[end:])
        self.end_block()
        self.drop_doubtful()

    def add_text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            self.link_chars += len(text) * self.in_link

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.unwanted[self.at]:
            self.blocks.append((self.at, text, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def add_tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closes
        if tag in INLINE_ELEMENTS:
            return
        if tag in VOID_ELEMENTS:
            self.parts.append(" ")
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        self.in_link = False
        if closes:
            self.close(tag, ())
            return
        if self.tags[self.at] == "p":
            self.leave(self.parents[self.at])
        if tag in SELF_CLOSING:
            self.close(tag, SELF_CLOSING[tag])
        self.tags.append(tag)
        self.parents.append(self.at)
        self.unwanted.append(self.unwanted[self.at] or tag in UNWANTED_ELEMENTS or (tag == "header" and not self.open["article"]))
        self.open[tag] += 1
        self.at = len(self.tags) - 1
        if tag == "form" or (tag not in ("body", "html", "main") and self.has_unwanted_name(attributes)):
            self.doubtful.append(self.at)

    def close(self, tag: str, within: tuple[str, ...]) -> None:
        """Leave the nearest open element of this kind, if there is one."""
        if not self.open[tag]:
            return
        node = self.at
        while node and self.tags[node] != tag and self.tags[node] not in within:
            node = self.parents[node]
        if node and self.tags[node] == tag:
            self.leave(self.parents[node])

    def leave(self, node: int) -> None:
        """Close all open elements inside the given one."""
        while self.at != node:
            self.open[self.tags[self.at]] -= 1
            self.at = self.parents[self.at]

    @staticmethod
    def has_unwanted_name(attributes: str) -> bool:
        """Whether a class, id or role names something beside the main text, and nothing but that."""
        if "=" not in attributes:
            return False
        for name in NAME.findall(" ".join(NAMED.findall(attributes))):
            parts = {part.lower() for part in NAME_PARTS.findall(name)}
            if parts & UNWANTED_WORDS and parts <= UNWANTED_WORDS | NEUTRAL_WORDS:
                return True
        return False

    def drop_doubtful(self) -> None:
        """Take out forms and elements with a telling name, but for those that hold the page's text."""
        if not self.doubtful:
            return
        plain = self.totals([(node, len(text) - linked) for node, text, linked in self.blocks])
        for node in self.doubtful:
            outside = plain[0] - plain[node]
            self.unwanted[node] |= outside > plain[node] if self.tags[node] == "form" else outside > OUTSIDE_SHARE * plain[node]
        for node in range(1, len(self.tags)):
            self.unwanted[node] |= self.unwanted[self.parents[node]]
        self.blocks = [block for block in self.blocks if not self.unwanted[block[0]]]

    def totals(self, values: list[tuple[int, int]]) -> list[int]:
        """Sums over each element and all it holds."""
        sums = [0] * len(self.tags)
        for node, value in values:
            sums[node] += value
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def whole(self, node: int) -> int:
        """The outermost article around an element, else the main element, else the element itself."""
        found = {}
        above = node
        while above:
            found[self.tags[above]] = above
            above = self.parents[above]
        return found.get("article", found.get("main", node))

    def container(self, node: int) -> int:
        """The element that holds a paragraph, or the element itself if it is one that holds several."""
        return self.parents[node] if self.tags[node] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "dt", "dd") else node

    def linked_shares(self) -> list[float]:
        """The share of each element's text that is links; 1 without text."""
        chars = self.totals([(node, len(text)) for node, text, _ in self.blocks])
        links = self.totals([(node, linked) for node, _, linked in self.blocks])
        return [link / char if char else 1.0 for link, char in zip(links, chars, strict=True)]

    def scores(self, linked: list[float]) -> list[float]:
        count = len(self.tags)
        points = [0.0] * count
        for node, text, _ in self.blocks:
            worth = 1 + text.count(",") + min(len(text) / 100, 3)
            above = self.container(node)
            for share in ANCESTOR_SHARES:
                points[above] += worth * share
                if not above:
                    break
                above = self.parents[above]
        return [
            (points[i] + POINTS_OF_ELEMENT.get(self.tags[i], 0)) * (1 - linked[i]) for i in range(count)
        ]

    def main_text(self) -> str:
        if not self.blocks:
            return ""
        linked = self.linked_shares()
        scores = self.scores(linked)
        best = self.whole(max(range(len(scores)), key=lambda i: (scores[i], -i)))
        kept = {best}
        if best and self.tags[best] not in ("article", "main"):
            # Right under the page anything may lie beside the text, so it has to score well there.
            bar = max(10.0, SIBLING_SHARE * scores[best]) if self.tags[self.parents[best]] in PAGE_ELEMENTS else 0.0
            for node in range(1, len(scores)):
                beside = self.parents[node] == self.parents[best]
                if beside and (self.tags[node] in ("p", "h1") or (scores[node] >= bar and linked[node] < MOST_LINKED)):
                    kept.add(node)
        inside = [False] * len(scores)
        for node in range(len(scores)):
            inside[node] = node in kept or (node > 0 and inside[self.parents[node]])
        return "\n\n".join(text for node, text, _ in self.blocks if inside[node])


def main_text(source: str | None) -> str:
    """The main text of one page; empty if there is none."""
    return Page(source).main_text() if source else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: blocks in page order, joined by an empty line."""

    def extract(batch: pa.RecordBatch):
        # A few rows at a time, so that long pages are not all held twice.
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [main_text(source.as_py()) for source in part["html"]]
            yield {"page_id": part["page_id"], "url": part["url"], "text": texts, "n_chars": [len(text) for text in texts]}

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), extract, PAGE_SCHEMA)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder of tables."""
    return extract_pages(read_table(spark, folder, "pages"))
