"""The main text of web pages, block by block.

A page is read as a flat list of text blocks.  Each block is described by its
word count and link density, those of the blocks before and after it, and three
hints from the elements around it.  A decision tree, trained on a few labelled
pages when it is first used, tells main text from menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.labelled_pages import PAGES

#: Elements whose content is no page text.
_RAW = "script|style|noscript|template|svg|iframe|title|textarea|select|object"


_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_REST = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_RAW_ELEMENT = re.compile(_RAW, re.I)
#: Tags with an unpaired quote that are read with quotes in mind; later ones in the page simply end at the next ``>``.
_MOST_BROKEN = 50


@dataclass
class Tag:
    start: int
    end: int
    name: str = ""
    closes: bool = False
    rest: str = ""


def tags(html: str, xml: bool) -> Iterator[Tag]:
    """The page's tags in order; comments, declarations and raw elements with their content are tags without a name.

    Nothing is searched for twice, so broken markup takes no longer than other text.  An
    unfinished tag at the end of the page is one without a name.
    """
    last, broken = html.rfind(">"), 0
    at = html.find("<")
    while at >= 0:
        tag = _TAG.match(html, at)
        if not tag and html[at + 1 : at + 2] not in ("!", "?"):
            at = html.find("<", at + 1)
            continue
        if at > last:
            yield Tag(at, len(html))
            return
        if not tag:
            mark, skip = ("-->", 4) if html.startswith("<!--", at) else (">", 1)
            end = html.find(mark, at + skip)
            found = Tag(at, end + len(mark) if end >= 0 else len(html))
        else:
            rest = _REST.match(html, tag.end()) if broken < _MOST_BROKEN else None
            broken += rest is None
            end = rest.end() if rest else html.find(">", tag.end()) + 1
            found = Tag(at, end, tag[2].lower(), bool(tag[1]), html[tag.end() : end - 1])
            if not found.closes and _RAW_ELEMENT.fullmatch(found.name):
                if not (found.rest.endswith("/") and (xml or found.name == "svg")):
                    close = re.compile(rf"</{found.name}\s*+>", re.I).search(html, end)
                    found.end = close.end() if close else len(html)
                found.name = ""
        yield found
        at = html.find("<", found.end)


#: The start of a page written as XML, where every element may be self-closed: its declaration, document type or namespace.
_XML_START = re.compile(
    r"(?:[\s\ufeff]|<!--.*?-->|<!doctype(?![^>]*\bxhtml\b)[^>]*>)*+(?:<\?xml\b|<!doctype\b|<html\b[^>]*\sxmlns\s*=)", re.S | re.I
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
#: Elements that begin a new block.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_NESTED = BLOCKS - {"p", "hr", "li", "dt", "dd", "tr", "html", "body"} | {"button", "label"}
_ASIDE = frozenset("nav aside footer form fieldset menu button label".split())
_WHOLE = frozenset("html body main article".split())
#: Words in class, id or role that mark what surrounds the main text.
AROUND = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer header login menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words in class, id or role that mark the main text.
INSIDE = frozenset("article content entry main post story".split())


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: bool
    inside: bool
    heading: bool
    labelled: bool


@dataclass
class Element:
    """An open element and what it says about the text in it."""

    name: str = ""
    outer: Element | None = None
    around: bool = False  #: its name or marks say that it surrounds the main text
    hidden: bool = False
    inside: bool = False  #: it or an outer one is the main text
    words: int = 0
    holds_main: bool = False


def _settle(elements: list[Element]) -> None:
    """Decides for all elements, outer ones first, whether the text in them surrounds the main text.

    A form or a marked element around the whole page says nothing about it: one that holds an
    article or the page's title and most of its words is passed over.
    """
    for element in reversed(elements[1:]):
        element.outer.words += element.words
    for element in elements[1:]:
        wraps_page = element.holds_main and 2 * element.words > elements[0].words
        element.around = element.outer.around or element.hidden or (element.around and not wraps_page)


def _open(name: str, rest: str, outer: Element) -> Element:
    marks = {x for _, value in _ATTRIBUTE.findall(rest) for x in re.split(r"[^a-z]+", value.lower())} if "=" in rest else set()
    around = False
    if name not in _WHOLE and not marks & {"with", "has", "no"}:
        around = name in _ASIDE or (name == "header" and not outer.inside) or bool(marks & AROUND)
    is_main = name in ("main", "article") and not marks & AROUND
    element = Element(name, outer, around, bool(rest) and bool(_HIDDEN.search(rest)), outer.inside or name in ("main", "article") or bool(marks & INSIDE))
    if is_main or name == "h1":
        _note_main(outer)
    return element


def _note_main(element: Element | None) -> None:
    while element is not None and not element.holds_main:
        element.holds_main, element = True, element.outer


def blocks(html: str) -> list[Block]:
    """The page's text blocks in page order; character references are decoded and white space is joined."""
    found: list[tuple[Block, Element]] = []
    elements = [Element()]
    open_elements, open_names = elements[:], Counter()
    parts: list[str] = []
    linked = in_link = 0
    heading = marked = False
    at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            element = open_elements[-1]
            element.words += text.count(" ") + 1
            found.append((Block(text, text.count(" ") + 1, linked, False, element.inside, heading, marked), element))
        parts.clear()

    xml = bool(_XML_START.match(html))
    for tag in tags(html, xml):
        if tag.start > at:
            text = html[at : tag.start]
            parts.append(text)
            if in_link:
                linked += len(text.split())
        at, name = tag.end, tag.name
        empty = xml and tag.rest.endswith("/")
        if name == "a":
            in_link = 0 if tag.closes or empty else 1
        elif name in ("br", "td", "th", "img", "input"):
            parts.append(" ")
        if name in BLOCKS or name in _NESTED:
            end_block()
            linked, heading, marked = 0, name[0] == "h" and name[1:].isdigit() and not (tag.closes or empty), False
            while tag.closes and open_names[name]:  # closes what is open inside it too
                closed = open_elements.pop().name
                open_names[closed] -= 1
                if closed == name:
                    break
            if not tag.closes and name in _NESTED and not empty:
                elements.append(_open(name, tag.rest, open_elements[-1]))
                open_elements.append(elements[-1])
                open_names[name] += 1
            marked = "data-main" in tag.rest
    parts.append(html[at:])
    end_block()

    _settle(elements)
    for block, element in found:
        block.around = element.around
    return [block for block, _ in found]


def features(page: list[Block]) -> np.ndarray:
    """Per block: words and link density of itself, the one before and the one after, then the hints."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    hints = np.array([(b.around, b.inside, b.heading) for b in page], float).reshape(-1, 3)
    return np.hstack((own, np.vstack((edge, own[:-1])), np.vstack((own[1:], edge)), hints)) if page else np.zeros((0, 9))


def _grow(x: np.ndarray, y: np.ndarray, depth: int) -> tuple | bool:
    """A decision tree with the splits that leave the least Gini impurity: (feature, bound, low side, high side)."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = (2 * len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for bound in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= bound
            impurity = sum(2 * side.sum() * (1 - side.mean()) for side in (y[low], y[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, bound)
    if best[1] is None:
        return bool(y.mean() >= 0.5)
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | bool:
    """The tree for the labelled pages."""
    pages = [blocks(page) for page in PAGES]
    return _grow(np.vstack([features(p) for p in pages]), np.array([b.labelled for p in pages for b in p]), 5)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks joined by two line breaks, or an empty string."""
    page = blocks(html or "")
    kept = []
    for block, x in zip(page, features(page).tolist(), strict=True):
        node = trained_tree()
        while isinstance(node, tuple):
            node = node[2] if x[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the main text, to every row; null or empty html gives an empty string.

    Every page is read in full.  An existing ``text`` column is replaced; other
    columns stay.
    """
    rows = pages.drop("text") if html_col != "text" else pages.withColumnRenamed("text", "html")
    at = rows.columns.index("html" if html_col == "text" else html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = pa.array([main_text(html.as_py()) for html in part.column(at)], pa.string())
                yield pa.record_batch([*part.columns, texts], names=[*part.schema.names, "text"])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "text string"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the folder."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
