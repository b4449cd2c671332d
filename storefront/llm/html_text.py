"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events, which are folded into lines: one
per block of the page, with its text and the number of tags around it. Lines of an article
have much text for few tags. The ratios are smoothed with a Gaussian, and runs of lines
above a threshold mark the regions with content.

Class names such as "has-sidebar" can stand on an addition to the article or on what holds it.
There too the ratios decide: see `open_wrappers`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
# Elements that never hold an article's text.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
SECTIONS = frozenset(["article", "main"])
# Parts of class names and ids by which sites mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination paywall popup promo promoted "
    "promotion related share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# A doubtful element holds the article if no other text is a quarter as dense as its own.
WRAPPER_SHARE = 0.25
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Line:
    """One block of a page: its text, tags, the element that holds it, and whether it may be content.

    `doubtful` numbers the elements around it that may be additions or hold the article.
    """

    holder: int
    section: int
    surrounding: bool
    doubtful: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    tags: int = 1

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    @property
    def region(self) -> tuple[int, int]:
        """The article or main element around the line, else the element that holds it."""
        return self.section, 0 if self.section else self.holder


@dataclass
class _Element:
    tag: str
    number: int
    section: int
    surrounding: bool
    doubtful: tuple[int, ...] = ()


class LineParser(HTMLParser):
    """Folds a page's events into lines, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [_Element("", 0, 0, False)]
        self.count = 0
        self.open_line()

    def open_line(self) -> None:
        holder = next(e for e in reversed(self.elements) if e.tag not in ("p", "li") or e.surrounding)
        inner = self.elements[-1]
        self.lines.append(Line(holder.number, inner.section, inner.surrounding, inner.doubtful))

    def leaves_line(self) -> bool:
        """Whether the innermost element differs from the open line's in what it may be."""
        inner, line = self.elements[-1], self.lines[-1]
        return (inner.surrounding, inner.doubtful) != (line.surrounding, line.doubtful)

    @staticmethod
    def marks(attrs: list[tuple[str, str | None]]) -> Iterator[bool]:
        """Per class name or id with a mark in it: whether it has no other words."""
        for name, value in attrs:
            if name in ("class", "id"):
                for words in ({w.lower() for w in _WORDS.findall(token)} for token in (value or "").split()):
                    if not MARKS.isdisjoint(words):
                        yield words <= MARKS

    def surrounds(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        parent = self.elements[-1]
        if parent.surrounding or tag in SKIPPED or tag == "header" and not parent.section:
            return True
        if tag in ("html", "body", "main"):
            return False
        if any(self.marks(attrs)):
            return True
        for name, value in attrs:
            value = value or ""
            if name == "hidden" or name == "role" and value.lower() in ROLES:
                return True
            if name == "aria-hidden" and value.lower() == "true" or name == "style" and _HIDDEN.search(value):
                return True
        return False

    def end(self, *tags: str, within: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element among `tags`, if no element of `within` stands between."""
        for at in range(len(self.elements) - 1, 0, -1):
            if self.elements[at].tag in tags:
                del self.elements[at:]
                return
            if self.elements[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.lines[-1].parts.append(" ")
        if tag in VOID:
            self.lines[-1].tags += 1
            return
        if tag in BLOCKS:
            # End tags that authors may leave out.
            self.end("p", within=BLOCKS - {"p"})
            if tag in ("li", "option"):
                self.end(tag, within=frozenset(["ul", "ol", "menu", "select"]))
            elif tag in ("dt", "dd"):
                self.end("dt", "dd", within=frozenset(["dl"]))
            elif tag in ("td", "th"):
                self.end("td", "th", within=frozenset(["tr", "table"]))
            elif tag == "tr":
                self.end("tr", within=frozenset(["table"]))
            elif tag == "body":
                self.end("head")
        self.count += 1
        surrounding = self.surrounds(tag, attrs)
        section = self.count if tag in SECTIONS and not surrounding else self.elements[-1].section
        doubtful = self.elements[-1].doubtful
        if tag == "form" or tag not in ("html", "body", "main") and any(True for _ in self.marks(attrs)):
            doubtful += (self.count,)
        self.elements.append(_Element(tag, self.count, section, surrounding, doubtful))
        if tag in BLOCKS or self.leaves_line():
            self.open_line()
        self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        self.lines[-1].tags += 1
        self.end(tag)
        if tag in BLOCKS or self.leaves_line():
            self.open_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)


def open_wrappers(lines: list[Line]) -> None:
    """Tells doubtful elements that hold the article from additions, whose lines become surroundings.

    As long as the text outside all doubtful elements is thin, the one with the densest text is taken for a wrapper.
    The thin text outside then surrounds the article.
    """
    best: dict[tuple[int, ...], float] = {}
    for line in lines:
        if not line.surrounding:
            best[line.doubtful] = max(best.get(line.doubtful, 0.0), len(line.text) / line.tags)
    wrappers: set[int] = set()
    while closed := {inside: ratio for inside, ratio in best.items() if not wrappers.issuperset(inside)}:
        outside = max((ratio for inside, ratio in best.items() if inside not in closed), default=0.0)
        densest = max(closed, key=closed.__getitem__)
        if outside >= WRAPPER_SHARE * closed[densest]:
            break
        wrappers.update(densest)
    for line in lines:
        thin = bool(wrappers) and not line.doubtful
        line.surrounding = line.surrounding or thin or not wrappers.issuperset(line.doubtful)


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """The ratios under a Gaussian of `sigma` lines, cut off at three of them."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach), kernel / kernel.sum(), "valid")


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.5) -> str:
    """The article of one page, its blocks in page order joined by line breaks.

    Lines whose smoothed ratio exceeds `threshold` standard deviations form content regions.
    A region reaches as far as the article or other element that holds it, so short
    paragraphs stay. Null, empty and text-free pages give an empty text.
    """
    if not html:
        return ""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    open_wrappers(parser.lines)
    lines = [(line, text) for line in parser.lines if (text := line.text)]
    ratios = np.array([0.0 if line.surrounding else len(text) / line.tags for line, text in lines])
    if not ratios.any():
        return ""
    # Articles and main elements say where content is; elsewhere the holding element does.
    if any(line.section and not line.surrounding for line, _ in lines):
        ratios *= [bool(line.section) for line, _ in lines]
    smoothed = smooth(ratios, sigma) * (ratios > 0)
    chosen = smoothed >= min(threshold * smoothed.std(), smoothed.max())
    regions = {line.region for (line, _), inside in zip(lines, chosen) if inside and not line.surrounding}
    return "\n".join(text for line, text in lines if not line.surrounding and line.region in regions)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: id, url, text and n_chars, one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. A page without html or without text has an empty text. Other
    columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            # A character reference can name half a surrogate pair, which is no text.
            texts = [main_text(html).encode("utf-8", "replace").decode() for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(extract, "id long, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
