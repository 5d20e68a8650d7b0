"""Extracts the main text of web pages.

The standard library's parser streams a page's events. Text between two
block-level tags forms a line; scripts and other hidden text never count, and
menus, headers, footers, sidebars, notices, adverts, forms and comments are left
out unless they turn out to wrap the content. Each line has a ratio of its
characters to the tags around it. Gaussian smoothing lets short lines share their
neighbours' ratio, and the lines over the page's mean show where the content
lies. All lines under the innermost element around them are kept, and on pages
without articles also regions elsewhere; lists of links count only inside the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SIGMA = 1.5
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
HIDDEN = frozenset("head script style noscript template select textarea iframe object svg canvas audio video".split())
LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
#: Names in class, id or role, or their first words, that mark an element as other than content.
MARKS = frozenset("ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar "
                  "navigation newsletter notice notices notification popup promo promoted promotion related replies search share "
                  "sharing sidebar social sponsor sponsored subscribe toolbar warning widget".split())
ARTICLES = frozenset(("article", "main"))
REGIONS = ARTICLES | frozenset("body div section td th".split())
#: A starting tag ends these, if they are open inside the same region.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FIRST_WORD = re.compile(r"[a-z]*")


def _marked(tag: str, attrs: list) -> bool:
    """Whether a name marks the element. Ids often only name a link's target, so a heading's never
    counts, and only a div's counts by its first word."""
    for key, value in attrs:
        if value and (key in ("class", "role") or (key == "id" and tag not in HEADINGS)):
            for name in value.lower().split():
                if name in MARKS or ((key != "id" or tag == "div") and _FIRST_WORD.match(name)[0] in MARKS):
                    return True
    return False


class _Open(NamedTuple):
    """An open element: whether its text is hidden, and the innermost mark, region, article and link it lies in."""

    tag: str
    hidden: bool = False
    mark: int = 0
    region: int = 0
    article: bool = False
    link: bool = False


class _Lines(HTMLParser):
    """Collects lines as pieces of text, with their region and the tags that came before each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("")]
        #: Where in ``open`` the elements of each tag are.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.tags = 0
        #: The region around each region, and whether it is an article; the first is the page.
        self.regions: list[tuple[int, bool]] = [(0, False)]
        #: The mark around each marked element, whether it may wrap most of a page, and whether it holds an article.
        self.marks: list[list] = [[0, False, False]]
        self.pieces: list[tuple[str, int, bool]] = []
        self.lines: list[tuple[list[tuple[str, int, bool]], int, int]] = []

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append((self.pieces, self.open[-1].region, self.tags))
            self.pieces, self.tags = [], 0

    def leave(self, tags, within: frozenset = frozenset()) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` is met first."""
        last = lambda names: max((self.places[t][-1] for t in names if self.places[t]), default=0)
        at = last(tags)
        if at and at >= last(within):
            for element in self.open[at:]:
                self.places[element.tag].pop()
            del self.open[at:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of unknown kinds, such as ``<![x[...]]>``, are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag not in INLINE and tag != "br":
            self.end_line()
            self.leave({"p"}, REGIONS)
            if tag in ENDS:
                self.leave(ENDS[tag], REGIONS - {"td", "th"} | {"ul", "ol", "dl", "table"})
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        _, hidden, mark, region, article, link = self.open[-1]
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        if not hidden and tag not in ("html", "body", "main"):
            named = _marked(tag, attrs)
            if named or tag in LEFT_OUT or (tag == "header" and not article):
                self.marks.append([mark, tag == "form" or (named and tag not in LEFT_OUT), False])
                mark = len(self.marks) - 1
            elif tag == "article":
                self.marks[mark][2] = True
        elif tag == "main" and not hidden:
            self.marks[mark][2] = True
        if tag in REGIONS and tag != "body" and not article:
            article = tag in ARTICLES
            self.regions.append((region, article))
            region = len(self.regions) - 1
        self.places[tag].append(len(self.open))
        self.open.append(_Open(tag, hidden, mark, region, article, link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag not in VOID:
            self.leave({tag}, REGIONS if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        _, hidden, mark, _, _, link = self.open[-1]
        if not hidden:
            self.pieces.append((data, mark, link))

    def wrappers(self) -> list[bool]:
        """Per mark, whether its text counts: it and all marks around it hold the page's only articles or, without any, most of its text."""
        held = [0] * len(self.marks)
        for pieces, _, _ in self.lines:
            for text, mark, _ in pieces:
                held[mark] += len(text) - text.count(" ")
        for k in range(len(held) - 1, 0, -1):
            around = self.marks[k][0]
            held[around] += held[k]
            if around:
                self.marks[around][2] |= self.marks[k][2]
        any_article, counts = any(m[2] for m in self.marks), [True]
        for k, (around, may_wrap, article) in enumerate(self.marks[1:], 1):
            wraps = article and not self.marks[0][2] if any_article else may_wrap and 2 * held[k] > held[0]
            counts.append(counts[around] and wraps)
        return counts


def _around(regions: list[tuple[int, bool]], some: set[int]) -> int:
    """The innermost region that holds all of ``some``."""
    some = set(some)
    while len(some) > 1:
        last = max(some)
        some.remove(last)
        some.add(regions[last][0])
    return some.pop()


def main_text(html: str | None) -> str:
    """The lines of the page's content, joined by line feeds."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    counts, lines, passed = parser.wrappers(), [], 0
    for pieces, region, tags in parser.lines:
        passed += tags
        text = " ".join("".join(t for t, mark, _ in pieces if counts[mark]).split())
        if text:
            linked = sum(len(t.strip()) for t, mark, link in pieces if link and counts[mark])
            lines.append((text, region, passed, linked))
            passed = 0
    if not lines:
        return ""
    texts, places, tags, linked = zip(*lines, strict=True)
    sizes = np.array([len(t) for t in texts])
    ratio = sizes / np.maximum(1, tags)
    reach = np.exp(-0.5 * (np.arange(-4, 5) / SIGMA) ** 2)
    smooth = np.convolve(ratio, reach)[4:-4] / np.convolve(np.ones(len(ratio)), reach)[4:-4]
    dense = smooth >= smooth.mean() * (1 - 1e-9)
    regions = parser.regions
    in_article = np.array([regions[r][1] for r in places])
    articles = 2 * sizes[dense & in_article].sum() >= sizes[dense].sum()
    content = _around(regions, {r for r, chosen in zip(places, in_article if articles else dense, strict=True) if chosen})
    inside = [k == content for k in range(len(regions))]
    for k in range(content + 1, len(regions)):
        inside[k] = inside[regions[k][0]]
    plain = np.bincount(places, sizes - 2 * np.array(linked), len(regions)) > 0
    inside = [a or (i and p) if articles else p or (i and content > 0) for i, p, (_, a) in zip(inside, plain, regions, strict=True)]
    return "\n".join(t for t, r in zip(texts, places, strict=True) if inside[r])


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in ``into`` in place of the html.

    Character references are decoded, white space inside a line becomes one
    space, and lines are joined by one line feed. Null pages, empty pages and
    pages without content give an empty text. An empty table stays empty.
    A column of ``pages`` that is already named ``into`` is replaced.
    """
    pages = pages.drop(into) if into != html_col else pages
    at = pages.columns.index(html_col)
    kept = [f for f in pages.schema.fields if f.name != html_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array((main_text(h.as_py()) for h in batch.column(at)), pa.string())
            rest = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.record_batch([*rest, text], names=[*(f.name for f in kept), into])

    return pages.mapInArrow(run, T.StructType([*kept, T.StructField(into, T.StringType())]))
