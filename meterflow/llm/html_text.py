"""Main text of web pages.

The page is read as a stream of parser events and cut into lines, one per block
of text. Each line has a ratio of text to tags. The ratios are smoothed with a
Gaussian, and content reaches from the first line above a threshold to the last. It is then
completed to the article or main element around it, so that its short lines stay,
while menus, notices and other parts marked as such never count, unless the mark is
on an element that holds the article or most of the page's text: then it speaks of the
layout. Readers' comments never become the article, however long they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import ship_modules

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not part of what a reader came for.
ASIDE = frozenset(
    "script style noscript template head title nav footer aside button select option textarea dialog menu "
    "iframe object svg canvas audio video".split()
)
# Elements that flow within a block of text; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
REGION = frozenset(("article", "main"))
# Words in a class, id or role that mark menus, notices, adverts and comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|subscription|sidebar|side|widget|nav\w*|menu|breadcrumbs?|footer|masthead|site-header|page-header|"
    r"comments?|commentlist|disqus|replies|respond|share|sharing|social|related|recommended|pagination|pager|"
    r"complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split()
)
# Start tags that end an open element of the given kinds where authors leave the end tag out.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset(("ul", "ol", "dl", "table", "select", "menu"))


class LineReader(HTMLParser):
    """Collects the lines of a page: text, number of tags, region around it, marked element around it in that region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        # Element, whether its text is left out, region, marked element.
        self.open: list[tuple[str, bool, int, int]] = []
        self.text: list[str] = []
        # Number 0 stands for none. A region and a marked element each have the marked element around them.
        self.wrappers, self.marks, self.comments = [0], [0], [False]
        self.tags = 0

    def _state(self) -> tuple[bool, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0)

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, *self._state()[1:]))
            self.tags = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            k = len(self.open) - 1
            while k >= 0 and self.open[k][0] in INLINE:
                k -= 1
            if k >= 0 and self.open[k][0] == "p":
                del self.open[k:]
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in HOLDERS:
                break
            if self.open[k][0] in ENDS.get(tag, ()):
                del self.open[k:]
                break
        gone, region, mark = self._state()
        given = dict(attrs)
        names = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
        # Whatever is in these is left out, while a marked element may hold the article itself.
        gone = (
            gone or tag in ASIDE or (tag == "header" and not region) or "hidden" in given
            or "display:none" in (given.get("style") or "").replace(" ", "").lower()
        )
        if not gone and tag in REGION:
            around = mark or self.wrappers[region]
            region, mark = len(self.wrappers), 0
            self.wrappers.append(0 if tag == "main" else around)
        elif not gone and tag not in ("html", "body") and (tag == "form" or MARKED.search(names)):
            self.marks.append(mark or self.wrappers[region])
            self.comments.append(bool(COMMENTS.search(names)) or self.comments[self.marks[-1]])
            mark = len(self.marks) - 1
        self.open.append((tag, gone, region, mark))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)


def content_lines(ratios: np.ndarray, sigma: float = 1.0, share: float = 0.5) -> np.ndarray:
    """Which lines belong to content: all from the first to the last whose smoothed ratio reaches ``share`` of the mean.

    Ratios are taken on a logarithmic scale, where one very long paragraph hardly moves the mean.
    """
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(np.log1p(ratios), reach, mode="edge"), weights / weights.sum(), mode="valid")
    found = np.flatnonzero(smooth >= share * smooth.mean())
    at = np.arange(len(ratios))
    return (at >= found[0]) & (at <= found[-1])


def without_asides(reader: LineReader) -> list[tuple[str, int, int]]:
    """Text, tags and region of the lines outside menus, comments and the like. Tags of lines left out count for the next.

    The marked element around the longest region of the page counts, as does one that holds most of the text of a
    page without regions. Comments count only where there is nothing else.
    """
    lines, wrappers, marks = reader.lines, reader.wrappers, reader.marks
    regions, held = [0] * len(wrappers), [0] * len(marks)
    for text, _, region, mark in lines:
        regions[region] += len(text) if region else 0
        while mark:
            held[mark] += len(text)
            mark = marks[mark]
    for comments in (False, True):
        layout = {0}
        around = [r for r in range(1, len(wrappers)) if regions[r] and (comments or not reader.comments[wrappers[r]])]
        if around:
            layout.add(wrappers[max(around, key=regions.__getitem__)])
        elif len(wrappers) == 1:
            total = sum(len(text) for text, _, _, mark in lines if comments or not reader.comments[mark])
            layout |= {m for m in range(1, len(marks)) if 2 * held[m] > total and (comments or not reader.comments[m])}
        out, before = [], 0
        for text, tags, region, mark in lines:
            kept = wrappers[region] in layout and mark in layout
            if kept:
                out.append((text, tags + before, region))
            before = 0 if kept else before + tags
        if out:
            return out
    return []


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by line ends; empty for a null, empty or textless page."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = without_asides(reader)
    if not lines:
        return ""
    region = np.array([r for _, _, r in lines])
    chosen = content_lines(np.array([len(t) / max(tags, 1) for t, tags, _ in lines]))
    # An article is kept whole or not at all; text outside counts only on pages without one.
    if (region > 0).any():
        found = np.unique(region[chosen & (region > 0)])
        chosen = np.isin(region, found) if len(found) else region > 0
    return "\n".join(t for (t, _, _), keep in zip(lines, chosen, strict=True) if keep)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``into``."""
    ship_modules(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in series:
            yield pd.Series([main_text(h) for h in s], dtype=object)

    return pages.withColumn(into, extract(F.col(html)))
