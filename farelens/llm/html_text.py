"""Main text of web pages by text-to-tag ratios.

A streaming parser cuts a page into lines, one per block of text, and counts
each line's characters and tags. The ratios are smoothed with a Gaussian and
parted into two clusters; the lines of the high one show where the content is.
The region that holds them, with the titles and text beside it, is the article,
and all its lines are kept but
those in menus, adverts, notices, forms, comments and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

#: Elements whose text is never shown or never part of an article.
SKIPPED = frozenset("head script style noscript template svg math canvas iframe object audio video nav aside footer form "
                    "button select textarea dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Blocks that hold a line of text, not a region; their end tag may be missing before the next one.
LEAVES = frozenset("p dt dd li tr td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that name what is around an article.
AROUND = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
                   "nav navbar navigation menu breadcrumb breadcrumbs footer comment comments discussion respond disqus "
                   "cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription signup login "
                   "share sharing social related recommended widget toolbar pagination pager search complementary "
                   "contentinfo masthead copyright hidden".split())
#: Words that join them in an id without changing what it names.
PARTS = frozenset("section list area wrapper box thread container block bar form links posts left right top bottom".split())
#: Those that are also titles of an article's sections, from which ids are often made.
TITLES = frozenset("discussion search related social navigation promotion advertising copyright".split())
ARTICLE = frozenset("article main".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Lines(HTMLParser):
    """Collects a page's lines as [pieces of text, tags, link characters, region, skipped, heading]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, int, bool]] = []  # tag, region, skipped, in an article
        # Skipped is 0 for no, -1 for yes, or the number of an element whose text has to decide;
        # `doubts` has what is around that, and the attribute that is in doubt.
        self.doubts: list[tuple[int, str]] = [(0, "")]
        self.region, self.parents, self.articles = 0, {0: None}, set()
        self.lines: list[list] = []
        self.links = 0
        self.fresh()

    def fresh(self) -> None:
        self.line = None
        self.tags = 0

    def around(self, tag: str, attrs: list, in_article: bool) -> bool | str:
        """Whether an element is around the article; the name of the attribute if that is in doubt.

        An id may be made from a title, and a class may say what an element is
        not, such as no-sidebar.
        """
        if tag in SKIPPED or tag == "header" and not in_article:
            return True
        if tag in ("html", "body") or tag in ARTICLE:
            return False
        doubtful: bool | str = False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and re.search(r"display\s*:\s*none", value or ""):
                return True
            for label in (value or "").split() if name in ("class", "id", "role") else ():
                words = {w.lower() for w in NAME_PARTS.findall(label)}
                named = words & AROUND or "header" in words and not in_article
                if not named or name == "id" and tag in HEADINGS:
                    continue
                if words <= AROUND | PARTS | {"header"} and not (name == "id" and in_article and words <= TITLES):
                    return True
                doubtful = name
        return doubtful

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag == "a":
            self.links += 1
        _, region, skipped, in_article = self.stack[-1] if self.stack else ("", 0, 0, False)
        if tag in INLINE:
            if tag == "br" and self.line:
                self.line[0].append(" ")
            elif tag not in VOID and self.around(tag, attrs, in_article) is True:
                self.stack.append((tag, region, -1, in_article))
            return
        self.fresh()
        if tag in VOID:
            return
        while self.stack and (self.stack[-1][0] == "p" or self.stack[-1][0] in INLINE or self.stack[-1][0] == tag in LEAVES):
            self.stack.pop()
        _, region, skipped, in_article = self.stack[-1] if self.stack else ("", 0, 0, False)
        if skipped >= 0 and (around := self.around(tag, attrs, in_article)) is not False:
            if around is not True:
                self.doubts.append((skipped, around))
            skipped = -1 if around is True else len(self.doubts) - 1
        if tag not in LEAVES and tag not in HEADINGS:
            self.region += 1
            self.parents[self.region] = region
            region = self.region
            in_article = in_article or tag in ARTICLE or ("role", "main") in attrs
            if in_article:
                self.articles.add(region)
        self.stack.append((tag, region, skipped, in_article))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.fresh()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break
            if tag in INLINE and self.stack[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        tag, region, skipped, _ = self.stack[-1] if self.stack else ("", 0, 0, False)
        if self.line is None or self.line[4] != skipped:
            if not data.strip():
                return
            self.line = [[], self.tags, 0, region, skipped, tag in HEADINGS]
            self.lines.append(self.line)
        self.line[0].append(data)
        self.line[1] = max(self.line[1], self.tags)
        if self.links:
            self.line[2] += len(data)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; the ends are padded with their own values."""
    reach = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def high_cluster(values: np.ndarray) -> np.ndarray:
    """True for the values of the upper of two clusters on a line; all are one cluster if equal."""
    cut = values.mean()
    for _ in range(50):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or (moved := (low.mean() + high.mean()) / 2) == cut:
            break
        cut = moved
    return values >= cut


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of one page: its blocks in page order, one a line. NULL and pages without text give ''."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(text, tags, links, heading, region, skipped) for pieces, tags, links, region, skipped, heading in parser.lines
             if skipped >= 0 and (text := " ".join("".join(pieces).split()))]
    if not lines:
        return ""
    size = np.array([max(0, len(text) - links) for text, _, links, *_ in lines], dtype=float)
    ratio = size / np.array([1 + tags for _, tags, *_ in lines])
    dense = high_cluster(smooth(ratio, sigma))

    # A doubtful element is kept if its text is not mostly links and what is around it is kept; by its class, if it also has dense text.
    beside_links, has_dense = np.zeros(len(parser.doubts)), np.zeros(len(parser.doubts), dtype=bool)
    for (text, _, links, *_, skipped), high in zip(lines, dense):
        beside_links[skipped] += len(text) - 2 * links
        has_dense[skipped] |= high
    for doubt in range(len(parser.doubts) - 1, 0, -1):
        has_dense[parser.doubts[doubt][0]] |= has_dense[doubt]
    kept = [True]
    for doubt, (outer, name) in list(enumerate(parser.doubts))[1:]:
        kept.append(kept[outer] and bool(beside_links[doubt] >= 0 and (name != "class" or has_dense[doubt])))
    chosen = np.array([kept[skipped] for *_, skipped in lines])
    lines = [line[:-1] for line, stays in zip(lines, chosen) if stays]
    if not lines:
        return ""
    weight = np.where(dense, size, 0)[chosen]

    # Regions are numbered in page order, so every region comes after the one around it.
    parents = parser.parents
    # Per region: content, all characters, and those in links outside headings.
    sums = np.zeros((len(parents), 3))
    np.add.at(sums, [region for *_, region in lines],
              np.array([weight, [len(text) for text, *_ in lines], [0 if heading else links for _, _, links, heading, _ in lines]]).T)
    for region in range(len(parents) - 1, 0, -1):
        sums[parents[region]] += sums[region]
    held = sums[:, 0]
    # The smallest region with nearly all content; inside an article, that whole article.
    best = int(np.flatnonzero(held >= 0.8 * weight.sum()).max())
    outer: int | None = best
    while outer is not None:
        best = outer if outer in parser.articles else best
        outer = parents[outer]
    # Elsewhere, what stands beside the region belongs to it too, unless it is mostly links.
    while best not in parser.articles and (outer := parents[best]) is not None:
        _, beside, linked = sums[outer] - sums[best]
        if 2 * linked > beside:
            break
        best = outer
    inside = {best}
    for region in range(best + 1, len(parents)):
        if parents[region] in inside:
            inside.add(region)
    return "\n".join(text for text, *_, region in lines if region in inside)


def main_text_of(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html.cast("string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    return (read_table(spark, folder, "pages").select("page_id", "url", main_text_of(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
