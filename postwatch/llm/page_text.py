"""The main text of web pages.

A page is read as a stream of parser events and turned into lines, one per
block of text.  Running prose has much text per tag, menus and lists of
links have little; that ratio is smoothed over neighbouring lines and split
into two clusters, and lines in the higher one are content.  The element
that holds all content then gives the region: all its blocks belong to the
text, short ones too, but for parts that are marked as something else
(menus, forms, adverts, notices, comments).  A class, an id or a form marks a
part only loosely, so it does not count around the article itself, and most
such names don't count for a part of the article that reads like the rest.
Elements are kept as ranges of lines, so deep nesting costs no more than
flat pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.storage import table

SMOOTHED_LINES = 1.5  # standard deviation of the Gaussian over lines

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text continues the line that they stand in.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr br img""".split())
# Elements that never hold the article's text.
ASIDE = frozenset("""head title nav footer aside script style noscript template iframe object svg math canvas audio video
    button select textarea menu dialog""".split())
# Roles that mark the same, and words in class or id that often do.
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
ASIDE_WORDS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|
    overlay|newsletter|subscribe|subscription|signup|login|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|
    masthead|header|share|sharing|social|related|recommended|comments?|commentlist|respond|disqus|replies|reply|pagination|pager|
    toolbar|skip)(?:$|[\s_-])""", re.X | re.I)
# Those of them that hold no article text even where they hold prose.
FIRM_WORDS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|
    subscribe|subscription|signup|login|sidebar|footer|comments?|commentlist|respond|disqus|replies|reply)(?:$|[\s_-])""", re.X | re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can be the region of the content; others are parts of it.
REGIONS = frozenset("html body main article section div td".split())
# Start tags that end an open element of these names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}


class Line(NamedTuple):
    """A block of text, the tags before it and the innermost element around it."""

    text: str
    tags: int
    element: int
    title: bool


class Element:
    """An element with the range of lines and of elements inside it."""

    __slots__ = ("article", "end", "first", "last", "name", "parent")

    def __init__(self, name: str, parent: int, first: int, article: bool):
        self.name, self.parent, self.first, self.article = name, parent, first, article
        self.last = self.end = -1  # set when it closes

    def holds(self, first: int, last: int) -> bool:
        return self.first <= first and last < self.last


class _Lines(HTMLParser):
    """Collects a line for each block of text.

    Elements numbered in ``ignored`` don't hide what they hold.
    """

    def __init__(self, ignored: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.open: list[int] = []
        self.named: Counter[str] = Counter()  # open elements by name
        self.aside: list[int] = []  # open elements that are left out
        self.ignored = ignored
        self.unclosed: set[int] = set()  # elements left out without an end tag of their own
        self.hidden: Counter[int] = Counter()  # characters in the outermost of them
        self.doubtful: list[int] = []  # elements that only a name or a form marks
        self.loose: list[int] = []  # those of them that prose in an article can outweigh
        self.article: list[int] = []
        self.articles_open = 0
        self.lines: list[Line] = []
        self.words: list[str] = []
        self.tags = 0

    def _end_line(self):
        text = " ".join("".join(self.words).split())
        if text and self.aside:
            self.hidden[self.aside[0]] += len(text)
        elif text:
            self.lines.append(Line(text, self.tags, self.open[-1] if self.open else -1, self.named["h1"] > 0))
        if text:
            self.tags = 0
        self.words = []

    def _left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main") or tag in HEADINGS:
            return False
        if tag == "header":  # an article's own header holds its title
            return not self.articles_open
        return tag in ASIDE or (attrs.get("role") or "").lower() in ASIDE_ROLES or "hidden" in attrs

    def _doubtful(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main", "header") or tag in HEADINGS:
            return False
        named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return tag == "form" or (attrs.get("role") or "").lower() == "form" or bool(ASIDE_WORDS.search(named))

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            if tag in VOID or not (self._left_out(tag, dict(attrs)) or self._doubtful(tag, dict(attrs))):
                return
        self._end_line()
        if tag in VOID:
            return
        while self.open and self.elements[self.open[-1]].name in CLOSES.get(tag, ()):
            self._pop()
        while self.open and self.elements[self.open[-1]].name == "p" and tag not in INLINE:  # a block ends a paragraph
            self._pop()
        attrs, number = dict(attrs), len(self.elements)
        if self._left_out(tag, attrs) and number not in self.ignored:
            self.aside.append(number)
        else:
            if self._doubtful(tag, attrs):
                self.doubtful.append(number)
                named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
                if self.articles_open and tag != "form" and not FIRM_WORDS.search(named):
                    self.loose.append(number)
            if tag in REGIONS and (tag in ("article", "main") or attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"):
                self.article.append(number)
        is_article = self.article[-1:] == [number]
        self.articles_open += is_article
        self.elements.append(Element(tag, self.open[-1] if self.open else -1, len(self.lines), is_article))
        self.open.append(number)
        self.named[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _pop(self, own_tag: bool = False):
        number = self.open.pop()
        element = self.elements[number]
        element.last, element.end = len(self.lines), len(self.elements)
        self.named[element.name] -= 1
        if self.aside and self.aside[-1] == number:
            self.aside.pop()
            if not own_tag:
                self.unclosed.add(number)
        self.articles_open -= element.article

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in INLINE and not (self.open and self.elements[self.open[-1]].name == tag):
            return
        self._end_line()
        if self.named[tag]:
            while self.elements[self.open[-1]].name != tag:
                self._pop()
            self._pop(own_tag=True)

    def handle_data(self, data):
        self.words.append(data)

    def finish(self) -> _Lines:
        self.close()
        self._end_line()
        while self.open:
            self._pop()
        return self


def text_to_tags(lines: list[Line]) -> np.ndarray:
    """Logarithm of characters per tag of each line, smoothed over its neighbours."""
    ratio = np.log1p([len(line.text) / max(1, line.tags) for line in lines])
    reach = int(3 * SMOOTHED_LINES)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHED_LINES) ** 2)
    weight = np.convolve(np.ones(len(ratio)), bell)[reach : reach + len(ratio)]
    return np.convolve(ratio, bell)[reach : reach + len(ratio)] / weight


def threshold(values: np.ndarray) -> float:
    """The border between two clusters: midway between their means.

    Means less than a factor of two apart are one cluster, above the border.
    """
    border = values.mean()
    for _ in range(50):
        low, high = values[values < border], values[values >= border]
        if not len(low) or not len(high) or (new := (low.mean() + high.mean()) / 2) == border:
            break
        border = new
    low, high = values[values < border], values[values >= border]
    return float(border if len(low) and len(high) and high.mean() - low.mean() >= np.log(2) else values.min())


def _content(lines: list[Line]) -> np.ndarray:
    """Which lines are running prose."""
    smooth = text_to_tags(lines)
    return smooth >= threshold(smooth)


def _shown(page: _Lines) -> np.ndarray:
    """Which lines stand in no doubtful element, but for those that are the
    article, stand around it or are a part of it that reads like the rest.

    An element around the article holds most of the page's prose.  Long
    comments may do so too, but then the article's prose stands before them;
    a long notice may stand first, but holds neither a title nor an article.
    An element without either is taken only if the page has no article
    elsewhere.
    """
    lines, elements, content = page.lines, page.elements, _content(page.lines)
    size = np.array([len(line.text) for line in lines])
    titles = np.array([line.title for line in lines])
    text, prose = np.append(0, np.cumsum(size)), np.append(0, np.cumsum(size * content))
    doubts = np.zeros(len(lines), np.int64)  # doubtful elements around each line
    loose = {n for n in page.loose if 2 * (prose[elements[n].last] - prose[elements[n].first]) >= text[elements[n].last] - text[elements[n].first]}
    doubtful = [n for n in page.doubtful if n not in loose]
    for n in doubtful:
        doubts[elements[n].first : elements[n].last] += 1
    unsure, articles = set(doubtful), [n for n in page.article if elements[n].first < elements[n].last]
    for n in doubtful:  # outer ones first
        e = elements[n]
        if 2 * (prose[e.last] - prose[e.first]) <= prose[-1]:
            continue
        outside = doubts == 0
        outside[e.first : e.last] = False
        other = np.flatnonzero(outside & content & ~titles)
        inner = any(a == n or n < a < e.end and a not in unsure for a in articles)
        if titles[e.first : e.last].any() or inner:
            fits = not len(other) or other[0] > e.first
        else:
            apart = [elements[a] for a in articles if a >= e.end or elements[a].end <= n]
            fits = not len(other) and not outside[e.last :][titles[e.last :]].any() and not any(outside[a.first : a.last].any() for a in apart)
        if fits:
            doubts[e.first : e.last] -= 1
    return doubts == 0


def _region(page: _Lines, places: np.ndarray) -> tuple[int, int]:
    """The range of lines of the innermost element that holds all content, or
    of all articles with content; ``places`` are the lines to look at."""
    lines, elements = page.lines, page.elements
    content = places[_content([lines[k] for k in places])].tolist()
    outermost, around, k = [], {}, 0
    for n in page.article:
        if not outermost or n >= elements[outermost[-1]].end:
            outermost.append(n)
    for place in content:
        while k < len(outermost) and elements[outermost[k]].last <= place:
            k += 1
        if k < len(outermost) and elements[outermost[k]].first <= place:
            around[place] = outermost[k]
    if 2 * sum(len(lines[p].text) for p in around) >= sum(len(lines[p].text) for p in content):
        if len(set(around.values())) == 1:  # so that nothing of the article is lost
            article = elements[next(iter(around.values()))]
            return article.first, article.last
        content = list(around)
    else:  # the title belongs to the content that follows it
        content = [p for p in places.tolist() if p < content[0] and lines[p].title][-1:] + content
    n = lines[content[0]].element
    while n >= 0 and not (elements[n].name in REGIONS and elements[n].holds(content[0], content[-1])):
        n = elements[n].parent
    return (elements[n].first, elements[n].last) if n >= 0 else (0, len(lines))


def _parsed(html: str) -> _Lines:
    """The page's lines.  An element to be left out that never ends and hides
    most of the text has lost its end tag, so then such elements hide nothing."""
    page = _Lines()
    page.feed(html)
    page.finish()
    if page.unclosed and max(page.hidden[n] for n in page.unclosed) > sum(len(line.text) for line in page.lines):
        page = _Lines(frozenset(page.unclosed))
        page.feed(html)
        page.finish()
    return page


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    page = _parsed(html or "")
    places = np.flatnonzero(_shown(page)) if page.lines else np.zeros(0, np.int64)
    if not len(places):
        return ""
    first, last = _region(page, places)
    chosen = places[(places >= first) & (places < last)].tolist()
    before = places[places < first][-1:].tolist()
    if before and page.lines[before[0]].title and not any(page.lines[k].title for k in chosen):
        chosen = before + chosen  # a title right before the article
    return "\n".join(page.lines[k].text for k in chosen)


def _extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([main_text(html.as_py()) for html in column], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a newline.  A null or empty page, and
    one without text of its own, has an empty text.  Repeated pages are
    extracted each; other columns do not matter.
    """
    text = F.arrow_udf(_extract, "string")("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(table(spark, folder, "pages"))
