"""Main text of web pages from streaming parser events and text-to-tag ratios.

The standard library's parser reports tags and text as it reads.  They are
gathered into lines, one per block of the page, with the number of tags each
took.  Elements that never belong to an article (menus, forms, scripts, adverts,
comments ...) are left out as they stream by.  A name in class or id is a weaker
sign: a layout may carry it around the whole page.  Such elements are judged once
the page is read, by the article and the running text in them.

Running text has much text per tag.  The ratios of the lines are smoothed with a
Gaussian, so that a short line between long ones counts as text too, and split
at a threshold into two clusters.  The content region is the article around
nearly all text of the upper cluster.  On pages without one it is the smallest
element that holds every line of that cluster but for short ones that stand
alone, such as a legal note.  All lines of the region are the main text, after
the page's headline if that stands before it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CHUNK = 1 << 20
REGION_SHARE = 0.8
LINK_SHARE = 0.6
LARGE_SHARE = 0.3
LEAST_ARTICLE = 250
NEAR_LINES = 3
ALONE_SHARE = 0.1
PAGE_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset("article body div main section td".split())
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer form head iframe input label menu nav noscript object script select "
    "style svg template textarea".split()
)
ROLES_LEFT_OUT = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Start tag -> the open elements that it ends, and those it doesn't look beyond.
CELLS = frozenset("button caption html object table td template th".split())
ENDS = {
    "li": (frozenset(["li"]), CELLS | {"menu", "ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), CELLS | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}
KEEPS_P = frozenset("body caption head html legend tbody td tfoot th thead tr".split())
# Words that mark an element as no part of the article, if it holds little of the page.
NAMES_LEFT_OUT = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them whose elements have running text of their own.
NAMES_WITH_TEXT = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies disqus gdpr newsletter".split())
NAMES_KEPT = frozenset("article body content entry main post story text".split())
# Words that say nothing by themselves; with any other word beside it, a listed word is part of a topic, as in "share-of-market".
NAMES_NEUTRAL = NAMES_KEPT | frozenset(
    "area bar block box button buttons container item items left link links list page panel posts right section signup site slot "
    "thread title top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Line:
    """One block of text with the tags and link text in it, the innermost region around it, and if it is an h1."""

    text: str
    tags: int
    linked: int
    region: int
    headline: bool


def _left_out(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element and all in it is no part of an article."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    return "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES_LEFT_OUT


def _doubtful(tag: str, attrs: dict[str, str | None], in_article: bool) -> float | None:
    """The share of the running text from which an element stays despite its name; None if its name says nothing.

    Ids of headings, and of an article's sections, are made from what they are about.
    """
    if tag in ("html", "body", "main", "article") or not ("class" in attrs or "id" in attrs):
        return None
    names = (attrs.get("class") or "").split()
    own = attrs.get("id") or ""
    if tag not in HEADINGS and (own == "comments" or not (in_article and tag == "section")):
        names.append(own)
    listed: set[str] = set()
    for name in names:
        words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name) if len(w) > 1}
        if words and words <= NAMES_KEPT:
            return None
        if words <= NAMES_LEFT_OUT | NAMES_NEUTRAL:
            listed |= words & NAMES_LEFT_OUT
    if not listed:
        return None
    return REGION_SHARE if listed & NAMES_WITH_TEXT else LARGE_SHARE


class LineReader(HTMLParser):
    """Gathers the lines of a page from parser events.

    Regions are numbered as they open, so each has a higher number than the one
    around it.  Region 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.around: list[int] = [0]  # the region around each region
        self.articles: set[int] = set()
        self.doubtful: dict[int, float] = {}  # region -> share of the running text from which it stays
        self._open: list[tuple[str, int]] = []  # (tag, the region around it)
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # tag -> where it is open
        self._region = 0
        self._articles_open = 0
        self._skipped_from: int | None = None  # depth of the element that is left out
        self._parts: list[str] = []
        self._tags = self._linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line(text, self._tags, self._linked, self._region, bool(self._places["h1"])))
        self._parts, self._tags, self._linked = [], 0, 0

    def _close_to(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self._open) > depth:
            tag, region = self._open.pop()
            self._places[tag].pop()
            if region != self._region:
                self._articles_open -= self._region in self.articles
                self._region = region
        if self._skipped_from is not None and depth <= self._skipped_from:
            self._skipped_from = None

    def _innermost(self, tags: frozenset[str]) -> int:
        """Depth of the innermost open element among ``tags``; -1 if there is none."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=-1)

    def _end_open(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost of the ``ended`` elements, unless one of ``within`` lies in between."""
        depth = self._innermost(ended)
        if depth >= 0 and depth >= self._innermost(within):
            self._close_to(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._places["head"] and tag not in IN_HEAD and tag != "head":
            self._close_to(self._places["head"][0])
        if tag in BLOCKS and self._skipped_from is None:
            self.end_line()
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in BLOCKS and tag not in KEEPS_P:
            self._end_open(frozenset(["p"]), CELLS)
        self._tags += 1
        if tag in VOID:
            self._parts.append(" ")
            return
        named = dict(attrs)
        if self._skipped_from is None and _left_out(tag, named, self._articles_open > 0):
            self._skipped_from = len(self._open)
        around = self._region
        if self._skipped_from is None:
            stays_from = _doubtful(tag, named, self._articles_open > 0)
            if tag in REGIONS or stays_from is not None:
                self._region = len(self.around)
                self.around.append(around)
                if tag in ("article", "main"):
                    self.articles.add(self._region)
                    self._articles_open += 1
                if stays_from is not None:
                    self.doubtful[self._region] = stays_from
        self._places[tag].append(len(self._open))
        self._open.append((tag, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_from is None:
            self._tags += 1
            if tag in BLOCKS:
                self.end_line()
        if self._places[tag]:
            self._close_to(self._places[tag][-1])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Markers such as ``<![if IE]>`` end at the next ``>``, whatever they hold."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if self._skipped_from is None:
            self._parts.append(data)
            if self._places["a"]:
                self._linked += len(data.strip())

    def held(self, lines: Iterable[tuple[int, int]]) -> list[int]:
        """What each region holds of the given (region, size) lines, inner regions included."""
        sums = [0] * len(self.around)
        for region, size in lines:
            sums[region] += size
        for region in range(len(sums) - 1, 0, -1):
            sums[self.around[region]] += sums[region]
        return sums

    def within(self, regions: Container[int]) -> list[bool]:
        """Whether each region is one of ``regions`` or lies in one."""
        found = [0 in regions]
        for region in range(1, len(self.around)):
            found.append(region in regions or found[self.around[region]])
        return found


def read_lines(html: str) -> LineReader:
    """Stream a page through the parser, piece by piece.

    A comment that never ends hides nothing but itself.  Behind the last ``>`` no
    tag can end, so what looks like one there is text.
    """
    reader = LineReader()
    tail = html.rfind(">") + 1
    comments = html.rfind("-->", 0, tail) + 3 if "-->" in html else 0
    html, rest = html[:comments] + html[comments:tail].replace("<!--", ""), html[tail:].partition("<!--")[0]
    for at in range(0, len(html), CHUNK):
        reader.feed(html[at : at + CHUNK])
    reader.feed(rest.replace("<", "&lt;"))
    reader.close()
    reader.end_line()
    return reader


def is_text(line: Line) -> bool:
    """Whether a line is more than a list of links."""
    return line.linked <= LINK_SHARE * len(line.text)


def kept_lines(page: LineReader) -> list[Line]:
    """The lines of a page without the elements whose names mark them as no part of the article.

    Such an element stays if it holds the article or a large part of the running
    text.  Where an article stands outside all of them, only its text counts.
    """
    if not page.doubtful:
        return page.lines
    running = [(x.region, len(x.text) - x.linked) for x in page.lines if is_text(x)]
    in_article, in_doubtful = [False], page.within(page.doubtful)  # by the outermost article or doubtful element around
    for region in range(1, len(page.around)):
        around = page.around[region]
        in_article.append(in_article[around] or (region in page.articles and region not in page.doubtful and not in_doubtful[around]))
    clear = sum(n for r, n in running if in_article[r] and not in_doubtful[r])
    has_article = clear >= min(LEAST_ARTICLE, LARGE_SHARE * sum(n for _, n in running)) and clear > 0
    counted = [(r, n) for r, n in running if not has_article or in_article[r]]
    held, total = page.held(counted), sum(n for _, n in counted)
    stay = {r for r, share in page.doubtful.items() if held[r] > share * total}
    if not has_article:
        articles = page.held((page.around[r], 1) for r in page.articles if held[r] >= LEAST_ARTICLE)
        stay |= {r for r, share in page.doubtful.items() if share == LARGE_SHARE and articles[r]}
    gone = page.within(page.doubtful.keys() - stay)
    return [x for x in page.lines if not gone[x.region]]


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing along the lines, with the ends weighted by what lies inside."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def threshold(values: np.ndarray) -> float:
    """The value between two clusters: the mean of their means, found by repeated splitting."""
    cut = float(values.mean())
    for _ in range(50):
        upper = values > cut
        if upper.all() or not upper.any():
            return float(values.min())
        new = float(values[upper].mean() + values[~upper].mean()) / 2
        if abs(new - cut) < 1e-6:
            break
        cut = new
    return cut


def without_outliers(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of the dense lines at the places ``at`` belong to the text: all but short ones with none near them."""
    group = np.cumsum(np.diff(at, prepend=at[0]) > NEAR_LINES)
    held = np.bincount(group, sizes)
    stays = (np.bincount(group) > NEAR_LINES) | (held >= ALONE_SHARE * sizes.sum())
    return stays[group]


def main_text(html: str | None) -> str:
    """The lines of a page's content region, joined by line breaks; empty if there is none."""
    page = read_lines(html or "")
    found = kept_lines(page)
    places = [i for i, x in enumerate(found) if is_text(x)]
    if not places:
        return ""
    own = np.array([len(found[i].text) / (found[i].tags + 1) for i in places])
    ratio = smoothed(own)
    at = np.array(places)[np.maximum(own, ratio) >= threshold(ratio)]  # long lines at the end of a text count by themselves
    sizes = np.array([len(found[i].text) for i in at])

    def smallest_around(lines: np.ndarray, share: float) -> int:
        held = page.held((found[i].region, len(found[i].text)) for i in lines)
        return max(r for r, n in enumerate(held) if n >= share * held[0])

    region = smallest_around(at, REGION_SHARE)
    while region and region not in page.articles:
        region = page.around[region]
    chosen = region or smallest_around(at[without_outliers(at, sizes)], 1.0)
    is_inside = page.within({chosen})
    inside = [i for i, x in enumerate(found) if is_inside[x.region]]
    before = [x for x in found[: inside[0]] if x.headline]
    headline = before[-1:] if not any(found[i].headline for i in inside) else []
    return "\n".join(x.text for x in [*headline, *(found[i] for i in inside)])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A null page gives an empty text.  White space within a block becomes one
    space, blocks are joined by line breaks.  Repeated pages each get their
    row; an empty table gives an empty result, and further columns are ignored.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(extracted, PAGE_SCHEMA)
