"""Main text of web pages by the distribution of text over their blocks.

The markup is stripped to one line per block element.  What its element or its
class names as a menu, header, footer, sidebar, notice, advert, form or comment
is left out and leaves no gap, unless it holds an article or most of the page's
text: then the name speaks of the layout.  Text lengths, in which links count
little, are summed over windows of ``WINDOW`` lines around each line.  Main text
surges where the sums rise above a threshold and dives where they fall below
it; of all ranges of lines the one that exceeds the threshold by most in total
runs from the first surge to the last dive, and everything in it is kept.  Where
an ``<article>`` or ``<main>`` holds that text, its ends are those of the
element; elsewhere short paragraphs, lists, tables and captions beside it in the same
element belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mlweave.tables import load

WINDOW = 3
SURGE = 86
"""Characters in a window from which on it holds main text; on pages of short
lines half of what their usual window holds."""

LINKED = 0.1
"""What a linked character counts; menus and lists of links consist of them."""

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead title tr ul".split())
HEADINGS = frozenset(["h1", "h2"])
#: Blocks that running text consists of, with their parts.
PASSAGES = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "tfoot th thead tr ul".split())
#: Elements that surround main text.
ASIDE = frozenset("aside button dialog footer form header menu nav".split())
#: Elements whose text is never shown as such.
SILENT = frozenset("head iframe noscript script select style svg template textarea title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class or id that mark page furniture.
FURNITURE = re.compile(
    r"(?<![^\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|"
    r"disqus|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"pagination|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsor(?:ed)?|"
    r"subscribe|toolbar|widget)(?![^\s_-])", re.IGNORECASE)
#: Those of them that name what an element holds, not its place on the page.
CONTENT = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies "
                    "disqus gdpr replies respond".split())
#: Elements whose tag alone tells little: some pages are one large form.
LOOSE = frozenset(["form"])
_SPACES = re.compile(r"\s+")


class _Element:
    """An open element and what holds for the text directly inside."""

    __slots__ = ("tag", "named", "marks", "holds_article", "marked", "article", "main", "link",
                 "block", "box")

    def __init__(self, tag: str, named: str, marks: frozenset[str], outer: _Element | None):
        self.tag, self.named, self.marks = tag, named, marks
        self.holds_article = False
        self.marked: tuple[_Element, ...] = outer.marked if outer else ()
        if marks:
            self.marked += (self,)
        self.article = outer and outer.article or (self if tag == "article" else None)
        self.main = outer and outer.main or (self if tag == "main" else None)
        self.link: bool = tag == "a" or bool(outer and outer.link)
        #: The innermost block and the one around it.
        self.block = self if tag in BLOCKS or not outer else outer.block
        self.box: _Element | None = outer and (outer.block if self.block is self else outer.box)


@dataclass
class Line:
    """The text of one block; ``size`` counts linked characters little."""

    text: str
    size: float
    place: _Element


class _Page(HTMLParser):
    """Collects the pieces of text of a page with their line and place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[int, str, _Element]] = []
        self.root = _Element("", "", frozenset(), None)
        self.open: list[_Element] = []
        self.number = 0
        self.silent = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.number += tag in BLOCKS
        if tag in VOID:
            return
        outer = self.open[-1] if self.open else self.root
        if tag in BLOCKS and outer.block.tag == "p":  # a block ends the paragraph before it
            self._close(self.open.index(outer.block))
            outer = self.open[-1] if self.open else self.root
        marks, named = set(), ""
        if tag in ASIDE and not (tag == "header" and outer.article):
            marks.add(f"<{tag}>")
        if attrs and tag not in ("html", "body"):
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if named:
            marks.update(map(str.lower, FURNITURE.findall(named)))
        if tag in ("article", "main"):
            # Only comments among comments are articles of another kind.
            marks &= {"comment", "comments"}
            if not (marks and any(x.marks & {"comment", "comments"} for x in self.open)):
                marks.clear()
                if not outer.article:
                    for x in self.open:
                        x.holds_article = True
        self.open.append(_Element(tag, named, frozenset(marks), outer))
        self.silent += tag in SILENT

    def _close(self, k: int) -> None:
        self.silent -= sum(x.tag in SILENT for x in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        self.number += tag in BLOCKS
        # An end tag closes what was left open inside; without a start it
        # closes nothing, and inline tags do not close blocks.
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                self._close(k)
                break
            if tag not in BLOCKS and self.open[k].tag in BLOCKS:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.number += tag in BLOCKS

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append((self.number, data, self.open[-1] if self.open else self.root))


def _furniture(pieces: list[tuple[int, str, _Element]]) -> set[_Element]:
    """The marked elements to leave out."""
    firm = {f"<{tag}>" for tag in ASIDE - LOOSE}
    sizes: Counter[_Element] = Counter()
    for _, text, place in pieces:
        sizes[place] += len(text.strip())
    out = {x for place in sizes for x in place.marked if not x.holds_article}
    if not out:
        return out
    certain = {x for x in out if x.marks & firm}
    rest = [(size, [x for x in place.marked if x in out], place) for place, size in sizes.items()
            if certain.isdisjoint(place.marked)]
    whole = sum(size for size, _, _ in rest)
    articles = sum(size for size, marked, place in rest
                   if not marked and (place.article or place.main))

    def layout(size: int, marks: frozenset[str]) -> bool:
        """Whether marks around so much text do not speak of the text."""
        return 2 * size > whole and size > 4 * articles and not (articles and marks & CONTENT)

    own: Counter[_Element] = Counter()
    for size, marked, _ in rest:
        own.update(dict.fromkeys(marked, size))
    out -= {x for x, size in own.items() if layout(size, x.marks)}
    # Page builders put every block of the text into an element of its own.
    words: Counter[str] = Counter()
    for size, marked, _ in rest:
        words.update(dict.fromkeys({w for x in marked if x in out for w in x.marks}, size))
    free = {w for w, size in words.items() if layout(size, frozenset([w]))}
    return {x for x in out if x.marks - free}


def page_lines(html: str) -> list[Line]:
    """The text lines of a page without its furniture."""
    page = _Page()
    page.feed(html)
    page.close()
    lines = []
    hidden = _furniture(page.pieces)
    shown = (x for x in page.pieces if hidden.isdisjoint(x[2].marked))
    for _, pieces in groupby(shown, key=itemgetter(0)):
        some = list(pieces)
        text = _SPACES.sub(" ", "".join(x[1] for x in some)).strip()
        if text:
            linked = sum(len(x[1]) for x in some if x[2].link)
            lines.append(Line(text, max(len(text) - linked, 0) + LINKED * min(linked, len(text)),
                              next(x[2] for x in some if x[1].strip())))
    return lines


def _main_range(sizes: np.ndarray) -> tuple[int, int]:
    """First surge and last dive of the main text, from the lines' sizes."""
    windows = np.convolve(sizes, np.ones(WINDOW), "same") if len(sizes) >= WINDOW else np.full(
        len(sizes), sizes.sum())
    order = np.argsort(windows, kind="stable")
    half = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
    usual = windows[order[min(half, len(sizes) - 1)]]
    total = np.concatenate([[0.0], np.cumsum(windows - min(SURGE, usual / 2))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    return int(np.argmin(total[:end + 1])), end


def _container(line: Line) -> _Element:
    """The innermost element around the whole paragraph, list, table or figure
    that a line belongs to."""
    at = line.place.block
    while at.tag in PASSAGES and at.box:
        at = at.box
    return at


def _linked(line: Line) -> bool:
    """Whether most of a line's text consists of links."""
    return 2 * line.size <= len(line.text)


def _together(one: Line, other: Line) -> bool:
    """Whether two lines stand in the same element or one directly around the
    other; the parts of lists, tables and figures stand where these do."""
    a, b = one.place, other.place
    if a.box is b.box or a.block is b.box or b.block is a.box:
        return True
    return _container(one) is _container(other) and not (_linked(one) or _linked(other))


def _continues(line: Line, edge: Line) -> bool:
    """Whether a line beside the main text is one more passage of it."""
    a, b = _container(line), _container(edge)
    return (line.place.block.tag in PASSAGES and not _linked(line)
            and a.tag not in ("", "html", "body") and (a is b or a.named != "" and a.named == b.named))


def main_text(html: str) -> str:
    """The main text of a page, one block per line; empty if it has none."""
    lines = page_lines(html)
    if not lines:
        return ""
    # Lines of different elements lie apart, as in markup with a line for each tag.
    steps = [1 if _together(a, b) else 1 + WINDOW for a, b in pairwise(lines)]
    at = np.cumsum([0, *steps])
    sizes = np.zeros(at[-1] + 1)
    sizes[at] = [x.size for x in lines]
    start, end = np.searchsorted(at, _main_range(sizes)).tolist()
    for kind in ("article", "main"):
        held = [getattr(x.place, kind) for x in lines]
        inside = {x for x in held[start:end] if x}
        if 2 * sum(x.size for x in lines[start:end] if getattr(x.place, kind)) > sum(
                x.size for x in lines[start:end]):
            own = [k for k, x in enumerate(held) if x in inside]
            start, end = own[0], own[-1] + 1
            break
    else:
        while start and (_continues(lines[start - 1], lines[start])
                         or lines[start - 1].place.block.tag in HEADINGS):
            start -= 1
        while end < len(lines) and _continues(lines[end], lines[end - 1]):
            end += 1
    return "\n".join(x.text for x in lines[start:end])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.  A null page
    counts as empty; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch["html"]]
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])
    return (pages.selectExpr(f"cast(`{id_col}` as long) as id", f"`{url_col}` as url",
                             f"`{html_col}` as html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def main_texts_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The articles of the whole ``pages`` table, without what surrounds them."""
    return main_texts(load(spark, source_dir, "pages"))
