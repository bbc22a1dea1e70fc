"""The main text of web pages, chosen by the text that each tag path carries.

A page is read into blocks of text, each with the path of tags from the root to it. Paths that
carry long, punctuated text hold content; menus and lists of links share paths with many short
blocks. The scores of neighbouring blocks are smoothed, text length and punctuation are fused into
one score a path, and paths above a threshold are content nodes. An ``<article>`` or ``<main>`` around
a path raises its score. Elements that name themselves as something else (menus, footers, adverts,
forms, comments) lower it, unless they hold most of the page's punctuated text: such names also
stand on wrappers of the whole story. The page's text is everything in the elements that hold
content nodes, so that headings and short paragraphs stay.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var math semantics mrow mi mn mo ms mtext msub msup msubsup mfrac msqrt "
                   "mroot mover munder munderover mstyle".split())
# Elements whose text is not shown or is no prose.
OUTSIDE = frozenset("head script style noscript template button select textarea iframe object svg annotation canvas audio video dialog "
                    "menu".split())
# Elements that seldom hold the article.
BESIDE = frozenset("nav footer aside form".split())
# Words in an element's class, id or role that name something other than the article.
NAMED = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent dialog disqus footer header hidden login masthead menu modal nav navbar navigation newsletter notice "
                  "notices pager pagination popup promo promoted promotion related reply replies respond search share sharing "
                  "sidebar social sponsor sponsored subscribe subscription toolbar widget contentinfo complementary".split())
MARKED = ("article", "main")
MARKED_GAIN, DOUBT_LOSS = 2, 100  # factors of a path's score
# A start tag on the left ends an open element on the right, as in a browser.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
SCOPES = frozenset("ul ol dl table article section div main body".split())
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_WORD = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    """``blocks``: ``(element, doubt, text parts)`` in page order.

    ``element`` is the innermost element around the block that is not inline, ``doubt`` the innermost
    that names itself as something other than the article. Both are numbers in a tree; 0 stands for
    the page, and an element's number is larger than that of its ``parent``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, left out, element, doubt
        self.count: Counter = Counter()  # open elements by tag
        self.blocks: list[tuple[int, int, list[str]]] = []
        self.tags, self.parent = [""], [0]
        self.doubt_parent, self.doubt_element = [0], [0]
        self.fresh = True

    def _leave(self, at: int) -> None:
        if any(tag not in INLINE for tag, *_ in self.open[at:]):
            self.fresh = True
        self.count.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]

    def _article(self) -> bool:
        return any(self.count[tag] > 0 for tag in MARKED)

    def handle_starttag(self, tag, attrs):
        if tag == "br" or tag in VOID:
            if tag == "hr":
                self.fresh = True
            else:
                self.handle_data(" " if tag == "br" else "")
            return
        if tag not in INLINE:
            self.fresh = True
            ended = {"p", *ENDS.get(tag, ())}
            for at in range(len(self.open) - 1, -1, -1) if any(self.count[name] > 0 for name in ended) else ():
                name = self.open[at][0]
                if name in ended:
                    self._leave(at)
                    break
                if name in SCOPES and name != "p":
                    break
        _, out, element, around = self.open[-1] if self.open else ("", False, 0, 0)
        out = out or tag in OUTSIDE
        doubt = tag in BESIDE or tag == "header" and not self._article()
        if attrs:
            given = {}
            for name, value in attrs:
                given.setdefault(name, (value or "").lower())
            words = _WORD.findall(" ".join(given.get(k, "") for k in ("class", "id", "role")))
            out = out or "hidden" in given or given.get("aria-hidden") == "true"
            out = out or "display:none" in given.get("style", "").replace(" ", "")
            doubt = doubt or tag not in ("html", "body", "main") and not NAMED.isdisjoint(words)
        if tag not in INLINE:
            self.tags.append(tag)
            self.parent.append(element)
            element = len(self.tags) - 1
        if doubt:
            self.doubt_parent.append(around)
            self.doubt_element.append(element)
            around = len(self.doubt_parent) - 1
        self.count[tag] += 1
        self.open.append((tag, out, element, around))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # outside foreign elements a browser ignores the slash

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1) if self.count[tag] > 0 else ():
            if self.open[at][0] == tag:
                self._leave(at)
                return

    def handle_data(self, data):
        _, out, element, doubt = self.open[-1] if self.open else ("", False, 0, 0)
        if out:
            return
        if self.fresh or not self.blocks or self.blocks[-1][:2] != (element, doubt):
            self.blocks.append((element, doubt, []))
            self.fresh = False
        self.blocks[-1][2].append(data)


def _below(parent: list[int], at: np.ndarray, values: np.ndarray) -> list[float]:
    """For each element of a tree, the sum of the ``values`` that stand ``at`` it or below it."""
    total = np.bincount(at, values, minlength=len(parent)).tolist()
    for element in range(len(parent) - 1, 0, -1):
        total[parent[element]] += total[element]
    return total


def _inherit(parent: list[int], own) -> list:
    """For each element of a tree ``own(element, what its parent has)``."""
    found = [own(0, 0)]
    for element in range(1, len(parent)):
        found.append(own(element, found[parent[element]]))
    return found


def _doubtful(page: _Blocks, doubt: np.ndarray, marked: np.ndarray, articles: list[int], length: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each block stands in an element that is named as something else and is no wrapper of the story.

    A wrapper holds more than half of the page's punctuated text, in several blocks or at length, or all
    of it where nothing else is free of doubt. Text that is marked as the article and not doubted
    counts four times, and where there is some, only elements inside a marked one can be wrappers.
    """
    sure = (doubt == 0) & marked
    size = length * np.where(sure, 4, 1) * (marks > 0)
    held, number = _below(page.doubt_parent, doubt, size), _below(page.doubt_parent, doubt, (marks > 0).astype(float))
    total, alone, outside = size.sum(), doubt.all(), not (sure & (marks > 0)).any()

    def wrapper(d: int) -> bool:
        large = alone and held[d] == total or 2 * held[d] > total and (number[d] > 1 or held[d] >= 200)
        return held[d] > 0 and large and (outside or articles[page.doubt_element[d]] > 0)

    clear = _inherit(page.doubt_parent, lambda d, above: d == 0 or above and wrapper(d))
    return ~np.array(clear, dtype=bool)[doubt]


def _content(page: _Blocks, blocks: list[tuple[int, int, str]]) -> list[bool]:
    """Whether each block belongs to the main text."""
    element, doubt = np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])
    length = np.array([len(text) for *_, text in blocks], dtype=float)
    marks = np.array([sum(text.count(c) for c in ".,;:!?") for *_, text in blocks], dtype=float)
    # The innermost <article> or <main> around each element, and a number for each tag path.
    articles = _inherit(page.parent, lambda e, above: e if page.tags[e] in MARKED else above)
    numbers: dict[tuple, int] = {}
    paths = np.array(_inherit(page.parent, lambda e, above: numbers.setdefault((above, page.tags[e]), len(numbers) + 1)))
    root = np.array(articles)[element]
    doubtful = _doubtful(page, doubt, root > 0, articles, length, marks)
    keys = np.unique(2 * paths[element] + doubtful, return_inverse=True)[1]
    rows = np.bincount(keys)

    def mean(values: np.ndarray) -> np.ndarray:
        """The mean over each block's tag path."""
        return (np.bincount(keys, values) / rows)[keys]

    def smooth(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate((values[:1], values, values[-1:]))
        return 0.25 * padded[:-2] + 0.5 * values + 0.25 * padded[2:]

    score = mean(smooth(mean(length)) * (1 + smooth(mean(marks)))) * np.where(root > 0, MARKED_GAIN, 1)
    # Doubtful text without punctuation is a menu or a label.
    score *= np.where(doubtful, (mean(marks) > 0) / DOUBT_LOSS, 1)
    chosen = (score >= score.max() / 8) & (score > 0)

    # Marked nodes bring their article; the others the deepest element with most of their text.
    roots, free = set(root[chosen & (root > 0)].tolist()), chosen & (root == 0)
    weight = _below(page.parent, np.array(page.parent)[element[free]], length[free])
    held = [e for e in range(1, len(weight)) if weight[e] > 0.6 * length[free].sum()]
    if held:
        roots.add(held[-1])  # such elements lie in each other, the deepest has the largest number
    inside = np.array(_inherit(page.parent, lambda e, above: bool(above) or e in roots))
    return (chosen | ~doubtful & inside[element]).tolist()


def main_text(html: str | None) -> str:
    """The article's blocks, white space inside each turned into single spaces, joined by newlines."""
    html = html or ""
    unfinished = _TAG_START.search(html, html.rfind(">") + 1)
    page = _Blocks()
    page.feed(html[:unfinished.start()] if unfinished else html)
    page.close()
    blocks = [(element, doubt, " ".join("".join(parts).split())) for element, doubt, parts in page.blocks]
    blocks = [block for block in blocks if block[2]]
    return "\n".join(text for (*_, text), keep in zip(blocks, _content(page, blocks)) if keep) if blocks else ""


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with ``text``, their main text, and ``n_chars``, its length in code points.

    The column ``html`` goes, other columns stay. A null or empty page, or one without an article,
    has an empty text.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*kept, text_of(html_col).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
