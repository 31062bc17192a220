"""Main-text extraction from raw web pages.

The standard library's parser streams over the page; every block of text
becomes a line with its number of characters and of tags. The text-to-tag ratio
of the lines, smoothed with a Gaussian, is split by a threshold into content and
boilerplate, and the page element that holds the content lines is kept whole, so
short paragraphs between long ones stay. Parts that are never article text
(menus, footers, forms, adverts, comments and the like) are left out by their
tags, roles and class names. Class names also describe layouts ("with-sidebar"),
so they count only on parts that don't hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
DROPPED_TAGS = frozenset(
    "nav footer aside form script style noscript template button select textarea iframe object svg canvas "
    "audio video dialog menu head title".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words of class and id names that mark a part as not being article text.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies consent gdpr notice banner "
    "comment comments disqus respond replies related share sharing social newsletter subscribe subscription popup "
    "modal overlay login signup widget pagination pager skip".split()
)
#: Words for what readers add below a text, at times more than the text itself.
REPLY_WORDS = frozenset("comment comments disqus respond replies".split())
_KEPT_TAGS = frozenset(("html", "body", "main"))
_ARTICLE_TAGS = frozenset(("article", "main"))
_HEAD_TAGS = frozenset("head title meta link base style script noscript template".split())
#: How an element is marked: by words of its class or id, by those for replies, or as never being article text.
_NAMED, _REPLIES, _DROPPED = 1, 2, 3
#: Characters of a line that is text in its own right, not a heading or label.
PASSAGE = 100
#: Lines on either side that the Gaussian reaches, and its spread.
_REACH, _SPREAD = 2, 1.0
_KERNEL = np.exp(-np.arange(-_REACH, _REACH + 1) ** 2 / (2 * _SPREAD**2))
_KERNEL /= _KERNEL.sum()


class _Page(HTMLParser):
    """Collects runs of text, each with its tags and enclosing elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag, element number
        self.count: Counter[str] = Counter()  # open elements by tag
        self.parent, self.tag, self.mark = [-1], [""], [0]  # by element number; 0 is the page
        self.closed = [True]  # by an end tag of its own
        self.runs: list[tuple[list[tuple[str, int, bool]], int, int]] = []  # words, tags, element
        self.words: list[tuple[str, int, bool]] = []  # text, element, in a link
        self.tags = 0
        self.splits: list[tuple[bool, list[tuple[int, int]]]] = []  # at the first article, (element, its rest)

    def end_line(self) -> None:
        if self.words:
            block = next((n for tag, n in reversed(self.open) if tag not in INLINE_TAGS), 0)
            self.runs.append((self.words, self.tags, block))
            self.words, self.tags = [], 0

    def lines(self, left_out: list[bool]) -> list[tuple[str, int, int, float]]:
        """Text, tags, element and share in links of each line, without the
        elements left out."""
        found, tags = [], 0
        for words, own_tags, block in self.runs:
            tags += own_tags
            words = [w for w in words if not left_out[w[1]]]
            text = " ".join("".join([w[0] for w in words]).split())
            if text:
                found.append((text, tags, block, sum(len(w[0].strip()) for w in words if w[2]) / len(text)))
                tags = 0
        return found

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in DROPPED_TAGS:
            return _DROPPED
        if tag == "header" and not any(t in _ARTICLE_TAGS for t, _ in self.open):
            return _DROPPED
        if tag in _KEPT_TAGS:
            return 0
        mark = 0
        for name, value in attrs:
            value = (value or "").lower()
            if name in ("class", "id"):
                words = DROPPED_WORDS.intersection(re.split(r"[^a-z0-9]+", value))
                if words:
                    mark = max(mark, _NAMED if REPLY_WORDS.isdisjoint(words) else _REPLIES)
            if name == "role" and value.strip() in DROPPED_ROLES:
                return _DROPPED
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return _DROPPED
            if name == "style" and re.search(r"display\s*:\s*none", value):
                return _DROPPED
        return mark

    def _end_head(self) -> None:
        """The head ends where the page's content begins, with or without an end tag."""
        at = next((i for i, (tag, _) in enumerate(self.open) if tag == "head"), None)
        if at is not None:
            self.end_line()
            self._leave(at)

    def _leave(self, at: int) -> None:
        """Close the open elements from the given one inwards."""
        self.count.subtract(tag for tag, _ in self.open[at:])
        del self.open[at:]

    def _split_marked(self) -> None:
        """Number the rest of the marked elements around an article anew, as
        they end here if they never close."""
        at = next((i for i, (_, n) in enumerate(self.open) if self.mark[n]), None)
        if at is None:
            return
        pairs, parent = [], self.parent[self.open[at][1]]
        for i in range(at, len(self.open)):
            tag, n = self.open[i]
            pairs.append((n, self._add(tag, parent, 0)))
            parent = pairs[-1][1]
            self.open[i] = tag, parent
        self.splits.append((not _ARTICLE_TAGS.intersection(self.tag), pairs))

    def join_closed(self) -> None:
        """Join the rests of elements that did close to their beginnings."""
        joined: dict[int, int] = {}
        for first, pairs in self.splits:
            ended = False
            for n, rest in pairs:
                closed = self.closed[rest]
                if closed and first:  # the end tag may be that of an element around it
                    closed = all(self.closed[m] or self.tag[m] != self.tag[n] for m in self.above(n))
                if self.mark[n] and not closed:
                    ended = True
                elif ended:
                    self.mark[rest] = self.mark[n]
                else:
                    joined[rest] = joined.get(n, n)
        if joined:
            self.parent = [joined.get(n, n) for n in self.parent]
            self.runs = [
                ([(text, joined.get(n, n), link) for text, n, link in words], tags, joined.get(block, block))
                for words, tags, block in self.runs
            ]

    def _add(self, tag: str, parent: int, mark: int) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.mark.append(mark)
        self.closed.append(False)
        return len(self.parent) - 1

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in _HEAD_TAGS):
            self._end_head()
        if tag not in INLINE_TAGS:
            if tag == "p" or tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                self._close_unclosed(tag)
            self.end_line()
        elif tag == "br":
            self.words.append((" ", 0, False))
        self.tags += 1
        if tag in VOID_TAGS:
            return
        if tag in _ARTICLE_TAGS:
            self._split_marked()
        self.open.append((tag, self._add(tag, self.open[-1][1] if self.open else 0, self._marked(tag, attrs))))
        self.count[tag] += 1

    def _close_unclosed(self, tag: str) -> None:
        """A paragraph or list item ends where the next one begins."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.end_line()
                self.closed[self.open[i][1]] = True
                self._leave(i)
                return
            if self.open[i][0] not in INLINE_TAGS and self.open[i][0] != "p":
                return

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        self.tags += 1
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.closed[self.open[i][1]] = True
                self._leave(i)
                return

    def handle_data(self, data):
        if self.open and self.open[-1][0] in ("script", "style"):
            return
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        self.words.append((data, self.open[-1][1] if self.open else 0, self.count["a"] > 0))

    def above(self, element: int) -> Iterator[int]:
        """The elements around this one, from the inside out."""
        while (element := self.parent[element]) >= 0:
            yield element

    def add_up(self, *values: list) -> None:
        """Add what each element holds itself to all elements around it; an
        element's number is greater than those of the elements around it."""
        for own in values:
            for n in range(len(own) - 1, 0, -1):
                own[self.parent[n]] += own[n]

    def spans(self) -> tuple[list[int], list[int]]:
        """Places at which elements begin and end, so that one is around another
        if its span is."""
        sizes = [1] * len(self.parent)
        self.add_up(sizes)
        begin, free = [0] * len(sizes), [1] * len(sizes)
        for n in range(1, len(sizes)):
            begin[n] = free[self.parent[n]]
            free[self.parent[n]] += sizes[n]
            free[n] = begin[n] + 1
        return begin, [b + size for b, size in zip(begin, sizes)]


def _is_content(lines: list[tuple[str, int, int, float]]) -> np.ndarray:
    """Which lines have a high smoothed text-to-tag ratio."""
    ratio = np.array([len(line[0]) / max(line[1], 1) for line in lines], float)
    smooth = np.convolve(np.pad(ratio, _REACH, mode="edge"), _KERNEL, "valid")
    return smooth >= min(smooth.std(), smooth.max())


def _count_once(parent: list[int], elements: list[int], counts: list[int]) -> None:
    """Change ``counts`` so that, added up, every element around any of the given
    ones gains one."""
    if not elements:
        return
    top, seen = elements[0], {elements[0]}
    counts[top] += 1
    for n in elements[1:]:
        if n in seen:
            continue
        counts[n] += 1
        low = n
        while low != top and low not in seen:
            if low > top:
                seen.add(low)
                low = parent[low]
            else:
                top = parent[top]
                seen.add(top)
        counts[low] -= 1


def _left_out(page: _Page) -> list[bool]:
    """Which elements, by number, are no article text."""
    out = [False] * len(page.parent)
    for n in range(1, len(out)):
        out[n] = out[page.parent[n]] or page.mark[n] == _DROPPED
    named = [n for n in range(1, len(out)) if page.mark[n] and not out[n]]
    if not named:
        return out

    # Characters, those of content lines, and content lines in each element.
    lines = page.lines(out)
    content = iter(_is_content(lines).tolist() if lines else ())
    size, held, pieces = [0] * len(out), [0] * len(out), [0] * len(out)
    start, passages = [len(page.runs)] * len(out), []
    for i, (words, _, block) in enumerate(page.runs):
        words = [w for w in words if not out[w[1]]]
        if not "".join([w[0] for w in words]).strip():
            continue
        chosen = next(content)
        if chosen and sum(len(w[0]) for w in words) >= PASSAGE:
            passages.append((i, block))
        within = []
        for text, element, _ in words:
            if length := len(text.strip()):
                size[element] += length
                held[element] += length * chosen
                start[element] = min(start[element], i)
                within.append(element)
        if chosen:
            _count_once(page.parent, within, pieces)
    page.add_up(size, held, pieces)
    for n in range(len(out) - 1, 0, -1):
        start[page.parent[n]] = min(start[page.parent[n]], start[n])

    begin, end = page.spans()
    in_article, marked = [False] * len(out), [0] * len(out)  # marked: the innermost marked element, itself included
    for n in range(1, len(out)):
        in_article[n] = in_article[page.parent[n]] or page.tag[page.parent[n]] == "article"
        marked[n] = n if page.mark[n] else marked[page.parent[n]]
    articles = [n for n in range(1, len(out)) if page.tag[n] in _ARTICLE_TAGS and not out[n]]
    first_passage: dict[int, int] = {}
    for i, block in passages:
        first_passage.setdefault(marked[block], i)

    def around(n: int, m: int) -> bool:
        return begin[n] < begin[m] < end[n]

    def holds_article(n: int) -> bool:
        if page.tag[n] == "article" and not in_article[n]:
            return True
        inside = [a for a in articles if around(n, a)]
        if any(page.tag[a] == "main" for a in inside):
            return True
        others = max((size[a] for a in articles if a != n and not around(n, a) and not around(a, n)), default=0)
        # Teasers and comments are articles too, but shorter than the page's own.
        if inside and not in_article[n] and 2 * max(size[a] for a in inside) >= others:
            return True
        if page.mark[n] == _REPLIES and any(i < start[n] and (not m or around(m, n)) for m, i in first_passage.items()):
            return False  # they follow the text that they reply to
        if others:
            return held[n] > 0.9 * held[0] and pieces[n] > 2
        return held[n] > 0.5 * held[0]

    for n in range(1, len(out)):
        out[n] = out[n] or out[page.parent[n]] or (page.mark[n] > 0 and not holds_article(n))
    return out


def _article_lines(page: _Page, found: list[tuple[str, int, int, float]]) -> list[str]:
    """The lines of the element that holds the article.

    It is the deepest one around nearly all content lines, widened up to an
    article element or the whole page. Where a step gains mostly links, the
    blocks that are mostly links stay out, and their neighbours come in.
    """
    held = [0.0] * len(page.parent)
    links, lines = [0.0] * len(page.parent), [0] * len(page.parent)
    linked, size = [0.0] * len(page.parent), [0] * len(page.parent)  # in characters
    for (text, _, element, share), chosen in zip(found, _is_content(found).tolist()):
        held[element] += len(text) * chosen
        links[element] += share
        lines[element] += 1
        linked[element] += len(text) * share
        size[element] += len(text)
    page.add_up(held, links, lines, linked, size)
    root = max(n for n, length in enumerate(held) if length >= 0.9 * held[0])
    within, mostly_links = {root}, set()
    while root and page.tag[root] not in _ARTICLE_TAGS:
        above = page.parent[root]
        if links[above] - links[root] > 0.5 * (lines[above] - lines[root]):
            mostly_links.add(above)
        root = above
        within.add(root)
    # For each element the one of these around it, and whether it is in a menu there.
    holder, menu = [-1] * len(held), [False] * len(held)
    for n in range(len(held)):
        if n in within:
            holder[n] = n
        elif n:
            holder[n] = holder[page.parent[n]]
            menu[n] = menu[page.parent[n]] or linked[n] > 0.5 * size[n]
    return [
        text
        for text, _, n, share in found
        if holder[n] >= 0
        and (page.tag[n] in ("h1", "h2") or not (menu[n] or share > 0.5) or holder[n] not in mostly_links)
    ]


def main_text(html: str) -> str:
    """The article text of one page, one line per block; empty if none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    page.join_closed()
    lines = page.lines(_left_out(page))
    return "\n".join(_article_lines(page, lines)) if lines else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py() or "") for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages(page_id, url,
    html)``. Null, empty and text-free pages give an empty text; broken markup is
    read as far as it goes. ``n_chars`` counts code points. Other columns are
    ignored; repeated rows stay; an empty table gives an empty result.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
