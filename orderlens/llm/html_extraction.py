"""Main text of web pages by the distribution of text over blocks of lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Lines in a sliding window, and characters that a window needs for a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80

# Elements whose whole content is no main text.
ASIDE_TAGS = frozenset("""
    head script style noscript template svg math canvas iframe object embed audio video map
    nav header footer aside menu form button select textarea input label fieldset dialog
    """.split())

# Elements that are part of a line; any other element begins and ends one.
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark meter
    output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br
    """.split())

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Words in a class, id or role that mark menus, notices, adverts and comments.
ASIDE_WORDS = frozenset("""
    ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion popup
    modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside header masthead
    footer foot comment comments disqus respond reply replies discussion cookie cookies consent gdpr
    notice alert newsletter subscribe signup login share sharing social related recommended
    pagination pager toolbar widget search skip copyright contentinfo complementary dialog
    """.split())

# Those of them that also name ordinary parts of an article, as in related-work or social-impact.
DOUBTFUL_WORDS = frozenset("""
    side header footer foot notice alert share sharing social related recommended respond discussion
    search skip widget promotion login copyright complementary
    """.split())

# Headings and paragraphs, whose names often come from their own words.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())

MAIN_TAGS = frozenset(["article", "main"])

# Words in the class of an article that is a reader's comment.
COMMENT_WORDS = frozenset(["comment", "comments", "reply"])

# Words in a class that tells how a page is laid out, as in has-sidebar.
LAYOUT_WORDS = frozenset(["has", "no", "not", "with", "without", "layout"])

# Elements that hold parts of a page rather than single paragraphs.
PART_TAGS = frozenset(["body", "div", "section", "table", "td", "center", "form"])
WORDS = re.compile(r"[a-z]+")
SPACES = re.compile(r"\s+")


class Line(NamedTuple):
    """One block of text and what it stands in."""

    text: str
    aside: bool
    kind: int  # of main element around it
    places: tuple[int, ...]  # numbers of the parts of the page around it
    title: bool
    doubt: int  # number of the doubtful part of an article around it, or 0
    unlinked: int  # characters outside links


class LineReader(HTMLParser):
    """Turns a page into lines of text, one for each block, with what each line stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.linked = 0  # characters of the line within links
        self.links = 0
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, whether it is an aside, one of comments, doubtful
        self.doubts: list[int] = []
        self.asides = 0
        self.mains = 0
        self.around = 0  # asides around the open main element, which don't count within it
        self.kind = 0  # 2 in a main element, 1 if an aside by name holds the article
        self.places: list[int] = []
        self.count = 0

    def end_line(self, title: bool = False) -> None:
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.lines.append(Line(text, self.asides > 0, self.kind, tuple(self.places), title,
                                   self.doubts[0] if self.doubts else 0, len(text) - self.linked))
        self.linked = 0

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE_TAGS:
            # An article's own header holds its title.
            return not (tag == "header" and self.mains)
        given = dict(attrs)
        if tag in MAIN_TAGS:
            return not COMMENT_WORDS.isdisjoint(WORDS.findall((given.get("class") or "").lower()))
        if tag in ("html", "body"):
            return False
        if "hidden" in given or given.get("aria-hidden") == "true":
            return True
        if tag in TEXT_TAGS:
            return False
        words = self.marking_words(given)
        return bool(words - DOUBTFUL_WORDS if self.mains else words)

    def marking_words(self, given: dict[str, str | None]) -> set[str]:
        """Words in an element's names that can mark an aside."""
        named = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
        names = [set(WORDS.findall(name)) for name in named.lower().split()]
        return set().union(*(words & ASIDE_WORDS for words in names if not words & LAYOUT_WORDS))

    def is_doubtful(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether only the text can tell if this part of an article is an aside."""
        return bool(self.mains and tag not in INLINE_TAGS | TEXT_TAGS | MAIN_TAGS and self.marking_words(dict(attrs)))

    def enter_main(self, tag: str) -> None:
        """Asides by name don't count within a main element, unless they hold comments."""
        self.kind = 2
        if self.asides and not any(aside and (name in ASIDE_TAGS - PART_TAGS or comments)
                                   for name, aside, comments, _ in self.open):
            self.kind = 2 if tag == "main" else 1
            self.around, self.asides = self.asides, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE_TAGS:
            self.end_line()
        if tag in VOID_TAGS:
            return
        aside = self.is_aside(tag, attrs)
        if aside and tag in INLINE_TAGS:
            self.end_line()
        if tag in MAIN_TAGS and not self.mains:
            self.enter_main(tag)
        named = (dict(attrs).get("class") or "") + " " + (dict(attrs).get("id") or "") if aside else ""
        doubtful = not aside and self.is_doubtful(tag, attrs)
        self.open.append((tag, aside, not COMMENT_WORDS.isdisjoint(WORDS.findall(named.lower())), doubtful))
        self.asides += aside
        self.links += tag == "a"
        if doubtful:
            self.count += 1
            self.doubts.append(self.count)
        if tag in PART_TAGS:
            self.count += 1
            self.places.append(self.count)
        self.mains += tag in MAIN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.open and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in INLINE_TAGS:
            self.end_line(tag == "h1")
        if at is None:
            return
        if tag in INLINE_TAGS and any(name not in INLINE_TAGS for name, *_ in self.open[at + 1:]):
            return  # an inline end tag closes no blocks
        if any(aside for _, aside, *_ in self.open[at:]):
            self.end_line()
        for name, aside, _, doubtful in reversed(self.open[at:]):
            self.asides -= aside
            self.links -= name == "a"
            if doubtful:
                self.doubts.pop()
            if name in PART_TAGS:
                self.places.pop()
            if name in MAIN_TAGS:
                self.mains -= 1
                if not self.mains:
                    self.asides += self.around
                    self.around = self.kind = 0
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.linked += len(data.strip()) if self.links else 0


def text_runs(lengths: np.ndarray, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> list[tuple[int, int]]:
    """Ranges of lines between a surge and the next dive of the text in a sliding window.

    A range begins with the first line of a window that holds at least
    ``surge`` characters and ends before the next window without text.
    Lines before the surge count too, as far as there is text without a gap.
    """
    if not len(lengths):
        return []
    sums = np.convolve(lengths, np.ones(window, dtype=np.int64))[window - 1:]
    runs, at = [], 0
    while at < len(lengths):
        rising = np.flatnonzero(sums[at:] >= surge)
        if not len(rising):
            break
        start = at + int(rising[0])
        falling = np.flatnonzero(sums[start:] == 0)
        end = start + int(falling[0]) if len(falling) else len(lengths)
        empty = np.flatnonzero(sums[at:start] == 0)
        start = at + int(empty[-1]) + 1 if len(empty) else at
        runs.append((start, end))
        at = end + 1
    return runs


def main_text(html: str) -> str:
    """The blocks of a page's article, joined by an empty line.

    Menus, headers, footers and the like are left out.  Where the page marks its
    article or main part, all other text of that part stays; a part of it whose
    name could mean an aside or a topic stays if text surges there outside links.
    Elsewhere the surges of text tell where the article is, and all other text of
    the smallest part of the page that holds them and the title before them stays.
    """
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    lines = reader.lines
    kind = max((line.kind for line in lines if not line.aside), default=0)
    if kind == 1:
        # An article in an aside by name is the page's own if it has most of the text.
        sizes = [sum(len(line.text) for line in lines if not line.aside and line.kind == n) for n in (0, 1)]
        kind = int(sizes[1] > sizes[0])
    if kind:
        article = [line for line in lines if not line.aside and line.kind == kind]
        doubtful: dict[int, list[int]] = {}
        for line in article:
            doubtful.setdefault(line.doubt, []).append(line.unlinked)
        kept = {part for part, sizes in doubtful.items() if not part or text_runs(np.array(sizes + [0] * (WINDOW_LINES - 1)))}
        return "\n\n".join(line.text for line in article if line.doubt in kept)
    # An aside is as wide as a window, so that no window reaches across it.
    spread = [at for at, line in enumerate(lines) for at in ([-1] * WINDOW_LINES if line.aside or line.kind else [at])]
    runs = text_runs(np.array([len(lines[at].text) if at >= 0 else 0 for at in spread], dtype=np.int64))
    surging = [at for start, end in runs for at in spread[start:end] if at >= 0]
    titles = [at for at in spread if at >= 0 and lines[at].title]
    if surging and titles and titles[0] < surging[0]:
        surging.append(max(at for at in titles if at < surging[0]))
    part = commonprefix([lines[at].places for at in surging])
    return "\n\n".join(lines[at].text for at in spread if at >= 0 and lines[at].places[:len(part)] == tuple(part))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns (id, url, text, n_chars).  A null, empty or textless page has an
    empty text.  Ids and addresses may be null or repeated; other columns are
    ignored.  Rows stay where they are read: there is no shuffle.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=[id_col, url_col, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(
        extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
