"""The main text of web pages, found by the distribution of text over lines.

Markup is stripped so that every block of text becomes one line; what
belongs to the frame of a page by its markup (menus, footers, forms,
adverts, comments) becomes an empty line, however many such elements stand
side by side; several empty lines set an article or main element apart
from the text around it. The text lengths are summed over a
sliding window of lines: the sums surge where running text sets in and
dive to nothing where it ends. Of the stretches between surge and dive the
longest is the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty

WINDOW = 3

# Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text is never part of an article.
FRAME = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template textarea title".split())
# Elements around the article itself; a frame that was left open ends here.
BODIES = frozenset(["article", "main"])
# Elements that may lack an end tag: each also ends where one of these siblings starts.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
CELLS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
         **dict.fromkeys(["tbody", "tfoot", "thead"], ("td", "th", "tr", "tbody", "tfoot", "thead"))}
# Elements that an item without an end tag may have left open inside it.
LOOSE = frozenset(["a", "address", "dialog", "div", "ins", "script", "span", "style", "svg"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can stand in a head; any other one ends it, as its end tag may be missing.
HEAD = frozenset("base link meta noscript script style template title".split())
# Words in a class, id or role that mark a frame.
FRAME_NAMES = frozenset("""ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo
cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter popup promo replies respond sharing sidebar
sponsored sponsor subscribe widget""".split())
# Words that mark a frame alone or before one of these others; "related-work" is part of an article.
MAYBE_FRAMES = frozenset("notice related share social".split())
PARTS = frozenset("area articles bar block box buttons container content icons items links list media news posts section stories wrapper".split())
# What follows these words stands in or beside the element and does not name it: "has-sidebar".
HOLDERS = frozenset("has no with without".split())


@lru_cache(maxsize=10_000)
def names_frame(name: str) -> bool:
    """Whether a class, id or role says that an element is not part of an article."""
    words = re.split("[_-]+", name.lower())
    words = words[:next((k for k, word in enumerate(words) if word in HOLDERS), len(words))]
    return any(word in FRAME_NAMES or word in MAYBE_FRAMES and (not after or after in PARTS) for word, after in zip(words, [*words[1:], ""]))


class _Lines(HTMLParser):
    """Collects lines of text; frames and the edges of an article leave empty lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.parts: list[str] = []
        # Element, whether it or one around it is a frame, and the place of the innermost element that is not loose.
        self.open: list[tuple[str, bool, int]] = []
        self.skipped = False  # inside a paragraph that is a frame; paragraphs are not kept open, as few are closed
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each element stands

    @property
    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def innermost(self, *tags: str) -> int:
        """Place of the innermost open element of these; -1 if there is none."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def enter(self, tag: str, frame: bool) -> None:
        at = len(self.open)
        self.places[tag].append(at)
        self.open.append((tag, self.hidden or frame, at if tag not in LOOSE else self.open[-1][2] if at else -1))

    def leave(self, at: int) -> None:
        """Close the element at a place and all inside it."""
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def end_siblings(self, tag: str) -> None:
        if tag in ITEMS and self.open:
            at = self.open[-1][2]
            if at >= 0 and self.open[at][0] in ITEMS[tag]:
                self.leave(at)
        elif tag in CELLS:
            around = self.innermost("table", *BODIES)
            for name in CELLS[tag]:
                if (at := self.innermost(name)) > around:
                    self.leave(at)

    def end_line(self, gap: int = 0) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append(text)
        self.lines.extend([""] * gap)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inside = self.innermost(*BODIES) >= 0
        if tag in BODIES and not inside:
            self.end_line(WINDOW)
            self.skipped = False
            self.leave(0)
            self.enter(tag, False)
            return
        if tag in BLOCKS or tag in FRAME:
            self.end_line()
            self.skipped = False
        elif tag == "br":
            self.parts.append(" ")
        if self.places["head"] and tag not in HEAD:
            self.leave(self.places["head"][-1])
        if tag in VOID or tag not in BLOCKS | FRAME | {"script", "style", "span", "a", "ins"}:
            return
        named = tag != "body" and any(names_frame(name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.split())
        if tag == "p":
            self.skipped = named
            return
        self.end_siblings(tag)
        frame = tag in FRAME or tag in ("script", "style") or tag == "header" and not inside or named
        if frame and not self.hidden and tag in BLOCKS | FRAME and self.lines and self.lines[-1]:
            self.end_line(1)
        self.enter(tag, frame)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in FRAME:
            self.end_line()
            self.skipped = False
        body, at = self.innermost(*BODIES), self.innermost(tag)
        if at >= max(body, 0):
            self.leave(at)
        if body >= 0 and self.innermost(*BODIES) < 0:  # what stands in one body stays together
            self.end_line(WINDOW)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.leave(len(self.open) - 1)
        if not self.hidden and not self.skipped:
            self.parts.append(data)


def text_lines(html: str) -> list[str]:
    """Lines of visible text; empty lines where something else stood."""
    parser = _Lines()
    parser.feed(html)
    if not parser.rawdata.startswith("<!--"):  # a comment that never ends hides the rest
        parser.close()
    parser.end_line()
    return parser.lines


def main_stretch(lengths: np.ndarray, window: int = WINDOW) -> tuple[int, int]:
    """First and last line (exclusive) of the stretch of text with most characters."""
    if not lengths.any():
        return 0, 0
    sums = np.convolve(lengths, np.ones(window, int))  # sums[k]: the window that ends with line k
    running = np.concatenate([[False], sums > 0, [False]])
    surges = np.flatnonzero(running[1:] & ~running[:-1])
    dives = np.flatnonzero(~running[1:] & running[:-1]) - (window - 1)
    total = np.append(0, np.cumsum(lengths))
    best = int(np.argmax(total[dives] - total[surges]))
    return int(surges[best]), int(dives[best])


def extract_text(html: str) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    lines = text_lines(html)
    start, end = main_stretch(np.array([len(x) for x in lines], int))
    return "\n\n".join(x for x in lines[start:end] if x)


def main_text(html: str | Column) -> Column:
    """The main text of an HTML column; empty where there is none or the page is null."""
    @arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(p.as_py()) for p in pages], pa.string())

    return of(text_or_empty(html))
