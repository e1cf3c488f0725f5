"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page is a line.  Page furniture that
its tags or class names give away, and the text of links, weigh nothing.  Sums of
text lengths over a sliding window of lines then rise steeply where the article
begins and fall where it ends.  From these points the article reaches on over
adjoining lines with text of their own, so short first and last lines aren't lost;
all text in between is kept.  Where the page marks its article, the points move to
the ends of the main element, or of all articles side by side.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window of lines from which text counts as an article's.
SURGE = 80

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements, and names of elements, that hold page furniture.
_FURNITURE_TAGS = frozenset("nav footer aside form button dialog menu header".split())
_FURNITURE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs footer header login masthead menu nav navbar navigation newsletter notice notices "
    "promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget contentinfo complementary alert".split()
)
# Names of what is never a page's own text, however long it is.
_FOREIGN_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies dialog disqus modal "
    "popup".split()
)
_COMMENT_WORDS = frozenset(["comment", "comments"])
# Words that may stand beside these in a name, as in "site-footer" or "comment-list", without changing what it means.
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container content global icons inner left link links list main outer page "
    "panel primary right secondary section site top wrap wrapper".split()
)
# Elements whose names say what a page is about or how it is laid out, not that they are furniture; only an
# article can still be a comment.
_NEVER_FURNITURE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# Elements that hold an article's text also where all of it is a link.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
_SPACE = re.compile(r"\s+")


@dataclass
class _Line:
    text: str
    weight: int
    box: int
    doubts: tuple[int, ...] = ()
    prose: bool = False


@dataclass
class _Element:
    """An open element: its name, whether it is furniture, its article element, the elements around it (itself
    included) that only their names make furniture, and the number that the articles directly in it share."""

    tag: str
    furniture: bool = False
    box: int = 0
    doubts: tuple[int, ...] = ()
    articles: int = 0


def split_lines(page: str) -> list[_Line]:
    """The page's blocks in order: their text, their weight, and the article element they are in (0: none).

    That is the outermost main or article element; articles side by side count as one.

    Furniture stays out but leaves an empty line, so that it separates what is around it.  An element that
    only its name makes furniture stays if it holds most of the page's text.
    """
    lines: list[_Line] = []
    parts: list[str] = []
    linked = boxes = named = 0
    page_element = _Element("")
    open_tags: list[_Element] = []
    in_link = False

    def around() -> _Element:
        return open_tags[-1] if open_tags else page_element

    def end_line() -> None:
        nonlocal parts, linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        inside = around()
        if inside.furniture:
            lines.append(_Line("", 0, inside.box))
        elif text or inside.doubts:
            lines.append(_Line(text, max(0, len(text) - linked), inside.box, inside.doubts, inside.tag in _PROSE))
        parts, linked = [], 0

    at = 0
    for token in _TOKEN.finditer(page):
        text = page[at : token.start()]
        at = token.end()
        if text:
            parts.append(text)
            linked += len(text) * in_link
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token[2]
        names = _names(token[4]) if not token[2] else frozenset()
        foreign = _is_named(names, _COMMENT_WORDS if tag == "article" else _FOREIGN_WORDS)
        foreign = foreign and (tag == "article" or tag not in _NEVER_FURNITURE)
        doubtful = _is_named(names, _FURNITURE_WORDS) and tag not in _NEVER_FURNITURE
        if tag in _INLINE and not (foreign or doubtful):
            if tag == "br":
                parts.append(" ")
            if token[2] and any(element.tag == tag for element in open_tags):
                end_line()
                _close(open_tags, tag)
            continue
        end_line()
        if token[2]:
            _close(open_tags, tag)
        elif tag not in _VOID:
            if tag in ("p", "li") or open_tags and open_tags[-1].tag == "p":
                _close(open_tags, "p" if open_tags and open_tags[-1].tag == "p" else tag, nearest=True)
            inside = around()
            furniture, box, doubts = tag in _FURNITURE_TAGS, inside.box, inside.doubts
            if not box and not foreign and tag == "article":
                if not inside.articles:
                    boxes += 1
                    inside.articles = boxes
                box = inside.articles
            elif not box and (tag == "main" or "main" in names and not furniture and tag not in ("html", "body")):
                boxes += 1
                box = boxes
            elif box and (tag == "header" or "header" in names):
                # Inside an article, a header holds its title.
                furniture = False
                doubtful = _is_named(names - {"header"}, _FURNITURE_WORDS)
            if doubtful:
                named += 1
                doubts = (*doubts, named)
            open_tags.append(_Element(tag, inside.furniture or furniture or foreign, box, doubts))
    parts.append(page[at:])
    end_line()
    return _settled(lines)


def _settled(lines: list[_Line]) -> list[_Line]:
    """The lines without the text of elements named as furniture, except those with most of the page's text."""
    held: Counter[int] = Counter()
    for line in lines:
        for element in line.doubts:
            held[element] += line.weight
    half = sum(line.weight for line in lines) / 2
    settled = []
    for line in lines:
        if any(held[element] <= half for element in line.doubts):
            settled.append(_Line("", 0, line.box))
        elif line.text or not line.doubts:
            settled.append(line)
    return settled


def _names(attributes: str) -> frozenset[str]:
    """An element's classes, id and roles, and its label as one name, in lower case with hyphens between words."""
    if "=" not in attributes:
        return frozenset()
    names: set[str] = set()
    for attribute, *values in _NAMES.findall(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values))
        whole = [value] if attribute.lower() == "aria-label" else value.split()
        names.update(re.sub(r"[^a-z]+", "-", name.lower()).strip("-") for name in whole)
    return frozenset(names)


def _is_named(names: frozenset[str], words: frozenset[str]) -> bool:
    """Whether a whole name says one of the words: all its other words are about furniture or layout."""
    for name in names:
        parts = set(name.split("-"))
        if parts & words and parts <= _FURNITURE_WORDS | _FOREIGN_WORDS | _LAYOUT_WORDS:
            return True
    return False


def _close(open_tags: list[_Element], tag: str, nearest: bool = False) -> None:
    """Close the last open ``tag`` and what is open inside it; ``nearest``: only if nothing else is open inside."""
    for i in range(len(open_tags) - 1, -1, -1):
        if open_tags[i].tag == tag:
            del open_tags[i:]
            return
        if nearest:
            return


def main_text(page: str) -> str:
    """The article of a page, one block a line; empty if the page has no text."""
    lines = split_lines(page)
    weights = np.array([line.weight for line in lines], np.int64)
    if not weights.any():
        return "\n".join(line.text for line in lines if line.text and line.box)
    padded = np.concatenate([[0], np.cumsum(np.pad(weights, (WINDOW // 2, WINDOW // 2)))])
    sums = padded[WINDOW:] - padded[:-WINDOW]
    box = lines[int(sums.argmax())].box or lines[int(weights.argmax())].box
    if box:
        inside = [i for i, line in enumerate(lines) if line.box == box]
        surge, dive = inside[0], inside[-1]
        return "\n".join(line.text for line in lines[surge : dive + 1] if line.text)
    surge, dive = _surge_and_dive(sums, weights)
    # Furniture and lines that are all link end the article, but for linked titles and paragraphs.
    inside = [bool(line.weight or line.text and line.prose) for line in lines]
    while surge and inside[surge - 1]:
        surge -= 1
    while dive + 1 < len(lines) and inside[dive + 1]:
        dive += 1
    return "\n".join(line.text for line in lines[surge : dive + 1] if line.text)


def _surge_and_dive(sums: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
    """The first and the last line with text of its own in the middle of a heavy window; if none is, in any part of one."""
    heavy = sums >= min(SURGE, sums.max())
    lines = np.flatnonzero(heavy & (weights > 0))
    if not len(lines):
        lines = np.flatnonzero((np.convolve(heavy, np.ones(WINDOW), "same") > 0) & (weights > 0))
    return int(lines[0]), int(lines[-1])


def _extract_all(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_main_text(page: Column) -> Column:
    """The main text of HTML pages: blocks in page order joined by line feeds.

    Character references are decoded, white space inside a block becomes one
    space.  Null and pages without text give the empty text.
    """
    return F.arrow_udf(_extract_all, "string")(page)
