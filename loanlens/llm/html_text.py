"""The main text of web pages, found from the distribution of text over their lines.

Markup is stripped so that each block element gives one line. Summed over a
sliding window of lines, text length surges where the article begins and dives
where it ends. Elements that never hold article text (menus, forms, scripts,
adverts, comments and the like) are dropped beforehand, unless they wrap the
article. Where the page marks
its article, the text between surge and dive is widened to that element, so
short paragraphs at its ends are kept. Elsewhere the article runs from the first
surge to the last dive, since lists and short lines may lie between long
paragraphs, and takes in the headings and short paragraphs next to it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import whole_row

# Comments, raw-text elements with their content, and single tags with quoted attributes.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea|template|noscript)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that hold no article text.
DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "iframe", "object", "svg", "canvas", "menu",
           "dialog", "audio", "video"}
# Words in class, id or role that mark such elements.
DROPPED_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "cookie", "cookies", "disclaimer", "footer", "menu", "modal", "nav", "navbar", "navigation",
                 "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
                 "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
COMMENTS = {"comment", "comments"}
# First words of class names that say what a page has or lacks, such as has-sidebar.
STATES = {"has", "hide", "is", "no", "not", "show", "with", "without"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# Elements that hold headings, paragraphs and other running text, however short.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT = HEADINGS | {"p", "li", "dt", "dd", "blockquote", "pre", "figcaption", "caption", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def unlinked_text(page: str, tags: list[re.Match]) -> tuple[dict[int, int], int]:
    """How many characters outside links each element holds, by the number of its opening tag, and the whole page."""
    total, at, linked = 0, 0, False
    before, held, opened = [], {}, {}
    for i, tag in enumerate(tags):
        total += 0 if linked else len(page[at:tag.start()].strip())
        at = tag.end()
        before.append(total)
        name = (tag[3] or "").lower()
        if name == "a":
            linked = not tag[2]
        elif name and not tag[2]:
            opened.setdefault(name, []).append(i)
        elif opened.get(name):
            start = opened[name].pop()
            held[start] = total - before[start]
    total += len(page[at:].strip())
    held.update({i: total - before[i] for left in opened.values() for i in left})
    return held, total


def is_dropped(name: str, attributes: str, most_text: bool, in_article: bool) -> bool:
    """Whether an element holds no article text, by its name and its class, id and role.

    Forms and elements named like a page part stay if they hold most of the page's text: they wrap the article.
    """
    named = [re.split(r"[_-]+", word) for m in NAMES.finditer(attributes) for word in (m[1] or m[2] or m[3] or "").lower().split()]
    words = {part for parts in named if parts[0] not in STATES for part in parts}
    if name in {"html", "body"}:
        return False
    if words & COMMENTS or name in DROPPED - {"form"} or name == "header" and not in_article:
        return True
    return name not in ARTICLE and not most_text and (name == "form" or bool(words & DROPPED_NAMES))


def lines_of(page: str) -> list[tuple[str, int, str]]:
    """Lines of text outside dropped elements.

    Each has the number of its article element (0: none) and its kind: "link" if
    all its text is linked and it is no heading, "text" in an element of running text, else "".
    """
    lines, held = [], []
    block, linked, plain = "", False, False  # the latest block element, whether a link is open, and text outside links
    dropped, depth = "", 0  # the element being dropped, and how many of its name are open
    articles, article, opened = 0, 0, 0
    at = 0

    def hold(text):
        nonlocal plain
        held.append(text)
        plain = plain or not linked and bool(text.strip())

    def close_line():
        nonlocal plain
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((text, article, "link" if not plain and block not in HEADINGS else "text" if block in TEXT else ""))
        held.clear()
        plain = False

    tags = list(MARKUP.finditer(page))
    unlinked, total = unlinked_text(page, tags)
    for i, tag in enumerate(tags):
        if not dropped:
            hold(page[at:tag.start()])
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if not name:
            continue
        if dropped:
            if name == dropped:
                depth += -1 if closing else 1
                if depth == 0:
                    dropped = ""
            continue
        if name == "br":
            held.append(" ")
        if not closing and name not in VOID and not tag[4].endswith("/"):
            if is_dropped(name, tag[4], 2 * unlinked.get(i, 0) > total, bool(article)):
                if name not in INLINE:
                    close_line()
                dropped, depth = name, 1
                continue
        if name in INLINE:
            linked = not closing if name == "a" else linked
            continue
        close_line()
        block, linked = "" if closing else name, False
        if name in ARTICLE:
            opened = max(0, opened + (-1 if closing else 1))
            if opened == 1 and not closing:
                articles += 1
            article = articles if opened else 0
    if not dropped:
        hold(page[at:])
    close_line()
    return lines


def main_text(page: str | None, window: int = 3, least: int = 80) -> str:
    """The article of one page, its blocks joined by line feeds; empty if it has no text.

    A window of ``window`` lines with ``least`` characters or more is dense.
    Article elements are taken whole if the stretch around the densest window
    touches them. Without such elements, the text runs from the first dense window
    to the last, and on over running text with fewer than ``window`` other lines
    between.
    """
    lines = lines_of(page or "")
    if not lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in lines])
    inside = np.array([article for _, article, _ in lines])
    if inside.any():
        lengths = np.where(inside > 0, lengths, 0)
    total = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.minimum(np.arange(len(lines)) + window, len(lines))
    blocks = total[ends] - total[:-1]
    peak = int(np.argmax(blocks))
    enough = min(least, blocks[peak])
    if inside.any():  # whole articles that the stretch touches
        sparse = np.flatnonzero(blocks < enough)
        surge = int(sparse[sparse < peak].max(initial=-1)) + 1
        dive = int(sparse[sparse > peak].min(initial=len(lines)))
        chosen = set(inside[surge:min(dive + window - 1, len(lines))]) - {0}
        return "\n".join(text for text, article, _ in lines if article in chosen)
    dense = np.flatnonzero(blocks >= enough)
    full = np.flatnonzero(lengths * window >= enough)  # windows reach beyond the article
    full = full[(full >= dense[0]) & (full < ends[dense[-1]])]
    kinds = [kind for _, _, kind in lines]
    first = full[0] - beside(kinds[:full[0]][::-1], window)
    last = full[-1] + beside(kinds[full[-1] + 1:], window)
    return "\n".join(text for text, _, _ in lines[first:last + 1])


def beside(kinds: list[str], window: int) -> int:
    """How many of the lines next to an article, nearest first, still belong to it.

    Fewer than ``window`` unlinked lines up to the end of the page are no list of their own and belong to it too.
    """
    if len(kinds) < window:
        return max((i for i, kind in enumerate(kinds, 1) if kind != "link"), default=0)
    taken = 0
    for i, kind in enumerate(kinds, 1):
        if i - taken > window:
            break
        if kind == "text":
            taken = i
    return taken


def extract(html_column: Column) -> Column:
    """The main text of each whole page (string, never null)."""

    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    run.__annotations__ = {"pages": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "string")(html_column)


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``row`` (the whole input row), ``text`` and ``n_chars``, its code points; a null page has an empty text."""
    text = extract(F.coalesce(F.col(f"`{column}`"), F.lit("")))
    return pages.select(whole_row(pages), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
