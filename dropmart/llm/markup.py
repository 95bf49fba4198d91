"""Tokens and text blocks of web pages, tolerant of broken markup."""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
                    re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold the main text.
ASIDE = frozenset("aside button dialog footer head iframe menu nav select".split())
#: Words in class, id or role that mark what surrounds the main text, or a wrapper of both.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
                        "consent discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo promoted related "
                        "replies responses search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Elements that mostly hold content. They are beside the main text only if a whole name says so: "search", not "search-stats".
CONTENT = frozenset("blockquote code dl figure h1 h2 h3 h4 h5 h6 math pre table".split())
#: An article or main element with a smaller part of the page's words is a teaser.
LEAST_ARTICLE = 0.1
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: A tag (name, names in its class, id and role) or a text. ``kind`` is "open", "close" or "text".
Token = tuple[str, str, str]


def tokens(page: str) -> list[Token]:
    """Tags and texts in page order; comments, scripts, styles and titles are left out."""
    found, at = [], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            found.append(("text", page[at:m.start()], ""))
        at = m.end()
        if m[3]:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if m[4] else ""
            found.append(("close" if m[2] else "open", m[3].lower(), names))
    if at < len(page):
        found.append(("text", page[at:], ""))
    return found


def _named_aside(name: str, names: str) -> bool:
    if name == "form" or not names or name in ("body", "html"):
        return name == "form"
    return not ASIDE_NAMES.isdisjoint(names.split() if name in CONTENT else re.split(r"[^a-z]+", names))


def element_ends(page: list[Token]) -> dict[int, int]:
    """Token that closes the element opened by each token; elements that are never closed have none."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, (kind, name, _) in enumerate(page):
        if kind == "open" and name not in VOID:
            opened.setdefault(name, []).append(i)
        elif kind == "close" and opened.get(name):
            ends[opened[name].pop()] = i
    return ends


def marked_text(page: list[Token], ends: dict[int, int], words: list[int]) -> tuple[int, int] | None:
    """Tokens from the first to the last article that is no teaser, else of such main elements, if the page has any.

    ``words`` holds the number of words before each token, and that of all.
    """
    for name in ("article", "main"):
        spans = [(i, ends.get(i, len(page))) for i, t in enumerate(page) if t[:2] == ("open", name)]
        spans = [(a, b) for a, b in spans if words[b] - words[a] > LEAST_ARTICLE * words[-1]]
        if spans:
            return spans[0][0], max(b for _, b in spans)
    return None


def words_before(page: list[Token]) -> list[int]:
    """Number of words before each token, and that of all."""
    return [0, *accumulate(len(value.split()) if kind == "text" else 0 for kind, value, _ in page)]


def without_asides(page: list[Token], learned: frozenset[str] = frozenset()) -> list[Token]:
    """Drop whole elements beside the main text; one that is never closed only loses its tag.

    ``learned`` holds names that never stand on elements with an article; such an element goes unless
    it has the page's main heading, or most words where there is no heading. Other names and forms also stand on wrappers of the
    whole text ("has-sidebar"), so an element that has them stays if it holds most words of the
    article. A header goes unless it is that of an article.
    """
    ends, words = element_ends(page), words_before(page)
    first, last = marked_text(page, ends, words) or (0, len(page))

    def holds_text(i: int) -> bool:
        a, b = max(i, first), min(ends.get(i, i), last)
        return a < b and 2 * (words[b] - words[a]) > words[last] - words[first]

    headings = [i for i, t in enumerate(page) if t[:2] == ("open", "h1")]

    def is_aside(i: int, in_article: bool) -> bool:
        _, name, names = page[i]
        if name in ASIDE:
            return True
        if not learned.isdisjoint(names.split()) and name not in ("body", "html"):
            return not (any(i < h < ends.get(i, i) for h in headings) if headings else holds_text(i))
        return (_named_aside(name, names) or name == "header" and not in_article) and not holds_text(i)

    kept, i, articles = [], 0, 0
    while i < len(page):
        kind, name, _ = page[i]
        if name in ("article", "main") and kind != "text":
            articles += 1 if kind == "open" else -1
        if kind == "open" and is_aside(i, articles > 0):
            if name in ("article", "main") and i in ends:
                articles -= 1
            i = ends.get(i, i) + 1
            continue
        kept.append(page[i])
        i += 1
    return kept


def text_blocks(page: list[Token]) -> list[str]:
    """Texts of the blocks in page order, character references decoded and white space joined."""
    blocks, parts = [], []
    for kind, value, _ in [*page, ("close", "body", "")]:
        if kind == "text":
            parts.append(value)
        elif value == "br":
            parts.append(" ")
        elif value in BLOCKS and parts:
            if block := " ".join(unescape("".join(parts)).split()):
                blocks.append(block)
            parts = []
    return blocks
