"""Text blocks of a web page with the elements that enclose them."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

#: Elements that start a new block; all others are markup inside one.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements whose content is never shown as text.
SILENT_ELEMENTS = frozenset(
    "script style head template noscript svg math iframe object textarea select button canvas audio "
    "video".split()
)

#: Elements that a new element of the same kind, or any new block for ``p``, ends.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ANY_TAG = re.compile(r"<[a-zA-Z/!?][^>]*+>")

#: Tags of a page whose quotes may stay open to its end. Behind so many, a tag ends at the next ">".
OPEN_QUOTES = 16

_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    """A text, the different elements around it from the outside in, and its share of link text."""

    text: str
    path: tuple[tuple[str, ...], ...]
    link_share: float


@lru_cache(maxsize=20_000)
def _element(name: str, attributes: str) -> tuple[str, ...]:
    """The element's name, and the words in its class, id and role."""
    words = re.findall(r"[a-z]+", " ".join(_NAMES.findall(attributes)).lower())
    return (name, *dict.fromkeys(f".{w}" for w in words))


class _Tags:
    """The tags and comments of a page, found from any place onwards.

    Each character is looked at a few times at most, however broken the markup is.
    """

    def __init__(self, page: str):
        self._page, self._last, self._open_quotes = page, page.rfind(">"), 0

    def after(self, at: int) -> tuple[int, int, re.Match | None]:
        """Start, end and parts of the next one; comments and unreadable tags have no parts.

        Without a next one, start and end are the end of the page.
        """
        page = self._page
        while (at := page.find("<" if at <= self._last else "<!--", at)) >= 0:
            if page.startswith("<!--", at):
                return at, _COMMENT.match(page, at).end(), None
            if self._open_quotes < OPEN_QUOTES:
                if tag := _TAG.match(page, at):
                    return at, tag.end(), tag
                self._open_quotes += page[at + 1:at + 3].lstrip("/")[:1].isalpha()
            if tag := _ANY_TAG.match(page, at):
                unquoted = tag[0].replace('"', " ").replace("'", " ")
                return at, tag.end(), _TAG.fullmatch(unquoted) if self._open_quotes >= OPEN_QUOTES else None
            at += 1
        return len(page), len(page), None


def text_blocks(page: str) -> list[Block]:
    """All blocks with text, in page order.

    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are tolerated; a page of plain text is one block. The
    time grows in proportion to the page, also for broken markup.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    names: Counter[str] = Counter()
    around: Counter[tuple[str, ...]] = Counter()
    never_closed: set[str] = set()
    pieces: list[str] = []
    linked = total = 0
    in_link = False

    def close() -> None:
        nonlocal linked, total
        if pieces:
            text = "".join(pieces)
            if "&" in text:
                text = html.unescape(text)
            if text := " ".join(text.split()):
                blocks.append(Block(text, tuple(around), linked / max(total, 1)))
            pieces.clear()
        linked = total = 0

    def leave() -> str:
        name, element = stack.pop()
        names[name] -= 1
        around[element] -= 1
        if not around[element]:
            del around[element]
        return name

    def say(until: int) -> None:
        nonlocal linked, total
        if until > at:
            pieces.append(page[at:until])
            total += until - at
            linked += (until - at) * in_link

    tags, at = _Tags(page), 0
    while at < len(page):
        start, end, tag = tags.after(at)
        say(start)
        at = end
        if not tag:
            continue
        name = tag[2].lower()
        if name in SILENT_ELEMENTS:
            if not tag[1] and not tag[3].endswith("/") and name not in never_closed:
                closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                # An element that is never closed hides nothing but itself.
                if closing:
                    at = closing.end()
                else:
                    never_closed.add(name)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCK_ELEMENTS:
            close()
            if tag[1]:
                while names[name] and leave() != name:
                    pass
            else:
                last = stack[-1][0] if stack else ""
                if last == "p" or (last == name and name in SELF_CLOSING):
                    leave()
                if name != "hr":
                    element = _element(name, tag[3])
                    stack.append((name, element))
                    names[name] += 1
                    around[element] += 1
    close()
    return blocks
