"""Cutting a web page into its blocks of text.

A block is the text between two tags that break a line. Each block comes with
the names of the elements around it and the share of its text in links. Names say
what an element is for, so those of the page itself and of an element around all
the rest are left out: `<body class="has-sidebar">` does not make a sidebar.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr").split())
# Elements without content, which have no end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = r"script|style|template|noscript|textarea|select|svg|title|iframe|object"
# An open element that ends where one of these begins.
ENDS_BEFORE = {name: frozenset(before.split()) for name, before in {
    "p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option",
}.items()}
ENDS_PARAGRAPH = frozenset((
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul").split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


# Class names with one of these words tell the state of a page, not what is inside.
STATES = frozenset("has with without no is open opened closed fixed sticky enabled disabled".split())
# An element that holds half of the text and one of these is a frame around the
# page, unless it is marked as what readers wrote.
LANDMARKS = frozenset("main article content entry nav navigation".split())
READERS = frozenset("comment comments reply discussion respond".split())


class Block(NamedTuple):
    text: str
    names: frozenset[str]
    linked: float


class _Element(NamedTuple):
    above: int  # number of the element around it
    tag: str
    names: tuple[str, ...]


def _names(attributes: str) -> tuple[str, ...]:
    """The words of an element's classes, id and role."""
    if "=" not in attributes:
        return ()
    found = []
    for a, b, c in _NAMES.findall(attributes):
        for name in (a or b or c).split():
            words = [word.lower() for word in _WORD.findall(name)]
            if STATES.isdisjoint(words):
                found += words
    return tuple(found)


def _names_around(elements: list[_Element], sizes: list[int]) -> list[frozenset[str]]:
    """For each element, the names of it and of all around it. `sizes` has the
    text directly in each element."""
    holds, marked = list(sizes), [not LANDMARKS.isdisjoint((e.tag, *e.names)) for e in elements]
    inside = [False] * len(elements)
    for k in range(len(elements) - 1, 0, -1):  # an element comes after the one around it
        above = elements[k].above
        holds[above] += holds[k]
        inside[above] |= inside[k] or marked[k]
    around: list[frozenset[str]] = []
    for k, element in enumerate(elements):
        frame = element.tag in ("html", "body") or (
            2 * holds[k] >= holds[0] and inside[k] and READERS.isdisjoint(element.names))
        own = (element.tag,) if frame else (element.tag, *element.names)
        before = around[element.above] if k else frozenset()
        around.append(before if before.issuperset(own) else before.union(own))
    return around


def cut(page: str) -> list[Block]:
    """All blocks with text, in page order."""
    elements, sizes, open_ = [_Element(0, "html", ())], [0], [0]
    blocks: list[tuple[str, int, float]] = []
    parts: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, open_[-1], min(1.0, linked / len(text))))
            sizes[open_[-1]] += len(text)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(elements[k].tag == "a" for k in open_[-4:]):
            linked += len(text)

    def close(tag: str) -> None:
        """End the innermost element of this kind and all inside it."""
        for depth in range(len(open_) - 1, 0, -1):
            if elements[open_[depth]].tag == tag:
                del open_[depth:]
                counts[tag] -= 1
                return
            counts[elements[open_[depth]].tag] -= 1

    counts: dict[str, int] = defaultdict(int)  # open elements of each kind
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if found[2]:
            if counts[tag]:
                close(tag)
            continue
        if tag in ENDS_PARAGRAPH and counts["p"]:
            close("p")
        elif tag in ENDS_BEFORE.get(elements[open_[-1]].tag, ()):
            close(elements[open_[-1]].tag)
        if tag not in EMPTY and not found[4].endswith("/"):
            elements.append(_Element(open_[-1], tag, _names(found[4])))
            sizes.append(0)
            open_.append(len(elements) - 1)
            counts[tag] += 1
    if at < len(page):
        add(page[at:])
    close_block()
    around = _names_around(elements, sizes)
    return [Block(text, around[element], share) for text, element, share in blocks]
