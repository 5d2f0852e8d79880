"""Cut a web page into its text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

START = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
ATTRIBUTES = re.compile(r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")

#: Elements that hold no markup, and whose content is not text of the page.
SKIPPED = frozenset("script style iframe textarea title".split())
#: Elements with markup in them that is not text of the page either.
HIDDEN = frozenset("template noscript object svg select audio video canvas".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open one of the same group.
ALIKE = {"li": "li", "dt": "d", "dd": "d", "td": "t", "th": "t", "tr": "tr", "option": "option"}


class Opened(NamedTuple):
    """What had been read when a hidden element began."""

    name: str
    depth: int
    blocks: int
    parts: int
    linked: int
    in_link: bool


class Path(NamedTuple):
    """The words of all elements around a block, and the innermost element with its own words."""

    words: frozenset[str]
    inner: str


class Block(NamedTuple):
    path: Path
    text: str
    linked: int


class Tag(NamedTuple):
    """Where a tag or comment lies. Comments and malformed tags have no name."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


class Tags:
    """Finds the tags of a page from left to right, in time that grows with its length.

    A ``>`` inside quotes does not end a tag. Where quotes do not pair up, they are
    ignored up to the place where that showed, so no text is searched again and again.
    """

    def __init__(self, page: str):
        self.page = page
        self.last = page.rfind(">") + 1
        self.unpaired = 0

    def after(self, at: int) -> Tag | None:
        page = self.page
        found = START.search(page, at)
        start = found.start() if found else -1
        if start >= self.last:  # only a comment may lack its end
            start = page.find("<!--", start)
        if start < 0:
            return None
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            return Tag(start, end + 3 if end >= 0 else len(page))
        closing, name = found.groups()
        if not name:
            return Tag(start, page.find(">", start + 2) + 1 or len(page))
        if start < self.unpaired:
            end = page.find(">", found.end())
        else:
            end = ATTRIBUTES.match(page, found.end()).end()
            if page[end:end + 1] != ">":
                self.unpaired = end
                return Tag(start, page.find(">", start) + 1)
        return Tag(start, end + 1, bool(closing), name.lower(), page[found.end():end])


def split_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without markup, scripts and comments.

    Character references are decoded and white space becomes single spaces. A block's
    ``path`` holds the names of the elements around it and the words of their class, id
    and role; blocks with the same words share them. ``linked`` counts the characters of the block inside links.
    Unclosed and misplaced tags are tolerated: a hidden element that does not end
    before its parent counts as empty, so the text after it stays.
    """
    found: list[Block] = []
    stack: list[tuple[str, Path]] = []
    opened: Counter[str] = Counter()  # names on the stack, and below those of hidden elements
    concealed: Counter[str] = Counter()
    parts: list[str] = []
    hidden: list[Opened] = []
    linked, in_link, at = 0, False, 0
    tags = Tags(page)

    def add_block(some: list[str], linked: int) -> None:
        if some:
            text = " ".join(html.unescape("".join(some)).split())
            if text:
                found.append(Block(stack[-1][1] if stack else Path(frozenset(), ""), text, min(linked, len(text))))

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop()[0]] -= 1

    def end_block() -> None:
        nonlocal linked
        start, before, i = 0, 0, len(hidden)
        while i and hidden[i - 1].parts:
            i -= 1
        for k in range(i, len(hidden)):  # text before a hidden element stays apart from what is in it
            h = hidden[k]
            add_block(parts[start:h.parts], h.linked - before)
            start, before = h.parts, h.linked
            hidden[k] = h._replace(blocks=len(found), parts=0, linked=0)
        add_block(parts[start:] if start else parts, linked - before)
        parts.clear()
        linked = 0

    while True:
        tag = tags.after(at)
        text = page[at:tag.start if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        if tag is None:
            break
        _, at, closing, name, attributes = tag
        if not name:
            continue
        if name in SKIPPED and not closing:
            if not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at, tags.last)
                at = end.end() if end else len(page)
        elif name in HIDDEN:
            if not closing:
                if not attributes.endswith("/"):
                    hidden.append(Opened(name, len(stack), len(found), len(parts), linked, in_link))
                    concealed[name] += 1
            elif concealed[name]:
                h = None
                while h is None or h.name != name:
                    h = hidden.pop()
                    concealed[h.name] -= 1
                close_to(h.depth)
                del found[h.blocks:], parts[h.parts:]
                linked, in_link = h.linked, h.in_link
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            if closing:
                in_link = False
                if opened[name]:
                    left = opened[name] - 1
                    while opened[name] > left:
                        close_to(len(stack) - 1)
                    while hidden and hidden[-1].depth > len(stack):
                        concealed[hidden.pop().name] -= 1
            elif name != "hr":
                if len(stack) > (hidden[-1].depth if hidden else 0) and (stack[-1][0] == "p" or name in ALIKE and ALIKE[name] == ALIKE.get(stack[-1][0])):
                    close_to(len(stack) - 1)
                words = WORD.findall(" ".join("".join(v) for v in NAMES.findall(attributes)).lower()) if attributes else []
                around = stack[-1][1].words if stack else frozenset()
                own = {name, *words}
                stack.append((name, Path(around if own <= around else around | own, " ".join([name, *words]))))
                opened[name] += 1
    end_block()
    return found
