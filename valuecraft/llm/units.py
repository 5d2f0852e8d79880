"""Tokenize texts through a cache of their space-separated units."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

CUT = re.compile(r"(?<=\S) (?=\S)")
MAX_CACHED = 700_000
CHARS_AT_ONCE = 4_000_000

# How a unit is written in the cache: a word that follows a space stands for itself,
# the first word of a text has one space in front, and the units of a text with
# other white space next to a space have two.


def _meaning(unit: str) -> str:
    if unit[:2] == "  ":
        return unit[2:]
    return unit[1:] if unit[:1] == " " else " " + unit


def _meets_space(unit: str) -> bool:
    word = unit.removeprefix(" ")
    return not word or word[0].isspace() or word[-1].isspace()


def _plain_units(text: str) -> list[str]:
    units = text.split(" ") if text else []
    if units:
        units[0] = " " + units[0]
    return units


def _careful_units(text: str) -> list[str]:
    first, *rest = CUT.split(text)
    return ["  " + first, *["   " + r for r in rest]]


class UnitCache:
    """Encodes texts whose tokens never run across a single space between two words.

    That holds for byte-level BPE, whose split pattern starts a new token at such a
    space. Each distinct unit is encoded once and kept. A full cache keeps only the
    units that it has just been asked for again, so its memory is bounded and common words stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        group = [_plain_units(t) for t in texts]
        new = set().union(*group).difference(self.known)
        spaced = {u for u in new if _meets_space(u)}  # never cached in this form
        if spaced:
            group = [units if spaced.isdisjoint(units) else _careful_units(t) for t, units in zip(texts, group)]
            new = set().union(*group).difference(self.known)
        if len(self.known) + len(new) > MAX_CACHED:
            self.known = {u: self.known[u] for u in set().union(*group).difference(new)}
        ordered = list(new)
        self.known.update(zip(ordered, self.encode([_meaning(u) for u in ordered])))
        for units in group:
            yield b"".join(map(self.known.__getitem__, units))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """For each text what ``encode`` gives for its units, joined; a null text is empty."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(text or "")
            if chars > CHARS_AT_ONCE:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)
