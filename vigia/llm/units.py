"""Tokenizing by cached words: each distinct word is encoded once per worker."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np

CACHED_WORDS = 1_000_000


class OddSpacing(Exception):
    """A text can't be cut at its single spaces."""


class UnitEncoder(dict):
    """Encodes texts whose tokens never cross the cuts made by ``pattern``.

    Maps a word to the ids of a space and that word.  ``encode`` turns one unit
    into ids; every character must fall into some unit.  A text is cut at its
    spaces if each stands between two other characters, else by the pattern.  Texts
    with a match of ``whole`` are not cut at all.  A run of ``marks`` that ends a word of
    letters must be a unit of its own.  Once the cache is full it takes
    no more words, so memory is bounded; frequent words are in it by then.
    """

    def __init__(self, pattern: str, encode: Callable[[str], Sequence[int]], whole: str = r"(?!)", marks: str = "",
                 cached: int = CACHED_WORDS):
        super().__init__()
        self.units = re.compile(pattern).findall
        self.whole = re.compile(whole).search
        self.encode, self.marks, self.cached = encode, marks, cached
        self.bare: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers."""
        first, *words = text.split(" ")
        try:
            if first and not self._plain(first):
                raise OddSpacing
            ids = self._by_units(self.units(first)) + b"".join(map(self.__getitem__, words))
        except OddSpacing:
            ids = self._ids(text) if self.whole(text) else self._by_units(self.units(text))
        return np.frombuffer(ids, "<u4")

    def __missing__(self, word: str) -> bytes:
        if not self._plain(word):  # never cached, so always noticed here
            raise OddSpacing
        return self._learn(word)

    def forget(self) -> None:
        """Empties the cache."""
        self.clear()
        self.bare.clear()

    def _plain(self, word: str) -> bool:
        return word.isalpha() or bool(word) and not (word[0].isspace() or word[-1].isspace() or self.whole(word))

    def _learn(self, word: str) -> bytes:
        if word.isalpha():
            ids = self._ids(" " + word)
        elif (stem := word.rstrip(self.marks)).isalpha():
            ids = (self.get(stem) or self._learn(stem)) + self._bare(word[len(stem):])
        else:
            units = self.units(" " + word)
            ids = self._ids(units[0]) if len(units) == 1 else self._by_units(units)
        if len(self) < self.cached and self._plain(word):
            self[word] = ids
        return ids

    def _ids(self, unit: str) -> bytes:
        return array("I", self.encode(unit)).tobytes()

    def _bare(self, unit: str) -> bytes:
        """Ids of a unit that doesn't begin with a single space."""
        ids = self.bare.get(unit)
        if ids is None:
            ids = self._ids(unit)
            if len(self.bare) < self.cached // 10:
                self.bare[unit] = ids
        return ids

    def _by_units(self, units: list[str]) -> bytes:
        return b"".join([(self.get(u[1:]) or self._learn(u[1:])) if u[0] == " " and u[1:2].strip() else self._bare(u) for u in units])
