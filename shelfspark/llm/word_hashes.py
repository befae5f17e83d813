"""Hashes of all words in many texts at once, computed on their bytes without making word objects."""

from __future__ import annotations

import numpy as np

# ASCII punctuation, symbols, white space and control characters separate words.
BLANK = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_random = np.random.default_rng(5)
_LETTER = _random.integers(0, 1 << 63, 256, np.uint64)
_LETTER[32] = 0
_PLACE = _random.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def plain(text: str | None) -> bytes:
    """Lower-case UTF-8 with a blank for everything that separates words."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANK)


class HashedTexts:
    """The words of several texts in a row: their hashes, where they lie in ``data``, and each text's first word."""

    def __init__(self, texts: list[str | None]):
        parts = [plain(t) for t in texts]
        self.data = b" ".join([*parts, b" "])
        letters = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate([[False], letters != 32])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.first = np.searchsorted(self.starts, offsets)  # one more than there are texts
        if not len(self.starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        begin = self.starts[0]
        place = np.arange(begin, len(letters)) - np.repeat(self.starts, np.diff(self.starts, append=len(letters)))
        self.hashes = np.add.reduceat(_LETTER[letters[begin:]] * _PLACE[place & 63], self.starts - begin)
        self.hashes *= np.uint64(0x9E3779B97F4A7C15)

    def words(self, start: int, stop: int) -> list[bytes]:
        return self.data[self.starts[start] : self.ends[stop - 1]].split() if stop > start else []
