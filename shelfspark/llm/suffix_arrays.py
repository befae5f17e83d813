"""Suffix arrays and common prefixes of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by Larsson and Sadakane's refinement.

    Suffixes are sorted by their first eight bytes; then each group of equals is sorted by the ranks
    of the suffixes that start where the compared part ends, which doubles it. Groups of one are done.
    """
    n = len(text)
    order = np.argsort(_words(text), kind="stable")
    key = _words(text)[order]
    rank, length = np.zeros(n + 1, np.int64), 8  # the empty suffix ranks lowest
    slots = np.arange(n)
    while True:
        # ``key`` is sorted within old groups; equal neighbours stay one group, ranked by its first slot.
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        sizes = np.diff(starts, append=len(key))
        rank[order[slots]] = np.repeat(slots[starts], sizes) + 1
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        members = order[slots]
        after = members + length  # past the end only where zeros were added: the shorter suffix comes first
        key = rank[members] * (2 * n + 10) + np.where(after <= n, rank[np.minimum(after, n)], n - after) + 8
        by = np.argsort(key, kind="stable")
        order[slots], key = members[by], key[by]
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it (Kasai's values; 0 for the first).

    By Kasai's rule a suffix shares one byte less than the suffix that starts a place earlier, unless
    the bytes before the two compared suffixes differ; only those are compared directly.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    direct = (before <= 0) | (place == 0) | (text[place - 1] != text[np.maximum(before, 1) - 1])
    shared = np.zeros(n, np.int64)
    words, left = _words(text), np.flatnonzero(direct & (before >= 0))
    while len(left):
        a, b = left + shared[left], before[left] + shared[left]
        inside = np.maximum(a, b) < n
        differ = np.where(inside, words[np.minimum(a, n - 1)] ^ words[np.minimum(b, n - 1)], np.uint64(1 << 63))
        same = np.full(len(left), 8)
        for k in range(8):  # the first differing byte
            same[(same == 8) & (differ >> np.uint64(56 - 8 * k) > 0)] = k
        shared[left] += np.minimum(same, n - np.minimum(np.maximum(a, b), n))
        left = left[same == 8]
    last = np.maximum.accumulate(np.where(direct, place, 0))
    return np.maximum(shared[last] - (place - last), 0)[order]
