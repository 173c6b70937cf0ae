"""Vectorised character n-grams of one text, for use inside tasks."""

from __future__ import annotations

from functools import cache

import numpy as np


@cache
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def codes(text: str) -> np.ndarray:
    """Lower-case code points with 0 for everything that is no letter, padded by a 0 on both sides."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    out = np.zeros(len(raw) + 2, np.uint32)
    out[1:-1] = np.where(letters()[raw], raw, 0)
    return out


def bucket_ngrams(text: str, sizes: tuple[int, ...], buckets: int, seen: np.ndarray) -> np.ndarray:
    """The distinct hash buckets of a text's character n-grams.

    ``buckets`` is a power of two.  ``seen`` is an int64 scratch array with one
    cell for each bucket; its content on entry doesn't matter.
    """
    text_codes = codes(text)
    found = []
    for size in sizes:
        n = len(text_codes) - size + 1
        if n <= 0:
            continue
        h = np.full(n, size, np.uint32)
        for k in range(size):
            h = (h ^ text_codes[k : k + n]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found.append(h & np.uint32(buckets - 1))
    if not found:
        return np.empty(0, np.uint32)
    every = np.concatenate(found)
    order = np.arange(len(every))
    seen[every] = order  # the last n-gram of each bucket wins
    return every[seen[every] == order]
