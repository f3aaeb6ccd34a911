"""Helpers for texts as UTF-8 bytes: words, and hashes of every stretch of a text at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np

from fraudmart.session import ship_by_value

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20


def word_slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in lists that cover about `size` bytes each, so that a very long text stays affordable."""
    at = 0
    while at < len(text):
        end = min(len(text), at + size)
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        if words := text[at:end].split():
            yield words
        at = end


def rolling_hashes(data: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """A 64-bit hash of each stretch of `width` bytes, by doubling: hashes of 2n bytes come from two of n bytes."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    m = multiplier | 1
    level = data.astype(np.uint64)
    level += np.uint64(0x9E3779B97F4A7C15)
    level *= np.uint64(m)
    level ^= level >> np.uint64(29)
    out, done, span = None, 0, 1
    rest = width
    while rest:
        if rest & 1:
            piece = level[done:done + n]
            if out is None:
                out = piece.copy()
            else:
                out *= np.uint64(pow(m, span, 1 << 64))
                out += piece
            done += span
        rest >>= 1
        if rest:
            level = level[:-span] * np.uint64(pow(m, span, 1 << 64)) + level[span:]
            span *= 2
    return mixed(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


ship_by_value(sys.modules[__name__])
