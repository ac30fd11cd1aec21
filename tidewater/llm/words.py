"""White-space words of UTF-8 text as byte strings and as hash arrays.

A word is a run of bytes other than 0x20 and 0x09 to 0x0D, which is what
``bytes.split()`` yields.  Long texts are worked through in blocks cut at
white space, so memory does not grow with a text's number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Consecutive parts of ``data`` of about ``size`` bytes, none of which cuts a word."""
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            space = SPACE.search(data, end)
            end = space.start() if space else len(data)
        yield data[start:end]
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: bytes, base: int) -> np.ndarray:
    """One 64-bit polynomial hash per word, in text order; ``base`` is an odd number."""
    found = []
    for part in blocks(data):
        raw = np.frombuffer(part, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~IS_SPACE[raw]
        edges = np.flatnonzero(np.diff(inside))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        first = np.cumsum(lengths) - lengths
        letters = raw[inside[1:-1].view(bool)].astype(np.uint64) + np.uint64(1)
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        found.append(np.add.reduceat(letters * _powers(base, int(lengths.max()))[place], first))
    return mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(base) + words[i:i + n]
    return mix(out)
