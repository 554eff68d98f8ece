"""Hashes of words and word sequences, computed over whole byte buffers with numpy.

Words are runs of bytes other than space and 0x09-0x0D. A hash of a stretch is the
difference of two running sums, so all words, and all sequences of k words,
cost a few passes over the text whatever k is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
SEGMENT = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SEPARATORS)] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``base`` and of its inverse modulo 2**64."""

    def series(x: int) -> np.ndarray:
        out = np.full(size, x, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(base), series(pow(base, -1, 1 << 64))


def _sized_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, max(1 << 16, 1 << (size - 1).bit_length()) if size else 1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment_hashes(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _sized_powers(_BYTE_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash for each word of ``raw``, in order. Long texts are taken in segments."""
    if len(raw) <= SEGMENT:
        return _segment_hashes(raw) if raw else np.zeros(0, dtype=np.uint64)
    parts, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + SEGMENT)
        while end < len(raw) and raw[end] not in SEPARATORS:
            end += 1
        parts.append(_segment_hashes(raw[at:end]))
        at = end
    return np.concatenate(parts)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _sized_powers(_WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])
