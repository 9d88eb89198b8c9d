"""Hashes of words and word shingles, computed with NumPy inside tasks.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial over its bytes, taken from running sums, so a
text costs a few passes over its bytes and no Python loop over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = re.compile(rb"[ \t-\r]")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse, as many as the longest piece needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]

    def __reduce__(self):
        """Tasks build their own tables instead of receiving these."""
        return _Powers, ()


_powers = _Powers()


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut at white space into pieces of bounded size."""
    at = 0
    while len(data) - at > _PIECE and (cut := _BREAK.search(data, at + _PIECE)):
        yield data[at : cut.start()]
        at = cut.start()
    yield data[at:]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal bytes hash alike."""
    sums, down = _running(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(data: bytes, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes, as ``span_hashes`` gives it."""
    sums, down = _running(data)
    return mix((sums[size:] - sums[:-size]) * down[: len(sums) - size])


def _running(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the bytes' polynomial, and what shifts a span to 0."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up[: len(data)], out=sums[1:])
    return sums, down


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word of ``text``, in order."""
    found = []
    for data in _pieces(text.encode().lower()):
        found.append(span_hashes(data, *word_spans(data)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes; of all words if fewer."""
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _STEP + words[k : len(words) - size + 1 + k]
    return mix(out)
