"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Odd, so that its powers can be undone modulo 2^64; the table makes each byte a random number.
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_CHUNK = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_CHUNK - 1, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _power(table: np.ndarray, base: int, at: np.ndarray) -> np.ndarray:
    """``base`` to the powers ``at``, from tables of its small and large steps."""
    high = int(at.max()) // _CHUNK if len(at) else 0
    steps = np.array([pow(base, i * _CHUNK, 2**64) for i in range(high + 1)], np.uint64)
    return table[at % _CHUNK] * steps[at // _CHUNK]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words of the whole text, ascending.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words has one shingle, all of them; one without words or null has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.array([], np.uint64)
    # A word's hash is the sum of byte * base^place, from differences of running sums, shifted to place 0.
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * _power(_UP, _BASE, np.arange(len(data))), dtype=np.uint64)]
    words = mix((sums[ends] - sums[starts]) * _power(_DOWN, pow(_BASE, -1, 2**64), starts))
    width = min(width, len(words))
    found = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        found = mix(found * np.uint64(3) + words[i:len(words) - width + 1 + i])
    return np.unique(found)
