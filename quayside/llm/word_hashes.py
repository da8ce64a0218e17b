"""64-bit hashes of words and other stretches of many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = _inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        steps = np.full(max(n + 1, 1 << 20), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` hashes any stretch of ``values``."""
    _grow(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]``: equal for equal stretches, wherever they stand."""
    hashes = (sums[ends] - sums[starts]) * _inverses[starts]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def hash_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more at the end).

    ``data`` holds the texts' bytes, text ``i`` at ``bounds[i]:bounds[i + 1]``.
    ``letters`` maps each byte to the value that it counts as, 0 for separators. Equal
    words have equal hashes wherever they stand.
    """
    values = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    changes = inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside[1:] & (changes | edge))
    ends = np.flatnonzero(inside[:-1] & (changes | edge))
    return span_hashes(running_sums(values), starts, ends), np.searchsorted(starts, bounds)
