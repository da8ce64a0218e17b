"""Words of many texts at once, as numbers into a list of the distinct ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.arrow_text import byte_values

HELD_BYTES = 1 << 23  # text gathered before it is worked on, so that repeated words are combined early

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the given inclusive ranges."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


def texts_by_key(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, list[bytes]]]:
    """Texts gathered by their values in the columns ``keys``; null texts count as empty.

    Gathered texts are handed on once they exceed ``HELD_BYTES`` in total, so a key may
    come up several times. A longer text is handed on whole.
    """
    held, size = defaultdict(list), 0
    for batch in batches:
        for *key, text in zip(*(batch.column(k).to_pylist() for k in keys), byte_values(batch.column("text")), strict=True):
            held[tuple(key)].append(text)
            size += len(text) + 16
            if size > HELD_BYTES:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def encode_words(data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of ``data`` in order: (number of each, distinct words, first byte of each).

    Words are unbroken runs of bytes in the set ``letters``, with A-Z lower-cased.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    spelled = LOWER[data[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(spelled)])
    words = words.dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary, starts
