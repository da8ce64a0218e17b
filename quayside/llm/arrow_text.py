"""Text columns of Arrow batches as raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once, so that working arrays of eight bytes per text
# byte stay small beside an executor's memory. A longer text is handled alone.
CHUNK_BYTES = 1 << 20


def byte_values(column: pa.Array) -> list[bytes]:
    """Each text as bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def byte_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (first row, bytes, bounds).

    Text ``i`` of a run is ``bytes[bounds[i]:bounds[i + 1]]``. Null counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        own = bounds[first : end + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = end
