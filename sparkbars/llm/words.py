"""Words of many texts at once, as Arrow arrays over their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sparkbars.llm.shared import STEP_BYTES

#: Every byte as itself, with A to Z as a to z.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte from the first to the last of any range."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first:last + 1] = True
    return found


def places(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places from each ``first`` up to its ``last``, without it, end to end."""
    counts = last - first
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)


def divided(data: np.ndarray, begins: np.ndarray, cut: np.ndarray, limit: int = STEP_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Begins of the parts of all rows, and the row of each part that is not empty.

    A row longer than ``limit`` is divided before the first ``cut`` byte after each ``limit`` bytes,
    so a very long text is worked through in steps and no word is cut.
    """
    more = []
    for row in np.flatnonzero(np.diff(begins) > limit):
        at, end = begins[row] + limit, begins[row + 1]
        while at < end:
            found = np.flatnonzero(cut[data[at:min(at + limit, end)]])
            if len(found):
                at += found[0]
                more.append(at)
            at += limit
    parts = np.sort(np.concatenate([begins, np.array(more, np.int64)]), kind="stable")
    return parts, np.searchsorted(begins[1:], parts[:-1], side="right") if len(more) else np.arange(len(begins) - 1)


def words_in(data: np.ndarray, begins: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words, the longest runs of ``inside`` bytes, and the number of words before each row (one more at the end)."""
    solid = inside[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    heads = begins[:-1][np.diff(begins) > 0]
    start[heads] = solid[heads]
    kept = LOWERED[data[solid]]
    offsets = np.append(np.flatnonzero(start[solid]), len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return words, np.searchsorted(np.flatnonzero(start), begins)
