"""Runs of byte windows that share an anchor.

An anchor is the piece of ``ANCHOR`` bytes with the smallest hash inside a window (the first of
equal ones). It depends on the window's bytes alone, so equal windows have equal anchors at equal
offsets, wherever they stand. Neighbouring windows mostly share an anchor: a text of n bytes has
about 2n / (length - ANCHOR + 2) runs of such windows.
"""

from __future__ import annotations

import numpy as np

ANCHOR = 32
# Windows handled at a time; a longer text is cut into overlapping blocks.
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of pieces from the hashes of the pieces."""
    h = a * _M1
    h ^= h >> np.uint64(29)
    h += b
    h *= _M2
    h ^= h >> np.uint64(32)
    return h


def anchor_hashes(data: bytes) -> np.ndarray:
    """The hash of the ``ANCHOR`` bytes from each position on."""
    h = np.empty(len(data) - 7, np.uint64)
    for i in range(8):
        count = (len(data) - i) // 8
        h[i::8] = np.frombuffer(data, "<u8", count, i)
    size = 8
    while size < ANCHOR:
        h = _joined(h[:-size], h[size:])
        size *= 2
    return h


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, place of the anchor and its hash for each run of windows."""
    width = length - ANCHOR + 1
    found = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for at in range(0, len(data) - length + 1, BLOCK):
        h = anchor_hashes(data[at : at + BLOCK + length - 1])
        best = h & ~_PLACE
        best |= np.arange(len(h), dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            best = np.minimum(best[:-size], best[size:])
            size *= 2
        if size < width:
            best = np.minimum(best[: len(best) - (width - size)], best[width - size :])
        starts = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
        places = (best[starts] & _PLACE).astype(np.int64)
        found.append((starts + at, np.diff(np.append(starts, len(best))), places + at, h[places]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))
