"""A cuckoo filter: approximate set membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # fingerprints per bucket
_KICKS = 500


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit keys.

    Each key has two possible buckets. A key that was added is always found; another one is found
    by chance about once in 8,000 times. When the filter is full, all buckets get more slots, so no
    insertion fails. Keys with equal fingerprints in a common bucket have both buckets in common,
    so it does not matter whose fingerprint a removal takes.
    """

    def __init__(self, capacity: int = 1024):
        buckets = 1 << max(3, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.85))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        prints = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = keys & np.uint64(len(self.table) - 1)
        return prints, first.astype(np.int64), self._other(first, prints)

    def _other(self, bucket, prints):
        jump = (np.asarray(prints, np.uint64) * np.uint64(0x5BD1E995)) & np.uint64(len(self.table) - 1)
        return (np.asarray(bucket, np.uint64) ^ jump).astype(np.int64)

    def _put(self, mark: int, first: int, second: int) -> bool:
        table = self.table
        for bucket in (first, second):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        moved, bucket = [], second
        for kick in range(_KICKS):
            slot = kick % table.shape[1]
            moved.append((bucket, slot, table[bucket, slot]))
            mark, table[bucket, slot] = int(table[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, old in reversed(moved):
            table[bucket, slot] = old
        return False

    def add(self, keys: np.ndarray) -> None:
        """Add keys; each must not be in the filter yet."""
        for place in zip(*[x.tolist() for x in self._places(keys)], strict=True):
            if not self._put(*place):
                self.table = np.hstack((self.table, np.zeros((len(self.table), SLOTS), np.uint16)))
                self._put(*place)

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *buckets in zip(*[x.tolist() for x in self._places(keys)], strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return (self.table[first] == prints[:, None]).any(1) | (self.table[second] == prints[:, None]).any(1)

    def to_bytes(self) -> list[bytes]:
        """One piece for each ``SLOTS`` slots of the buckets."""
        return [part.tobytes() for part in np.hsplit(self.table, self.table.shape[1] // SLOTS)]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> CuckooFilter:
        made = cls.__new__(cls)
        made.table = np.hstack([np.frombuffer(p, np.uint16).reshape(-1, SLOTS) for p in parts])
        return made
