"""A cuckoo filter: a compact set of hashes that supports deletion."""

from __future__ import annotations

import random

import numpy as np

_SLOTS = 4
_MOVES = 500


class CuckooFilter:
    """Says of any 128-bit hash whether it may have been added.

    A hash is kept as a 32-bit fingerprint in one of two buckets of four slots; a full
    bucket moves one of its fingerprints to that one's other bucket. A hash that was not
    added is taken for one that was with a chance of about 2 in a billion. When a table is
    full, a new one of twice the size takes what follows.
    """

    def __init__(self, tables: list[np.ndarray] | None = None, expected: int = 1000):
        self.tables = tables or [self._table(expected)]

    @staticmethod
    def _table(expected: int) -> np.ndarray:
        return np.zeros((1 << max(4, (expected * 10 // 9 // _SLOTS).bit_length()), _SLOTS), "<u4")

    @staticmethod
    def _places(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and their two buckets, for (n, 2) uint64 hashes."""
        prints = np.maximum(hashes[:, 0] & np.uint64(0xFFFFFFFF), np.uint64(1))
        first = hashes[:, 1] % np.uint64(len(table))
        return prints, first, CuckooFilter._other(prints, first, table)

    @staticmethod
    def _other(prints, buckets, table: np.ndarray):
        """The second bucket from the first and the first from the second."""
        return (buckets ^ (prints * np.uint64(0x5BD1E995) >> np.uint64(13))) % np.uint64(len(table))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            prints, first, second = self._places(hashes, table)
            prints = prints.astype("<u4")[:, None]
            found |= (table[first] == prints).any(axis=1) | (table[second] == prints).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        while len(hashes):
            hashes = hashes[self._fill(hashes, self.tables[-1]):]
            if len(hashes):
                self.tables.append(self._table(max(len(hashes), 2 * _SLOTS * len(self.tables[-1]))))

    def _fill(self, hashes: np.ndarray, table: np.ndarray) -> int:
        """Add hashes until one doesn't fit; returns how many did. A failed one leaves the table as it was."""
        chance = random.Random(len(hashes))
        for done, (own, first, second) in enumerate(zip(*self._places(hashes, table), strict=True)):
            moved, bucket = [], first
            for _ in range(_MOVES):
                free = next((b for b in (bucket, self._other(own, bucket, table)) if not table[b].all()), None)
                if free is not None:
                    table[free, np.flatnonzero(table[free] == 0)[0]] = own
                    break
                slot = chance.randrange(_SLOTS)
                moved.append((bucket, slot, table[bucket, slot]))
                table[bucket, slot], own = own, np.uint64(table[bucket, slot])
                bucket = self._other(own, bucket, table)
            else:
                for bucket, slot, before in reversed(moved):
                    table[bucket, slot] = before
                return done
        return len(hashes)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for one in hashes:
            for table in self.tables:
                (own,), (first,), (second,) = self._places(one[None, :], table)
                slots = [(b, s) for b in (first, second) for s in range(_SLOTS) if table[b, s] == own]
                if slots:
                    table[slots[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], "<u8")
        return sizes.tobytes() + b"".join(table.tobytes() for table in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        count = int(np.frombuffer(data, "<u8", 1)[0])
        sizes, at, tables = np.frombuffer(data, "<u8", count, 8).tolist(), 8 + 8 * count, []
        for size in sizes:
            tables.append(np.frombuffer(data, "<u4", size * _SLOTS, at).reshape(size, _SLOTS).copy())
            at += 4 * size * _SLOTS
        return cls(tables)
