"""A minimal perfect hash with fingerprint, count and owner arrays, in numpy.

Keys are pairs of unsigned 64-bit halves of a 128-bit hash. Each level is a
bitmap twice as long as the keys that are left: a key that hashes to a place
of its own sets its bit there, the others go on to the next level. A key's
slot is the number of set bits before its own, so n keys fill n slots.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key in the bitmap of ``level``."""
    mixed = high + low * np.uint64(2 * level + 1)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class LineIndex:
    """Count and owner of each key, found by perfect hash and confirmed by fingerprint."""

    def __init__(self, sizes, bits, fingerprints, counts, owners):
        self.sizes, self.bits = sizes, bits
        self.fingerprints, self.counts, self.owners = fingerprints, counts, owners
        self._ranks = np.cumsum(bits, dtype=np.int32) - 1

    @classmethod
    def build(cls, high, low, counts, owners) -> LineIndex:
        """Index distinct keys (``high``, ``low``)."""
        sizes, bitmaps = [], []
        left = np.arange(len(high))
        while len(left):
            size = 2 * len(left) + 1
            place = _place(high[left], low[left], len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bitmaps.append(alone)
            left = left[~alone[place]]
        index = cls(
            np.array(sizes, dtype=np.int64),
            np.concatenate(bitmaps) if bitmaps else np.zeros(0, dtype=bool),
            *(np.zeros(len(high), dtype=kind) for kind in (np.uint64, np.int64, np.int64)),
        )
        slots = index._slots(high, low)
        index.fingerprints[slots], index.counts[slots], index.owners[slots] = low, counts, owners
        return index

    def _slots(self, high, low) -> np.ndarray:
        """Slot of each key; any slot or -1 for a key that was never indexed."""
        slots = np.full(len(high), -1, dtype=np.int64)
        left, start = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            place = start + _place(high[left], low[left], level, int(size))
            here = self.bits[place]
            slots[left[here]] = self._ranks[place[here]]
            left, start = left[~here], start + int(size)
        return slots

    def owners_of(self, high, low) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is indexed, and its owner where it is."""
        slots = self._slots(high, low)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == low[known]
        owners = np.zeros(len(high), dtype=np.int64)
        owners[known] = self.owners[slots[known]]
        return known, owners

    def to_row(self) -> dict[str, bytes]:
        """The arrays as binary values, for a table with one row per shard."""
        return {
            "sizes": self.sizes.tobytes(),
            "bits": np.packbits(self.bits).tobytes(),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.astype(np.uint32).tobytes(),
            "owners": self.owners.tobytes(),
        }

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> LineIndex:
        sizes = np.frombuffer(row["sizes"], dtype=np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), count=int(sizes.sum()))
        return cls(
            sizes,
            bits.astype(bool),
            np.frombuffer(row["fingerprints"], dtype=np.uint64),
            np.frombuffer(row["counts"], dtype=np.uint32),
            np.frombuffer(row["owners"], dtype=np.int64),
        )
