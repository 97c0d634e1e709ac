"""A compact hash table with vectorized inserts and lookups."""

from __future__ import annotations

import numpy as np

MISSING = -1


class KeyHashTable:
    """Maps the keys of ``Spans.keys`` to non-negative 32-bit values using linear probing.

    Stores up to ``capacity`` keys in three flat arrays, using 40 to 80 bytes per key.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.size = capacity, 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._low = np.zeros(1 << self._bits, np.uint64)
        self._high = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)

    @classmethod
    def of(cls, low: np.ndarray, high: np.ndarray, values: np.ndarray) -> KeyHashTable:
        """Build a table from distinct keys, with just enough capacity to hold them."""
        table = cls(len(values))
        table.insert(low, high, values)
        return table

    def lookup(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._home(low, high)
        values, pending = self._probe(slots, low, high)
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending], collisions = self._probe(
                slots, low[pending], high[pending]
            )
            pending = pending[collisions]
            slots = slots[collisions]
        return values

    def insert(self, low: np.ndarray, high: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not already in the table."""
        if self.size + len(values) > self.capacity:
            raise OverflowError(f"the table holds at most {self.capacity} keys")
        self.size += len(values)
        pending = np.arange(len(values))
        slots = self._home(low, high)
        while len(pending):
            free = np.flatnonzero(self._values[slots] == MISSING)
            target_slots, first = np.unique(slots[free], return_index=True)
            inserted = pending[free[first]]
            self._low[target_slots], self._high[target_slots] = (
                low[inserted],
                high[inserted],
            )
            self._values[target_slots] = values[inserted]
            pending = np.delete(pending, free[first])
            slots = self._next(np.delete(slots, free[first]))

    def _probe(self, slots: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Return the values in ``slots`` and the indices of probes that hit a different key."""
        values = self._values.take(slots)
        key_mismatch = (self._low.take(slots) != low) | (self._high.take(slots) != high)
        return values, np.flatnonzero(key_mismatch & (values != MISSING))

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        return (
            ((low * golden_ratio + high) * golden_ratio) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._values) - 1)
