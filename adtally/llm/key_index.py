"""Vectorized indexing and counting of 64-bit keys within a task."""

from collections.abc import Iterator

import numpy as np

from adtally.llm.arrays import GOLDEN_RATIO, append_to_buffer, distinct

# A task flushes its partial counts to the shuffle once it holds this many distinct keys.
MAX_COUNTER_KEYS = 1 << 20


class KeyIndex:
    """A resizable hash table that assigns zero-based indices to keys in insertion order."""

    def __init__(self, keys: np.ndarray | None = None):
        self.size = 0
        self._keys = np.zeros(1, np.int64)
        self._slots = np.full(16, -1, np.int32)
        if keys is not None:
            self.add(keys)

    @property
    def keys(self) -> np.ndarray:
        return self._keys[: self.size]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        keys = keys.view(np.int64)
        slots = self._first_slots(keys)
        indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero((self._keys.take(indices) != keys) & (indices >= 0))
        while len(pending):
            slots[pending] += 1
            indices[pending] = probed = self._slots.take(slots[pending], mode="wrap")
            pending = pending[(self._keys[probed] != keys[pending]) & (probed >= 0)]
        return indices

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the index."""
        start = self.size
        self._keys = append_to_buffer(self._keys, start, keys.view(np.int64))
        self.size += len(keys)
        if 3 * self.size > len(self._slots):
            start, self._slots = 0, np.full(
                1 << (4 * self.size).bit_length(), -1, np.int32
            )
        indices = np.arange(start, self.size)
        slots = self._first_slots(self.keys[start:])
        while len(indices):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = indices[is_free]
            collided = self._slots[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def intern(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, inserting any that are missing."""
        indices = self.find(keys)
        missing = np.flatnonzero(indices < 0)
        self.add(distinct(keys[missing]))
        indices[missing] = self.find(keys[missing])
        return indices

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * GOLDEN_RATIO
        slots >>= np.uint64(65 - len(self._slots).bit_length())
        return slots.view(np.int64)


class PartialCounter:
    """Accumulates partial counts per key in bounded memory."""

    def __init__(self):
        self._index = KeyIndex()
        self._counts = np.zeros(0, np.int64)

    def count(self, keys: np.ndarray) -> None:
        previous_size = self._index.size
        indices = self._index.intern(keys)
        self._counts = append_to_buffer(
            self._counts,
            previous_size,
            np.zeros(self._index.size - previous_size, np.int64),
        )
        np.add.at(self._counts, indices, 1)

    def drain(
        self, min_keys: int = MAX_COUNTER_KEYS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """If there are at least ``min_keys`` distinct keys, yield the keys and their counts, then reset the counter."""
        if self._index.size >= min_keys:
            yield self._index.keys, self._counts[: self._index.size]
            self._index, self._counts = KeyIndex(), np.zeros(0, np.int64)
