"""An integer-to-integer hash table with vectorized lookups and inserts."""

import numpy as np

ABSENT = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IntTable:
    """Open-addressing hash table from non-negative int64 keys to non-negative int32 values, with load factor <= 0.5."""

    def __init__(self):
        self._allocate(0)

    def _allocate(self, num_entries: int) -> None:
        self._bits = (2 * num_entries + 1).bit_length()
        self._keys = np.full(1 << self._bits, ABSENT, np.int64)
        self._values = np.full(1 << self._bits, ABSENT, np.int32)
        self._count = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or its insertion slot if it is missing, using linear probing."""
        slots = (keys.astype(np.uint64) * _HASH_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != ABSENT))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) & (len(self._keys) - 1)
            slot_keys = self._keys[next_slots]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != ABSENT)]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if the key is missing."""
        return self._values[self._slots(keys)].astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> "IntTable":
        """Insert keys that are not already present. For duplicates within ``keys``, an arbitrary value is kept."""
        if 2 * (self._count + len(keys)) > len(self._keys):
            occupied = self._keys != ABSENT
            existing_entries = self._keys[occupied], self._values[occupied]
            self._allocate(self._count + len(keys))
            self.add(*existing_entries)
        pending = np.arange(len(keys))
        while len(pending):
            slots = self._slots(keys[pending])
            is_empty = self._keys[slots] == ABSENT
            pending = pending[is_empty]
            slots = slots[is_empty]
            self._values[slots] = pending
            claimed = self._values[slots] == pending
            self._keys[slots[claimed]], self._values[slots[claimed]] = (
                keys[pending[claimed]],
                values[pending[claimed]],
            )
            self._count += int(claimed.sum())
            pending = pending[~claimed]
        return self
