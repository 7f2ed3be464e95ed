"""A hash table for short byte strings, with linear probing vectorized over a batch in numpy."""

import numpy as np

from shelfwright.llm.hashing import GOLDEN_GAMMA
from shelfwright.llm.ragged import Ragged

# A key is a zero-padded string with its length stored in the last byte.
_KEY_BYTES = 24
_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8")
_EMPTY_SLOT = -1


class StringTable:
    """Assigns sequential ids from 0 to at most `capacity` strings. A string too long for a key always gets a new id."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._slots = np.full(
            1 << (2 * capacity - 1).bit_length(), _EMPTY_SLOT, np.int32
        )
        self._keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)

    def number(self, strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert the strings. Return their ids and one row index per newly inserted string, in id order."""
        keys = self._keys_of(strings)
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T[::-1]:
            hashes = (hashes >> 32 ^ hashes ^ word) * GOLDEN_GAMMA
        slots = (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)
        rows = np.arange(len(keys))
        ids = np.empty(len(keys), np.int64)
        new_rows = [np.arange(0)]
        while len(rows):
            stored_ids = self._slots.take(slots)
            misses = np.flatnonzero(stored_ids == _EMPTY_SLOT)
            to_insert = misses[np.unique(slots[misses], return_index=True)[1]]
            self._slots[slots[to_insert]] = self.size + np.arange(len(to_insert))
            self._keys[self.size : self.size + len(to_insert)] = keys[to_insert]
            self.size += len(to_insert)
            new_rows.append(rows[to_insert])
            stored_ids[misses] = self._slots[slots[misses]]
            ids[rows] = stored_ids
            key_diffs = self._keys.take(stored_ids, axis=0) ^ keys
            collisions = np.flatnonzero(
                key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2] != 0
            )
            rows = rows[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return ids, np.concatenate(new_rows)

    def _keys_of(self, strings: Ragged) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(strings.values) + 1,
            f"V{_KEY_BYTES}",
            np.pad(strings.values, (0, _KEY_BYTES)),
            strides=(1,),
        )
        lengths = np.minimum(strings.lengths, _KEY_BYTES)
        keys = sliding_windows[strings.offsets[:-1]].view("<u8").reshape(
            -1, _KEY_BYTES // 8
        ) & _MASKS.take(lengths, axis=0)
        too_long = np.flatnonzero(lengths == _KEY_BYTES)
        keys[too_long] = self.size + np.arange(len(too_long))[:, None]
        keys.view(np.uint8)[:, -1] = lengths
        return keys
