"""Re-Pair compression (Larsson and Moffat, 1999) of one shard's token ids."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfwright.llm.hashing import random_words
from shelfwright.llm.ragged import ID_TYPE, lengths_to_offsets

# A rule stores two symbols and a length, so it only saves space when used at least four times.
_MIN_USES = 4
# The pair frequency threshold is divided by this factor on each pass.
_THRESHOLD_STEP = 16
# At the minimum threshold, passes continue while they shorten the sequence by at least this fraction.
_MIN_GAIN = 0.05
_TABLE_BITS = 18


class Grammar(NamedTuple):
    """A compressed `sequence`. Symbols below `n_terminals` are token ids, and the others refer to `rules`.

    Each rule is a pair of symbols, and `rule_lengths` holds the number of token ids it expands to.
    """

    n_terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [start, stop), expanding only the symbols that overlap it."""
        lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.rule_lengths]
        )
        ids = np.empty(stop - start, ID_TYPE)
        symbols = self.sequence
        offsets = lengths_to_offsets(lengths[self.sequence])[:-1] - start
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
            is_terminal = symbols < self.n_terminals
            terminal_idx = np.flatnonzero(in_range & is_terminal)
            rule_idx = np.flatnonzero(in_range & ~is_terminal)
            ids[offsets[terminal_idx]] = symbols[terminal_idx]
            (left, right), offsets = (
                self.rules.take(symbols[rule_idx] - self.n_terminals, axis=0).T,
                offsets[rule_idx],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs of adjacent symbols with new symbols.

    The original algorithm replaces only the most frequent pair per step. Here, each pass replaces all pairs above a
    decreasing frequency threshold, preferring the more frequent pair when two overlap.
    """
    sequence = ids.astype(np.uint32)
    n_terminals = int(sequence.max(initial=0)) + 1
    rules = np.zeros((0, 2), np.int64)
    lengths = np.ones(n_terminals, np.int64)
    threshold = len(sequence) // _THRESHOLD_STEP**2
    while len(sequence) > 1:
        threshold = max(threshold // _THRESHOLD_STEP, _MIN_USES)
        pairs, positions, pair_ids = _select_pairs_by_gain(
            sequence, _find_frequent_pair_positions(sequence, threshold)
        )
        sequence[positions] = len(lengths) + pair_ids
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if threshold == _MIN_USES and len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(n_terminals, rules, lengths[n_terminals:], sequence.astype(np.int64))


def _find_frequent_pair_positions(sequence: np.ndarray, threshold: int) -> np.ndarray:
    # Count pairs in a hash table without probing. Collisions can add false candidates, so pairs are recounted later.
    left, right = random_words(len(sequence), 2).astype(np.uint32) | 1
    buckets = (
        (sequence[:-1] * left + sequence[1:] * right) >> (32 - _TABLE_BITS)
    ).astype(np.intp)
    counts = np.bincount(buckets).astype(np.int32)
    priority = np.pad((2 * counts * (counts >= threshold)).take(buckets), 1)
    # All pairs in a run of the same symbol have equal counts, so break ties by selecting every other one.
    priority[1::2] += 1
    return np.flatnonzero(
        priority[1:-1] > np.maximum(np.maximum(priority[:-2], priority[2:]), 1)
    )


def _select_pairs_by_gain(
    sequence: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, pairs = pd.factorize(
        sequence[positions].astype(np.int64) << 32 | sequence[positions + 1]
    )
    is_frequent = np.bincount(codes) >= _MIN_USES
    selected = np.flatnonzero(is_frequent[codes])
    return (
        np.column_stack(np.divmod(pairs[is_frequent], 1 << 32)),
        positions[selected],
        (np.cumsum(is_frequent) - 1)[codes[selected]],
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Serialize unsigned integers as a 32-bit count, their low 16 bits, and one bit plane per higher bit in use."""
    planes = [
        np.packbits(numbers >> bit & 1 > 0)
        for bit in range(16, int(numbers.max(initial=0)).bit_length())
    ]
    return b"".join(
        [
            len(numbers).to_bytes(4, "little"),
            numbers.astype("<u2").tobytes(),
            *map(bytes, planes),
        ]
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack_numbers`."""
    count = int.from_bytes(packed[:4], "little")
    numbers = np.frombuffer(packed, "<u2", count, 4).astype(np.int64)
    planes = np.frombuffer(packed[4 + 2 * count :], np.uint8).reshape(
        -1, max((count + 7) // 8, 1)
    )
    for bit, plane in enumerate(planes, 16):
        numbers |= np.unpackbits(plane, count=count).astype(np.int64) << bit
    return numbers
