"""Integer hashing on NumPy arrays, deterministic across machines and releases."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    words = (words ^ words >> 30) * _MULTIPLIERS[0]
    words = (words ^ words >> 27) * _MULTIPLIERS[1]
    return words ^ words >> 31


def random_words(seed: int, count: int) -> np.ndarray:
    """Return the first `count` pseudo-random uint64 values generated from `seed`."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % (1 << 64))
    )


def sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of contiguous bytes as overlapping 8-byte integers, one per offset except the last seven."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=(1,))
