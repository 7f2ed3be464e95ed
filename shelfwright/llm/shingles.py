"""Word shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013)."""

from itertools import pairwise

import numpy as np
import xxhash

from shelfwright.llm.hashing import GOLDEN_GAMMA, mix64, random_words
from shelfwright.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from shelfwright.llm.words import byte_class, split_words

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")


def shingle_sets(texts: Ragged, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes. Any text with words yields at least one."""
    words = split_words(texts, _WORD_BYTES)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary),
        np.uint64,
        len(words.vocabulary),
    )
    n_words = words.codes.lengths
    padding = shingle_words - 1
    # Zero-pad each text so that a short one still forms a full shingle.
    padded_hashes = np.insert(
        word_hashes[words.codes.values], words.codes.offsets[1:].repeat(padding), 0
    )
    rolling_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for i in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded_hashes[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - padding, n_words > 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        ]
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return Ragged(shingles[distinct_indices], distinct_indices.searchsorted(offsets))


def min_shingle_hashes(texts: Ragged, shingle_words: int = 5) -> np.ndarray:
    """Return each text's minimum shingle hash, or 0 if it has no words. Exact and most near duplicates share it."""
    sets = shingle_sets(texts, shingle_words)
    return np.where(sets.lengths > 0, np.append(sets.values, 0)[sets.offsets[:-1]], 0)


def min_max_signatures(sets: Ragged, n_permutations: int, seed: int) -> np.ndarray:
    """Return the minimum and maximum hash of each set under each permutation, with shape (permutation, 2, set).

    Two sets match on either value with probability equal to their Jaccard similarity, so each permutation yields two
    signature values. An empty set has an all-zero signature.
    """
    non_empty = np.flatnonzero(sets.lengths)
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[non_empty]
    signatures = np.zeros((n_permutations, 2, len(sets.lengths)), np.uint64)
    permuted = np.empty_like(values)
    # The shingles are already hashed, so multiplying by an odd number is a good enough permutation.
    for min_max, multiplier in zip(
        signatures, random_words(seed, n_permutations).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        min_max[:, non_empty] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per set and band, hashed from the band index and its slice of the signature."""
    bands = signatures.reshape(n_bands, -1, signatures.shape[-1])
    keys = random_words(0, n_bands)[:, None]
    for row in range(bands.shape[1]):
        keys = mix64(keys ^ bands[:, row])
    return keys.T.astype(np.int64)
