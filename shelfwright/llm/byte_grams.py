"""UTF-8 byte n-grams encoded as integers. They need no tokenizer and work for any writing system.

An n-gram is encoded as a 1 bit followed by its bytes, so all orders share one key space and `gram >> 8` is its
context. The context before the start of a text is padded with 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfwright.llm.hashing import sliding_word_view
from shelfwright.llm.ragged import Ragged
from shelfwright.llm.workers import release_memory

MAX_ORDER = 7
ALPHABET_SIZE = 256

_SLICE_BYTES = 1 << 20
# Costs are summed in fixed point, in units of this many bits, so totals do not depend on how rows are batched.
_BIT_FRACTION = 2.0**-24


def gram_suffix(grams: np.ndarray, order: int) -> np.ndarray:
    """Return the last `order` bytes of each n-gram, encoded as an n-gram."""
    return grams & (1 << 8 * order) - 1 | 1 << 8 * order


def count_grams(texts: Ragged, order: int) -> pa.Table:
    """Count the n-grams ending at each byte of the texts and return a (gram, count) table."""
    partial_counts = [
        pa.table({"gram": grams, "n": np.bincount(codes)})
        for _, grams, codes in _iter_gram_slices(texts, order)
    ]
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "count"})


def required_grams(texts: Ragged, order: int) -> np.ndarray:
    """Return the model keys needed to score the texts: their n-grams of every order and those n-grams' contexts."""
    grams = count_grams(texts, order)["gram"].to_numpy()
    suffixes = pd.unique(
        np.concatenate([gram_suffix(grams, length) for length in range(1, order + 1)])
    )
    return pd.unique(np.concatenate([suffixes, suffixes >> 8]))


def cost_in_bits(texts: Ragged, order: int, entries: pa.Table) -> np.ndarray:
    """Return each text's negative log2 probability, given the relevant model entries (gram, weight, backoff)."""
    index = pd.Index(entries["gram"].to_numpy())
    # Unseen n-grams map to index -1, which holds the defaults: weight 0 and backoff 1.
    weights = np.append(entries["weight"].fill_null(0).to_numpy(), 0)
    backoffs = np.append(entries["backoff"].fill_null(1).to_numpy(), 1)
    totals = np.zeros(len(texts.lengths), np.int64)
    for start, grams, codes in _iter_gram_slices(texts, order):
        probability = 1 / ALPHABET_SIZE
        for suffix in (gram_suffix(grams, length) for length in range(1, order + 1)):
            probability = (
                weights[index.get_indexer(suffix)]
                + backoffs[index.get_indexer(suffix >> 8)] * probability
            )
        prefix_sums = np.zeros(len(codes) + 1, np.int64)
        np.rint(-np.log2(probability) / _BIT_FRACTION).astype(np.int64).take(
            codes
        ).cumsum(out=prefix_sums[1:])
        totals += np.diff(prefix_sums[np.clip(texts.offsets - start, 0, len(codes))])
    return totals * _BIT_FRACTION


def _iter_gram_slices(
    texts: Ragged, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    release_memory()
    for start in range(0, max(len(texts.values), 1), _SLICE_BYTES):
        with_context = np.pad(
            texts.values[max(start - 7, 0) : start + _SLICE_BYTES],
            (max(7 - start, 0), 0),
        )
        grams = sliding_word_view(with_context, ">i8").astype(np.int64)
        for prefix_len in range(1, order):
            positions = texts.offsets[:-1] + prefix_len - 1 - start
            grams[positions[(positions >= 0) & (positions < len(grams))]] |= (
                -1 << 8 * prefix_len
            )
        grams &= (1 << 8 * order) - 1
        codes, unique_grams = pd.factorize(grams, size_hint=1 << 17)
        yield start, gram_suffix(unique_grams, order), codes
