"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized with NumPy across all active partitions."""

import numpy as np

from shelfwright.llm.ragged import lengths_to_offsets, concat_ranges


def multikey_quicksort(
    *keys: np.ndarray, tied: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order of horizontally stacked byte matrices and the start of each run of equal rows in it.

    Each partition is split three ways on the 8-byte word at its depth. Only the rows equal to the pivot advance to
    the next word, so no common prefix is compared twice. If `tied` gives the start offsets of runs that are tied on
    earlier keys, each run is sorted independently.
    """
    n_rows = len(keys[0])
    width = sum(key.shape[1] for key in keys)
    n_words = -(-width // 8)
    words = (
        np.hstack([*keys, np.zeros((n_rows, -width % 8), np.uint8)])
        .ravel()
        .view("<u8")
        .byteswap(inplace=True)
    )
    rng = np.random.default_rng(0)
    order = np.empty(n_rows, np.int64)
    is_run_start = np.zeros(n_rows, bool)

    # `rows` concatenates the row indices of the active partitions. `out_offsets` holds each one's output position.
    rows, out_offsets = np.arange(n_rows), (
        np.zeros(1, np.int64) if tied is None else tied
    )
    sizes, depths = np.diff(out_offsets, append=n_rows), np.zeros_like(out_offsets)
    while len(rows):
        starts = lengths_to_offsets(sizes)[:-1]
        values = words.take(rows * n_words + depths.repeat(sizes))
        a, b, c = values[
            starts + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)).repeat(
            sizes
        )
        splits = [
            np.flatnonzero(mask)
            for mask in (values < pivots, values == pivots, values > pivots)
        ]
        n_less, n_equal = (
            split.searchsorted(starts + sizes) - split.searchsorted(starts)
            for split in splits[:2]
        )
        rows = rows.take(np.concatenate(splits))
        out_offsets = np.concatenate(
            [out_offsets, out_offsets + n_less, out_offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < n_words)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        is_active_row = is_active.repeat(sizes)
        order[concat_ranges(out_offsets[finished], sizes[finished])] = rows.compress(
            ~is_active_row
        )
        is_run_start[out_offsets[finished]] = True
        rows = rows.compress(is_active_row)
        out_offsets, sizes, depths = (
            array.compress(is_active) for array in (out_offsets, sizes, depths)
        )
    return order, np.flatnonzero(is_run_start)
