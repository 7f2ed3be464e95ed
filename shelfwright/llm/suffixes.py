"""Sparse suffix array entries, and detection of repeated substrings by sorting a bucket of them.

A window is a substring of the minimum length that counts as a repeat. Its anchor is its minimizer (Roberts et al.,
2004): the substring of `ANCHOR_BYTES` with the lowest hash. Equal windows have the same anchor at the same offset, so
only suffixes that start at an anchor need sorting, each with enough left context to cover the windows anchored there.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwright.llm.hashing import GOLDEN_GAMMA, sliding_word_view
from shelfwright.llm.multikey_sort import multikey_quicksort

ANCHOR_BYTES = 16

_PLACE_DTYPES = (np.int64, np.int32, np.int16, np.int16, np.int32)


class Places(NamedTuple):
    """Suffix start positions, with the number of bytes their windows cover before and from each position.

    In periodic text, one entry represents a run of identical entries that extends `n_beyond` bytes further.
    """

    doc_ids: np.ndarray
    positions: np.ndarray
    n_before: np.ndarray
    n_after: np.ndarray
    n_beyond: np.ndarray

    @classmethod
    def joined(cls, parts: list["Places"]) -> "Places":
        """Concatenate the entries of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> "Places":
        """Return the entries at the given indices."""
        return Places(*(column[indices] for column in self))

    def spans(self) -> np.ndarray:
        """Return the byte range covered by each entry as a (doc_id, start, end) row."""
        ends = self.positions + self.n_after + self.n_beyond
        return np.column_stack([self.doc_ids, self.positions - self.n_before, ends])


def find_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor position of the window starting at each byte. Hash ties resolve to the leftmost position."""
    word_hashes = sliding_word_view(data, "<u8") * GOLDEN_GAMMA
    word_hashes ^= word_hashes >> 29
    min_hashes = (word_hashes[:-8] * 3 + word_hashes[8:]) * GOLDEN_GAMMA
    min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
    n_covered = 1
    n_candidates = window - ANCHOR_BYTES + 1
    while step := min(n_covered, n_candidates - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes.view("<u4")[::2].astype(np.int64)


def context_view(data: np.ndarray, window: int) -> np.ndarray:
    """Return a view whose row `i` holds every byte that a window anchored at byte `i` can cover."""
    return sliding_window_view(
        np.pad(data, (window - ANCHOR_BYTES, window)), 2 * window - ANCHOR_BYTES
    )


def coverage_mask(entries: Places, window: int) -> np.ndarray:
    """Return a mask of the bytes that each entry covers in its `context_view` row."""
    anchor_offsets = np.arange(ANCHOR_BYTES - window, window)
    lengths = np.arange(window + 1)[:, None]
    mask = (anchor_offsets >= -lengths).take(entries.n_before, axis=0)
    mask &= (anchor_offsets < lengths).take(entries.n_after, axis=0)
    return mask


def collapse_periodic_runs(
    entries: Places, contexts: np.ndarray, window: int
) -> Places:
    """Collapse each run of identical adjacent entries into its first, given the `context_view` of all bytes.

    Their windows repeat at a stride shorter than a window, so any match for the first entry covers the whole run.
    """
    pos = entries.positions
    n_windows = entries.n_before + entries.n_after - window + 1
    same_run = np.diff(pos) == n_windows[:-1]
    for column in (entries.doc_ids, entries.n_before, entries.n_after):
        same_run &= column[1:] == column[:-1]
    pairs = np.flatnonzero(same_run)
    same_run[pairs] = ~(
        (contexts[pos[pairs]] != contexts[pos[pairs + 1]])
        & coverage_mask(entries.take(pairs), window)
    ).any(axis=1)
    run_starts = np.flatnonzero(np.append(True, ~same_run)[: len(pos)])
    return entries.take(run_starts)._replace(
        n_beyond=np.maximum.reduceat(pos, run_starts) - pos[run_starts]
    )


def pack_suffixes(entries: Places, contexts: np.ndarray, window: int) -> bytes:
    """Serialize and compress suffixes for the shuffle: their count, their entries and the covered bytes."""
    # Byte planes group the nearly constant high bytes of the integers, which improves compression.
    planes = [
        column.astype(dtype)[:, None].view(np.uint8).T.tobytes()
        for column, dtype in zip(entries, _PLACE_DTYPES)
    ]
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        for section in (
            len(contexts).to_bytes(4, "little") + b"".join(planes),
            contexts[coverage_mask(entries, window)],
        ):
            stream.write(section)
            stream.flush()
    return sink.getvalue().to_pybytes()


def unpack_suffixes(blocks: list[bytes], window: int) -> tuple[Places, np.ndarray]:
    """Deserialize packed suffixes into entries and contexts. Bytes that an entry does not cover are zero."""
    parts, covered_bytes = [], []
    for block in blocks:
        with pa.CompressedInputStream(pa.BufferReader(block), "zstd") as stream:
            count = int.from_bytes(stream.read(4), "little")
            planes = [
                np.frombuffer(stream.read(count * dtype().itemsize), np.uint8)
                for dtype in _PLACE_DTYPES
            ]
            parts.append(
                Places(
                    *(
                        raw.reshape(-1, count).T.ravel().view(dtype)
                        for raw, dtype in zip(planes, _PLACE_DTYPES)
                    )
                )
            )
            covered_bytes.append(stream.read())
    entries = Places.joined(parts)
    contexts = np.zeros((len(entries.doc_ids), 2 * window - ANCHOR_BYTES), np.uint8)
    contexts[coverage_mask(entries, window)] = np.frombuffer(
        b"".join(covered_bytes), np.uint8
    )
    return entries, contexts


def split_duplicate_suffixes(
    entries: Places, contexts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes and split their indices into originals and duplicates of a suffix in an earlier document.

    Uncovered bytes in `contexts` must be zero.
    """
    extents = (
        np.column_stack([entries.n_after, entries.n_before])
        .astype(np.int16)
        .view(np.uint8)
    )
    anchor = window - ANCHOR_BYTES
    order, run_starts = multikey_quicksort(
        contexts[:, anchor:], contexts[:, :anchor], extents
    )
    is_duplicate = _has_earlier_duplicate(entries.doc_ids[order], run_starts)
    return order[~is_duplicate], order[is_duplicate]


def repeated_spans(
    entries: Places, contexts: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield (doc_id, start, end) rows covering every window in a bucket that also occurs in an earlier document."""

    def refine(
        rows: np.ndarray, group_ids: np.ndarray, lo: int, hi: int, new_bytes: slice
    ) -> Iterator[np.ndarray]:
        # Windows starting `lo` to `hi` bytes before the anchor overlap in a common substring, on which rows with equal
        # `group_ids` match except possibly in `new_bytes`. Prune suffixes whose substring occurs in no other document.
        # For the rest, bisect the range, which lengthens the common substring.
        in_range = (entries.n_before[rows] >= lo) & (
            entries.n_after[rows] >= window - hi
        )
        rows = rows[in_range]
        group_ids = group_ids[in_range]
        if len(rows) < 2:
            return
        order, run_starts = multikey_quicksort(
            contexts[rows, new_bytes],
            tied=np.flatnonzero(np.append(True, group_ids[1:] != group_ids[:-1])),
        )
        rows = rows[order]
        is_duplicate = _has_earlier_duplicate(entries.doc_ids[rows], run_starts)
        if lo == hi:
            yield entries.take(rows[is_duplicate])._replace(
                n_before=lo, n_after=window - lo
            ).spans()
            return
        group_ids = np.arange(len(run_starts)).repeat(
            np.diff(run_starts, append=len(rows))
        )
        is_candidate = np.logical_or.reduceat(is_duplicate, run_starts)[group_ids]
        rows = rows[is_candidate]
        group_ids = group_ids[is_candidate]
        mid = (lo + hi) // 2
        end = anchor + window
        yield from refine(rows, group_ids, lo, mid, slice(end - hi, end - mid))
        yield from refine(
            rows, group_ids, mid + 1, hi, slice(anchor - mid - 1, anchor - lo)
        )

    anchor = window - ANCHOR_BYTES
    originals, duplicates = split_duplicate_suffixes(entries, contexts, window)
    yield entries.take(duplicates).spans()
    anchor_prefixes = contexts[originals, anchor : anchor + 8].ravel().view(np.uint64)
    yield from refine(
        originals, anchor_prefixes, 0, anchor, slice(anchor + 8, anchor + ANCHOR_BYTES)
    )


def _has_earlier_duplicate(doc_ids: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    return doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(
        np.diff(run_starts, append=len(doc_ids))
    )
