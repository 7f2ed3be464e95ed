"""Span operations on the rows of a batch: merging overlapping spans and removing them from text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwright.llm.ragged import Ragged, lengths_to_offsets

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    """Intervals from `starts` to `ends` (exclusive), each relative to the start of its row."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Spans":
        """Build spans from a `SPANS_TYPE` column, treating null as an empty list."""
        starts, ends = (field.to_numpy() for field in column.flatten().flatten())
        return cls(
            np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0)),
            starts,
            ends,
        )

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them sorted by row and start."""
        order = np.lexsort((self.starts, self.rows))
        rows, starts, ends = (column[order] for column in self)
        row_offsets = rows * (ends.max(initial=0) + 1)
        running_max_end = np.maximum.accumulate(ends + row_offsets)
        group_starts = np.flatnonzero(
            starts + row_offsets > np.append(-1, running_max_end)[:-1]
        )
        return Spans(
            rows[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        )

    def covered(self, n_rows: int) -> np.ndarray:
        """Return the total span length per row. The spans must already be merged."""
        return np.bincount(self.rows, self.ends - self.starts, n_rows).astype(np.int64)

    def cut_from(self, texts: Ragged) -> Ragged:
        """Return the texts with the spans removed. The spans must already be merged."""
        bounds = (
            np.column_stack([self.starts, self.ends]) + texts.offsets[self.rows, None]
        ).ravel()
        segment_lengths = np.diff(bounds, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return Ragged(
            texts.values[keep_mask],
            lengths_to_offsets(texts.lengths - self.covered(len(texts.lengths))),
        )

    def to_lists(self, n_rows: int) -> pa.Array:
        """Convert to a `SPANS_TYPE` column. The spans must already be merged."""
        pairs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(n_rows + 1)).astype(np.int32), pairs
        )
