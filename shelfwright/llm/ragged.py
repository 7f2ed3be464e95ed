"""Ragged arrays: the flat numpy representation that tasks use for batches of texts or token ids."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwright.llm.workers import release_memory

CHUNK_BYTES = 2 << 20
ID_TYPE = np.dtype("<u4")


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield chunks of whole rows with their `text` bytes. A chunk exceeds `chunk_bytes` by at most its last row."""
    release_memory()
    for batch in batches:
        chunk_ids = Ragged.of_bytes(batch["text"]).offsets[:-1] // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            chunk = batch.slice(start, stop - start)
            yield chunk, Ragged.of_bytes(chunk["text"])
