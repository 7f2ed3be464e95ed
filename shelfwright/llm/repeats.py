"""Exact substring deduplication across documents, using a suffix array built with sample sort.

Sampled splitters range-partition the suffixes by prefix, and each range is sorted in one task. Suffixes with the same
anchor go to the same bucket, unless the sample shows that the anchor is a hot key. To avoid skew, each window of a hot
anchor becomes a separate suffix, partitioned by all its bytes and its doc_id, so even a single repeated string spreads
across many buckets. Each bucket is sorted together with its lower splitter to find matches across that boundary.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfwright.llm import suffixes
from shelfwright.llm.documents import select_text_bytes
from shelfwright.llm.numbering import number_rows
from shelfwright.llm.ragged import Ragged, concat_ranges, text_chunks
from shelfwright.llm.spans import SPANS_TYPE, Spans
from shelfwright.llm.suffixes import ANCHOR_BYTES, Places
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.workspace import checkpoint, checkpoint_and_release

_SAMPLES_PER_BUCKET = 32
# Each window of a hot anchor is a separate suffix, so fewer windows fit in a bucket.
_HOT_SAMPLES_PER_BUCKET = 2
_SLICE_BYTES = 1 << 19
_SUFFIXES_PER_FLUSH = 500_000
_SIGN_BIT = np.int64(-(1 << 63))

# Besides suffixes, a block may contain duplicate spans that were resolved before the shuffle.
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "suffixes": pa.binary(), "spans": pa.binary()}
)


class _BucketLayout(NamedTuple):
    window: int
    hot_anchors: np.ndarray
    splitters: np.ndarray
    splitter_is_window: np.ndarray


def remove_repeats(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller doc_id.

    Returns, per row, `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes, which may start or end
    mid-character. Substrings are matched byte by byte against the original input and never span documents. Each
    task sorts the suffixes of about `bucket_bytes` of text and needs roughly 30 times that much memory.

    Null text is treated as empty. Rows with a null doc_id are excluded from matching and left intact. Rows that share
    a doc_id are treated as one document: they are not deduplicated against each other, and the same positions are
    removed from all of them. Other columns are ignored, and empty input returns an empty result.
    """
    if not ANCHOR_BYTES <= window < 1 << 15:
        raise ValueError(
            f"window must lie between {ANCHOR_BYTES} and {(1 << 15) - 1}, not {window}"
        )
    texts = select_text_bytes(docs)
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )
    layout = docs.sparkSession.sparkContext.broadcast(
        tuple(_sample_layout(eligible_texts, window, bucket_bytes))
    )

    def find_duplicate_spans(blocks: pa.Table) -> pa.Table:
        doc_ids, starts, ends = np.concatenate(
            list(_find_bucket_spans(blocks, _BucketLayout(*layout.value)))
        ).T
        return pa.table({"doc_id": doc_ids, "span": starts << 32 | ends})

    blocks = eligible_texts.mapInArrow(
        partial(_to_blocks, layout=layout),
        "bucket bigint, suffixes binary, spans binary",
    )
    duplicate_spans = blocks.groupBy("bucket").applyInArrow(
        find_duplicate_spans, "doc_id bigint, span bigint"
    )
    # A document has fewer spans than bytes, and they come from all buckets, so map-side aggregation would not help.
    spans_by_doc = (
        checkpoint_and_release(duplicate_spans).repartition("doc_id").groupBy("doc_id")
    )
    with_spans = texts.join(
        spans_by_doc.agg(collect_list("span").alias("spans")), "doc_id", "left"
    )
    return with_spans.mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    )


def _sample_layout(texts: DataFrame, window: int, bucket_bytes: int) -> _BucketLayout:
    # Both lists collected to the driver scale with the number of buckets, i.e. the number of sort tasks.
    n_windows = octet_length("text") - window + 1
    total_windows = texts.agg(F.sum(n_windows)).first()[0] or 0
    n_buckets = max(
        total_windows // bucket_bytes,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    stride = max(total_windows // (n_buckets * _SAMPLES_PER_BUCKET), 1)

    @arrow_udf("binary")
    def extract_anchors(windows: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(windows).values
        return pa.array(
            [
                data[pos : pos + ANCHOR_BYTES].tobytes()
                for pos in suffixes.find_window_anchors(data, window)[::window]
            ]
        )

    first_start = pmod(xxhash64("doc_id"), lit(stride)) + 1
    starts = when(
        first_start <= n_windows, sequence(first_start, n_windows, lit(stride))
    )
    windows = transform(
        starts, lambda start: substring("text", start.cast("int"), window)
    )
    sample = checkpoint(
        texts.select("doc_id", explode(windows).alias("window")).withColumn(
            "anchor", extract_anchors("window")
        )
    )
    hot_anchors = count_by_key(sample, ["anchor"], "n_samples").filter(
        col("n_samples") >= _SAMPLES_PER_BUCKET // 2
    )
    is_hot = col("n_samples").isNotNull()
    sort_keys = join_lookup(sample, hot_anchors, ["anchor"], "left").select(
        when(is_hot, col("window"))
        .otherwise(rpad("anchor", window, lit(b"\0")))
        .alias("leading"),
        "doc_id",
        is_hot.alias("is_window"),
    )
    ranked, _ = number_rows(sort_keys, ["leading", "doc_id"], "rank")
    spacing = when(col("is_window"), _HOT_SAMPLES_PER_BUCKET).otherwise(
        _SAMPLES_PER_BUCKET
    )
    splitter_rows = sorted(
        ranked.filter(col("rank") % spacing == 0).collect(), key=lambda row: row.rank
    )
    prefixes = np.frombuffer(
        b"".join(row.leading for row in splitter_rows), np.uint8
    ).reshape(-1, window)
    return _BucketLayout(
        window,
        np.sort(
            np.array(
                [bytes(row.anchor) for row in hot_anchors.collect()], f"S{ANCHOR_BYTES}"
            )
        ),
        _range_keys(
            prefixes, np.array([row.doc_id for row in splitter_rows], np.int64)
        ),
        np.array([row.is_window for row in splitter_rows], bool),
    )


def _range_keys(prefixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return _as_byte_strings(
        np.hstack(
            [
                prefixes,
                (doc_ids ^ _SIGN_BIT).astype(">i8").view(np.uint8).reshape(-1, 8),
            ]
        )
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.ravel().view(f"S{rows.shape[1]}")


def _to_blocks(
    batches: Iterator[pa.RecordBatch], layout: Broadcast
) -> Iterator[pa.RecordBatch]:
    layout = _BucketLayout(*layout.value)
    for chunk, texts in text_chunks(batches, 32 * _SLICE_BYTES):
        builder = _BlockBuilder(texts, chunk["doc_id"].to_numpy(), layout)
        locations, buckets, resolved_spans = [], [], []
        slice_starts = range(0, len(texts.values) - layout.window + 1, _SLICE_BYTES)
        for start in slice_starts:
            for buffer, part in zip(
                (locations, buckets, resolved_spans),
                builder.ranged(builder.anchored(start)),
            ):
                buffer.append(part)
            if (
                start == slice_starts[-1]
                or sum(map(len, buckets + resolved_spans)) >= _SUFFIXES_PER_FLUSH
            ):
                yield builder.blocks(
                    Places.joined(locations),
                    np.concatenate(buckets),
                    np.concatenate(resolved_spans),
                )
                locations, buckets, resolved_spans = [], [], []


class _BlockBuilder:
    """Builds shuffle blocks from texts. Suffix positions are relative to the batch until packed into blocks."""

    def __init__(self, texts: Ragged, doc_ids: np.ndarray, layout: _BucketLayout):
        self._texts = texts
        self._doc_ids = doc_ids
        self._layout = layout
        self._around = suffixes.context_view(texts.values, layout.window)
        self._leading = self._around[:, -layout.window :]
        self._anchor_splitters = layout.splitters.astype(f"S{ANCHOR_BYTES}")

    def anchored(self, start: int) -> Places:
        """Return one suffix location per run of windows that share an anchor, for windows starting in this slice."""
        window = self._layout.window
        anchors = suffixes.find_window_anchors(
            self._texts.values[start : start + _SLICE_BYTES + window - 1], window
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
        )
        positions = anchors[bounds[:-1]] + start
        rows = self._texts.row_of(positions)
        n_before = positions - np.maximum(
            bounds[:-1] + start, self._texts.offsets[rows]
        )
        n_after = (
            np.minimum(bounds[1:] - 1 + start + window, self._texts.offsets[rows + 1])
            - positions
        )
        locations = Places(
            self._doc_ids[rows], positions, n_before, n_after, np.zeros_like(positions)
        )
        return suffixes.collapse_periodic_runs(
            locations.take(n_before + n_after >= window), self._around, window
        )

    def ranged(self, locations: Places) -> tuple[Places, np.ndarray, np.ndarray]:
        """Return the suffixes to sort, their buckets, and the spans of hot suffixes duplicated within the slice."""
        window = self._layout.window
        hot_anchors = self._layout.hot_anchors
        anchors = _as_byte_strings(self._leading[locations.positions, :ANCHOR_BYTES])
        is_hot = hot_anchors.searchsorted(anchors, "right") > hot_anchors.searchsorted(
            anchors
        )
        hot_locations = locations.take(is_hot)
        contexts = self._around[hot_locations.positions] * suffixes.coverage_mask(
            hot_locations, window
        )
        earliest, duplicates = map(
            hot_locations.take,
            suffixes.split_duplicate_suffixes(hot_locations, contexts, window),
        )
        n_windows = earliest.n_before + earliest.n_after - window + 1
        positions = concat_ranges(earliest.positions - earliest.n_before, n_windows)
        hot_windows = earliest.take(np.arange(len(n_windows)).repeat(n_windows))
        hot_windows = hot_windows._replace(
            positions=positions,
            n_before=np.zeros_like(positions),
            n_after=np.full_like(positions, window),
        )
        buckets = [
            self._anchor_splitters.searchsorted(anchors[~is_hot]),
            self._layout.splitters.searchsorted(
                _range_keys(self._leading[positions], hot_windows.doc_ids)
            ),
        ]
        return (
            Places.joined([locations.take(~is_hot), hot_windows]),
            np.concatenate(buckets),
            self._local(duplicates).spans(),
        )

    def blocks(
        self, locations: Places, buckets: np.ndarray, resolved_spans: np.ndarray
    ) -> pa.RecordBatch:
        """Build one block per bucket, distributing the resolved spans round-robin across the blocks."""
        order = np.argsort(buckets, kind="stable")
        doc_locations = self._local(locations)
        bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
        packed = [
            suffixes.pack_suffixes(
                doc_locations.take(indices),
                self._around[locations.positions[indices]],
                self._layout.window,
            )
            for indices in np.split(order, bucket_starts)[1:]
        ]
        packed_spans = [
            resolved_spans[i :: len(bucket_ids)].tobytes()
            for i in range(len(bucket_ids))
        ]
        return pa.record_batch([bucket_ids, packed, packed_spans], _BLOCK_SCHEMA)

    def _local(self, locations: Places) -> Places:
        return locations._replace(
            positions=locations.positions
            - self._texts.offsets[self._texts.row_of(locations.positions)]
        )


def _find_bucket_spans(blocks: pa.Table, layout: _BucketLayout) -> Iterator[np.ndarray]:
    window = layout.window
    prev_bucket = blocks["bucket"][0].as_py() - 1
    packed = blocks["suffixes"].to_pylist()
    if prev_bucket >= 0 and layout.splitter_is_window[prev_bucket]:
        splitter = layout.splitters[prev_bucket : prev_bucket + 1].view(np.uint8)
        location = Places(
            splitter[window:].view(">i8") ^ _SIGN_BIT,
            *np.array([[0], [0], [window], [0]]),
        )
        packed.append(
            suffixes.pack_suffixes(
                location, suffixes.context_view(splitter, window)[:1], window
            )
        )
    yield np.frombuffer(b"".join(blocks["spans"].to_pylist()), np.int64).reshape(-1, 3)
    yield from suffixes.repeated_spans(
        *suffixes.unpack_suffixes(packed, window), window
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in text_chunks(batches):
        rows = np.arange(len(chunk)).repeat(chunk["spans"].value_lengths().fill_null(0))
        starts, ends = np.divmod(chunk["spans"].flatten().to_numpy(), 1 << 32)
        ends = np.minimum(ends, texts.lengths[rows])
        spans = Spans(
            *(column[starts < ends] for column in (rows, starts, ends))
        ).merged()
        columns = [
            chunk["doc_id"],
            texts.lengths,
            spans.to_lists(len(chunk)),
            spans.cut_from(texts).to_binary(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
