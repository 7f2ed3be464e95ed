"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

The plan is built from a histogram of piece lengths, which has one row per possible length regardless of corpus size.
Pieces are then assigned to slots by global rank, so a very common length does not become a hot key.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from shelfwright.llm.documents import select_text_bytes
from shelfwright.llm.numbering import number_rows
from shelfwright.llm.ragged import (
    ID_TYPE,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    text_chunks,
)
from shelfwright.llm.tokens import document_encoder
from shelfwright.workspace import checkpoint


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences that use this layout."""

    pieces: Counter[int]
    n_sequences: int


class PackingPlan(NamedTuple):
    """The split sizes for each piece length that needs splitting, and the packing patterns for the resulting pieces."""

    cuts: dict[int, list[int]]
    patterns: list[PackingPattern]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into full-length pieces plus any remainder.

    Each piece has `doc_id`, its `start` token offset, its `length`, its `ids` as little-endian unsigned 32-bit
    integers, and the document's token count `doc_tokens`. Null or empty text produces only `end_id`. Rows with a null
    or duplicate doc_id are still processed. Other columns are ignored.
    """
    encode = document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            ids = encode(texts)
            n_pieces = -(-ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(rows)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            pieces = Ragged(
                ids.values, np.append(ids.offsets[row_idx] + starts, len(ids.values))
            )
            columns = [
                rows["doc_id"].take(row_idx),
                starts,
                pieces.lengths,
                pieces.to_binary(),
                ids.lengths[row_idx],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens"]
            )

    return select_text_bytes(docs).mapInArrow(
        tokenize,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    max_padding: float = 0.01,
    carried: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each piece (doc_id, start, length, ids, ...) a `sequence_id` and an `offset`, both contiguous from 0.

    Pieces are split only if the padding ratio would exceed `max_padding`, in which case `pieces` is read a second
    time (see `plan_packing`). `carried` maps `ids` to the payload to store and shuffle instead, such as a checksum.

    Pieces of equal length are assigned in (doc_id, start) order, nulls first; duplicate rows each get their own slot.
    Existing sequence_id and offset columns are overwritten, and empty input produces empty output. Raises ValueError
    if any length is null or outside 1 to `capacity`.
    """

    def checkpoint_pieces(df: DataFrame) -> DataFrame:
        return checkpoint(df.withColumn("ids", carried(col("ids"))))

    checkpointed = checkpoint_pieces(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_packing(histogram, capacity, max_padding)
    if plan.cuts:
        checkpointed = checkpoint_pieces(_split_pieces(pieces, plan.cuts))
    length, per_sequence, first_sequence, first_offset, n_pieces = (
        _build_placement_runs(plan.patterns)
    )
    first_rank = lengths_to_offsets(n_pieces)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        run = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_rank[run], per_sequence[run]
        )
        columns = [
            first_sequence[run] + sequence_idx,
            first_offset[run] + slot_idx * length[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked, _ = number_rows(checkpointed, ["length", "doc_id", "start"], "sequence_id")
    assigned = ranked.withColumn("sequence_id", assign_slots("sequence_id"))
    return assigned.withColumns(
        {name: col("sequence_id")[name] for name in ("sequence_id", "offset")}
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its `sequence_id`, piece `offsets` and padded `ids`."""
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", col("parts.offset").alias("offsets"), padded.alias("ids")
    )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan, splitting pieces only while padding exceeds `max_padding`, allowing one extra sequence.

    Some lengths pack poorly, for example when all pieces are just over half the capacity. Each length in an
    underfilled pattern is then split at the largest of capacity / 2, capacity / 4 and so on that is below it. If the
    capacity is a power of two, those parts fill sequences exactly and the padding bound is guaranteed.
    """
    if not 0 <= max_padding < 1:
        raise ValueError(
            f"max_padding must be at least 0 and below 1, not {max_padding}"
        )
    split_sizes = [capacity >> shift for shift in range(capacity.bit_length())]

    def split_length(length: int) -> list[int]:
        head = next(size for size in split_sizes if size < length)
        return [head, length - head]

    min_fill = (1 - max_padding) * capacity
    max_sequences = (
        sum(length * count for length, count in histogram.items()) // min_fill + 1
    )
    splits = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, count in histogram.items():
            for part in splits[length]:
                counts[part] += count
        patterns = plan_sequences(counts, capacity)
        lengths_to_split = {
            length
            for pieces, _ in patterns
            if sum(pieces.elements()) < min_fill
            for length in pieces
        }
        lengths_to_split.difference_update(split_sizes)
        if (
            not lengths_to_split
            or sum(pattern.n_sequences for pattern in patterns) <= max_sequences
        ):
            return PackingPlan(
                {length: parts for length, parts in splits.items() if len(parts) > 1},
                patterns,
            )
        for parts in splits.values():
            if parts[-1] in lengths_to_split:
                parts[-1:] = split_length(parts[-1])


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in a length histogram.

    Each pattern starts with the longest remaining piece, adds the best fit from the rest, and repeats while enough
    pieces remain. The number of patterns therefore depends on the capacity rather than the number of pieces.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        pieces = Counter({longest: 1}) + find_best_fit(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        patterns.append(
            PackingPattern(
                pieces,
                min(remaining[length] // count for length, count in pieces.items()),
            )
        )
        for length, count in pieces.items():
            remaining[length] -= count * patterns[-1].n_sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fit(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to `max_sum`, preferring those listed first."""
    # Subset-sum bitset: bit n of `sums` is set if some multiset of the lengths tried so far adds up to n.
    sums, mask, history = 1, (2 << max_sum) - 1, []
    for length, count in available.items():
        if sums >> max_sum:
            break
        if length <= max_sum:
            history.append((length, sums))
            for _ in range(min(count, max_sum // length)):
                sums |= sums << length & mask
    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _split_pieces(pieces: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    lookup = {
        length: [
            {"skip": offset, "length": size}
            for offset, size in zip(accumulate(sizes, initial=0), sizes)
        ]
        for length, sizes in splits.items()
    }
    parts_by_length = from_json(
        lit(json.dumps(lookup)),
        "map<string, array<struct<skip: bigint, length: bigint>>>",
    )
    unsplit = array(struct(lit(0).alias("skip"), "length"))
    parts = coalesce(
        try_element_at(parts_by_length, col("length").cast("string")), unsplit
    )
    offset = col("length.skip")
    length = col("length.length")
    ids = substring(
        "ids",
        (offset * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return pieces.withColumn("length", explode(parts)).withColumns(
        {"start": col("start") + offset, "length": length, "ids": ids}
    )


def _build_placement_runs(patterns: list[PackingPattern]) -> np.ndarray:
    # A run covers all pieces of one length in one pattern's sequences. Sorting by length aligns runs with piece ranks.
    runs, sequence_id = [], 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            runs.append((length, count, sequence_id, offset, count * n_sequences))
            offset += length * count
        sequence_id += n_sequences
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T
