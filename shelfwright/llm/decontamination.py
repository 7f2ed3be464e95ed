"""Detect and remove benchmark contamination by streaming documents through a suffix automaton of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from shelfwright.llm.documents import select_text_bytes, coalesce_empty
from shelfwright.llm.ragged import Ragged, concat_ranges, text_chunks
from shelfwright.llm.spans import SPANS_TYPE, Spans
from shelfwright.llm.suffix_automaton import SuffixAutomaton
from shelfwright.llm.words import Words, byte_class, split_words
from shelfwright.llm.workers import cache_per_worker
from shelfwright.workspace import checkpoint_and_release

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_UNKNOWN = -1

_MATCH_SCHEMA = f"word_spans {SPANS_TYPE}, item_ids array<string>, longest_match bigint"
_SCAN_SCHEMA = f"doc_id bigint, fingerprint bigint, text binary, n_words bigint, n_hit bigint, {_MATCH_SCHEMA}"

BenchmarkItem = tuple[str, bytes]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.0,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every span that matches `window` consecutive words of a benchmark item, or an entire shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each output row has
    `doc_id`, the cleaned `text`, `n_words`, `n_hit` (the number of words in `word_spans`), the sorted `item_ids` as
    strings, `longest_match` in words, and `kept` (whether the matched fraction of words is at most `max_coverage`).

    A benchmark that fits in `block_bytes` is broadcast, and no text is shuffled. A larger one is never collected or
    broadcast: it is hash-partitioned into blocks of about that size, at the cost of one scan per block and a join.

    Null text in either input has no words, and a null item_id is treated as the empty string. Every row is a
    document, even with a null or duplicate doc_id, and a duplicate item_id counts once. Other columns are ignored.
    An empty benchmark matches nothing, and empty `docs` gives an empty result.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    texts = select_text_bytes(docs)
    texts = texts.withColumn("fingerprint", xxhash64("text"))
    scan_input = texts.withColumn(
        "earlier", lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    ).select(*texts.columns, "earlier.*")
    items = benchmark.select(
        coalesce_empty("item_id").alias("item_id"),
        coalesce_empty().cast("binary").alias("text"),
    )
    total_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text") + 1)).first()[0]
        or 0
    )
    if total_bytes <= block_bytes:
        broadcast_items = [(item_id, bytes(text)) for item_id, text in items.collect()]
    else:
        # With an empty index, the final scan only merges and removes the spans matched in the per-block scans.
        broadcast_items = []
        matches = _find_matches_in_blocks(
            scan_input,
            _build_benchmark_blocks(items, ceil(total_bytes / block_bytes)),
            window,
        )
        matches_per_doc = matches.groupBy(
            struct("doc_id", "fingerprint").alias("row")
        ).agg(
            *[
                flatten(collect_set(name)).alias(name)
                for name in ("word_spans", "item_ids")
            ],
            F.max("longest_match").alias("longest_match"),
        )
        scan_input = texts.join(
            matches_per_doc, struct("doc_id", "fingerprint") == col("row"), "left"
        ).drop("row")
    get_index = cache_per_worker(
        docs.sparkSession, broadcast_items, lambda items: WindowIndex(items, window)
    )
    scanned = scan_input.mapInArrow(
        lambda batches: (_scan(get_index(), *chunk) for chunk in text_chunks(batches)),
        _SCAN_SCHEMA,
    )
    result = scanned.drop("fingerprint").withColumn("text", col("text").cast("string"))
    return result.withColumn("kept", col("n_hit") <= max_coverage * col("n_words"))


def _build_benchmark_blocks(items: DataFrame, n_blocks: int) -> DataFrame:
    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield pa.record_batch({"items": [_serialize_batches(block)]})

    partitioned = items.distinct().repartition(n_blocks, xxhash64("item_id", "text"))
    return checkpoint_and_release(
        partitioned.mapInArrow(serialize_partition, "items binary")
    )


def _find_matches_in_blocks(
    texts: DataFrame, blocks: DataFrame, window: int
) -> DataFrame:
    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_chunks(batches):
            yield pa.record_batch({"rows": [_serialize_batches([rows])]})

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_block = index = None
        for chunk, block in (
            pair for batch in batches for pair in zip(batch["rows"], batch["items"])
        ):
            if (serialized := block.as_py()) != indexed_block:
                items = pa.ipc.open_stream(serialized).read_all().to_pydict()
                indexed_block = serialized
                index = WindowIndex(list(zip(items["item_id"], items["text"])), window)
            rows = pa.ipc.open_stream(chunk.as_py()).read_next_batch()
            yield _scan(index, rows, Ragged.of_bytes(rows["text"]))

    # Each task pairs one text partition with one block, so it builds a single automaton and needs no shuffle.
    pairs = texts.mapInArrow(serialize_chunks, "rows binary").crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )
    return pairs.mapInArrow(scan_partition, _SCAN_SCHEMA).filter("n_hit > 0")


def _serialize_batches(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        writer.write_table(pa.Table.from_batches(batches))
    return sink.getvalue().to_pybytes()


def _scan(index: "WindowIndex", rows: pa.RecordBatch, texts: Ragged) -> pa.RecordBatch:
    words = split_words(texts, _WORD_BYTES)
    item_ids = [set(ids or ()) for ids in rows["item_ids"].to_pylist()]
    longest_match = rows["longest_match"].fill_null(0).to_pylist()
    matches = list(zip(*Spans.of_lists(rows["word_spans"])))
    for row, end, size, match_length, items in index.occurrences(words):
        matches.append((row, end - size, end))
        item_ids[row] |= items
        longest_match[row] = max(longest_match[row], match_length)
    word_spans = Spans(*np.array(matches, np.int64).reshape(-1, 3).T).merged()
    first_word = words.codes.offsets[word_spans.rows]
    first_byte = texts.offsets[word_spans.rows]
    byte_spans = Spans(
        word_spans.rows,
        words.starts[first_word + word_spans.starts] - first_byte,
        words.ends[first_word + word_spans.ends - 1] - first_byte,
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "fingerprint": rows["fingerprint"],
            "text": byte_spans.cut_from(texts).to_binary(),
            "n_words": words.codes.lengths,
            "n_hit": word_spans.covered(len(rows)),
            "word_spans": word_spans.to_lists(len(rows)),
            "item_ids": pa.array(
                [sorted(ids) for ids in item_ids], pa.list_(pa.string())
            ),
            "longest_match": longest_match,
        }
    )


class WindowIndex:
    """A suffix automaton over benchmark items, with each state annotated with the word windows it can match."""

    def __init__(self, items: list[BenchmarkItem], window: int):
        words = split_words(
            Ragged.of_bytes(pa.array([text for _, text in items], pa.binary())),
            _WORD_BYTES,
        )
        sequences = words.codes.to_lists().to_pylist()
        self._codes = {word: code for code, word in enumerate(words.vocabulary)}
        self._automaton = SuffixAutomaton(sequences)
        self._shortest = min([window, *filter(None, map(len, sequences))])
        suffix_link = self._automaton.link
        max_length = self._automaton.longest
        states_by_length = sorted(
            range(1, len(suffix_link)), key=max_length.__getitem__
        )

        window_state = list(range(len(suffix_link)))
        for state in states_by_length:
            if max_length[suffix_link[state]] >= window:
                window_state[state] = window_state[suffix_link[state]]
        items_by_state = defaultdict(lambda: defaultdict(set))
        for (item_id, _), sequence in zip(items, sequences):
            size = min(window, len(sequence))
            for _, _, state in self._automaton.matches(sequence, size):
                items_by_state[window_state[state]][size].add(item_id)
        # For each state, the windows that can be a suffix of its match: at most one per size.
        self._windows = [()] * len(suffix_link)
        for state in states_by_length:
            self._windows[state] = self._windows[suffix_link[state]] + tuple(
                items_by_state.get(state, {}).items()
            )

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, int, set[str]]]:
        """Yield (row, end, window size, full match length, item ids) for each occurrence of a window."""
        code_map = np.array(
            [self._codes.get(word, _UNKNOWN) for word in words.vocabulary], np.int32
        )
        stream = np.insert(code_map[words.codes.values], words.codes.offsets, _UNKNOWN)
        row_starts = words.codes.offsets + np.arange(len(words.codes.offsets))
        # Out-of-vocabulary words reset the automaton, so skip segments between them that are too short for a window.
        resets = np.flatnonzero(stream == _UNKNOWN)
        is_long_enough = np.diff(resets) > self._shortest
        positions = concat_ranges(
            resets[:-1][is_long_enough], np.diff(resets)[is_long_enough]
        )
        rows = row_starts.searchsorted(positions, "right") - 1
        ends = positions - row_starts[rows]
        for step, length, state in self._automaton.matches(
            stream[positions].tolist(), self._shortest
        ):
            for size, items in self._windows[state]:
                if size <= length:
                    yield rows[step - 1], ends[step - 1], size, length, items
