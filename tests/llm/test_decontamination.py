import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.decontamination import decontaminate
from shelfwright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_dataframe_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = [
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(start, start + size))
            item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), ",".join(sorted(item_ids))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_finds_longest_match(sequences, text):
    match_lengths = {
        end: length
        for end, length, _ in SuffixAutomaton(
            seq.encode() for seq in sequences
        ).matches(text.encode())
    }
    for end in range(1, len(text) + 1):
        lengths = [
            end - start
            for start in range(end)
            if any(text[start:end] in seq for seq in sequences)
        ]
        assert match_lengths.get(end, 0) == max(lengths, default=0)


@pytest.mark.parametrize("block_bytes", [120, 1 << 20])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(
            make_random_text(size) for size in (3, 4, 5, 6, 7, 9, 12, 12, 0, 8, 15)
        ),
        (11, None),
        (None, "x"),
        (2, "É"),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(make_random_text(size % 30) for size in range(150))]
        ),
        (None, items[6][1]),
        (999, "x"),
        (999, "x"),
    ]
    docs = documents(spark, rows, "item_ids", "n_hit", "kept", "fingerprint")
    result = decontaminate(
        docs,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window=6,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 6)) for doc_id, text in rows
    ]
    assert_dataframe_rows(
        result.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"),
        expected,
    )


def test_removes_contaminated_spans_and_applies_max_coverage(spark):
    items = spark.createDataFrame([(1, "one two three four")], ITEMS_SCHEMA)
    docs = documents(
        spark,
        [
            (1, "É: One, two three! a b c d"),
            (2, "one two three four five"),
            (3, "one two"),
        ],
    )
    result = decontaminate(docs, items, window=3, max_coverage=0.5).select(
        "text", "longest_match", "kept"
    )
    assert_dataframe_rows(
        result, [("É: ! a b c d", 3, True), (" five", 4, False), ("one two", 0, True)]
    )


def test_multi_block_benchmark_is_not_broadcast(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(repr(value)) or broadcast(value),
    )
    items = spark.createDataFrame(
        [(n, generate_text(n, 20)) for n in range(40)], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 20)}, {generate_text(n + 20, 20)}")
            for n in range(20)
        ],
    )
    result = decontaminate(docs, items, block_bytes=2_000).selectExpr(
        "doc_id", "text", "n_hit", "size(item_ids)"
    )
    assert_dataframe_rows(result, [(n, "", 40, 2) for n in range(20)])
    assert sum(map(len, payloads)) <= 2_000


def test_empty_input_and_empty_benchmark(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert decontaminate(documents(spark, []), empty_benchmark).collect() == []
    assert decontaminate(documents(spark, [(1, "a b")]), empty_benchmark).first().kept
