import random
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwright.llm.packing import (
    assemble_sequences,
    find_best_fit,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing,
    plan_sequences,
)
from shelfwright.llm.queries import packing_manifest
from shelfwright.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.brute_force import group_rows

VOCABULARY_FILE = "byte_bpe_50k.json"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5),
    st.integers(0, 80),
)
def test_best_fit_matches_brute_force(available, capacity):
    selected = find_best_fit(available, capacity)
    sums = (
        np.dot(counts, list(available))
        for counts in product(*(range(count + 1) for count in available.values()))
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(available)


def test_plan_for_billions_of_pieces_has_few_patterns_and_low_padding():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**9 // length) for length in range(1, 2049)}
    patterns = plan_sequences(histogram, 2048)
    packed_counts = Counter()
    for pieces, n_sequences in patterns:
        assert sum(pieces.elements()) <= 2048
        packed_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 2048
    assert 2048 * sum(n for _, n in patterns) < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 256), st.integers(1, 10**6), max_size=6),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_plan_respects_max_padding(histogram, max_padding):
    splits, patterns = plan_packing(histogram, 256, max_padding)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert all(sum(parts) == length for length, parts in splits.items())
    assert sum(sum(pieces.elements()) * n for pieces, n in patterns) == n_tokens
    assert (sum(n for _, n in patterns) - 1) * 256 * (1 - max_padding) <= n_tokens


def test_splits_only_lengths_that_pack_poorly():
    assert plan_packing({1100: 500, 948: 500}, 2048, 0.01).cuts == {}
    assert plan_packing({1100: 500, 2000: 500, 48: 500}, 2048, 0.01).cuts == {
        1100: [1024, 76]
    }


def test_splits_identical_pieces_just_over_half_capacity(spark, many_partitions):
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    text = next(
        text
        for n in range(500, 2000, 20)
        if 3100 < len(tokenizer.encode(text := generate_text(0, n)).ids)
    )
    ids = np.array([*tokenizer.encode(text).ids, 1], "<u4")
    pieces = packing_manifest(
        documents(spark, [(doc_id, text) for doc_id in [None, *range(59)]], "skip")
    ).collect()
    assert 1024 < len(ids) % 2048 < 1200
    for parts in group_rows(
        sorted(pieces, key=lambda row: row.start), lambda row: row.doc_id
    ).values():
        assert [*(part.start for part in parts), len(ids)] == [
            0,
            *accumulate(part.length for part in parts),
        ]
        assert all(
            part.ids_crc32 == zlib.crc32(ids[part.start :][: part.length])
            for part in parts
        )
    sequences = group_rows(
        sorted(pieces, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    for parts in sequences.values():
        *offsets, end = accumulate((part.length for part in parts), initial=0)
        assert [part.offset for part in parts] == offsets and end <= 2048
    assert (
        0.99 * 2048 * (len(sequences) - 1)
        <= 60 * len(ids)
        == sum(piece.length for piece in pieces)
    )


def test_sequences_contain_every_token_exactly_once(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(60)),
        *["a tie"] * 40,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    pieces = tokenize_into_pieces(
        documents(spark, rows, "start", "length", "ids"),
        tokenizer_file(VOCABULARY_FILE),
        1,
        capacity=64,
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'junk' as offset", "'junk' as sequence_id"), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed, 0, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(ids) for ids in sequences.values()
    } == {64}

    actual = Counter()
    for sequence_id, parts in group_rows(
        packed.orderBy("offset").collect(), lambda row: row.sequence_id
    ).items():
        assert [part.offset for part in parts] == [
            0,
            *accumulate(part.length for part in parts[:-1]),
        ]
        for part in parts:
            ids = sequences[sequence_id][part.offset : part.offset + part.length]
            actual.update(
                (part.doc_id, position, token)
                for position, token in enumerate(ids, part.start)
            )
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    expected = [
        (doc_id, *pair)
        for doc_id, text in rows
        for pair in enumerate([*tokenizer.encode(text or "").ids, 1])
    ]
    assert actual == Counter(expected) and 64 * len(sequences) < 1.01 * len(expected)


def test_rejects_oversized_and_null_length_pieces(spark):
    rows = [(1, 0, 9, bytes(36)), (2, 0, None, None), (3, 0, 8, bytes(32))]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                rows, "doc_id long, start long, length long, ids binary"
            ),
            8,
        )


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_file(VOCABULARY_FILE), 1
            )
        ).collect()
        == []
    )
