import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.multikey_sort import multikey_quicksort
from shelfwright.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_dataframe_rows


def brute_force_remove_repeats(rows, window):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded_rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            {data[i : i + window]: doc_id for i in range(len(data) - window + 1)}
        )
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[i : i + window]] < doc_id
            ):
                removal_mask[i : i + window] = b"\1" * window
        yield doc_id, len(data), len(re.findall(b"\1+", removal_mask)), bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = remove_repeats(
        documents(spark, rows, "spans", "kept", "bucket", "window"), window, **options
    )
    assert_dataframe_rows(
        result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        list(brute_force_remove_repeats(rows, window)),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 7, b"\xff" * 7, b"abcdefg"]),
            min_size=3,
            max_size=3,
        ).map(b"".join)
    )
)
def test_multikey_quicksort_sorts_and_groups_equal_keys(strings):
    order, runs = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 21)
    )
    assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(
        range(len(strings))
    )
    assert [strings[i] for i in order[runs]] == sorted(set(strings))


def test_handles_repeats_near_window_length_and_edge_cases(spark):
    source = generate_text(0, 400)
    rng = random.Random(0)
    excerpts = [
        f"{generate_text(n, 9)}#{source[start : start + 40 + n % 14]}#"
        for n in range(120)
        for start in [rng.randrange(2_000)]
    ]
    halves = ["0123456789" * 3, "abcdefghij" * 3, "0123456789" * 3 + "abcdefghij" * 3]
    rows = [
        *enumerate(
            [
                *excerpts[:60],
                source,
                *excerpts[60:],
                *halves,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -30,
        )
    ]
    assert_matches_brute_force(
        spark, [*rows, (None, source), (2**62, source), rows[70]], bucket_bytes=4_000
    )


@pytest.mark.parametrize("window", [16, 23, 50])
def test_frequent_substrings_are_compared_across_bucket_boundaries(
    spark, monkeypatch, window
):
    monkeypatch.setattr("shelfwright.llm.repeats._SLICE_BYTES", 700)
    rng = random.Random(window)
    passage = generate_text(1, 11)
    texts = [
        f"{generate_text(n, n % 3)} {passage} {generate_text(n, n % 2)}"
        for n in range(150)
    ]
    texts += [
        "".join(rng.choices("ab", [15, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    texts += [
        (unit * 60)[rng.randrange(9) : rng.randrange(45, 170)]
        for unit in ("abc", "ta re ", passage[:33]) * 12
    ]
    texts += [f"{n}{passage[n:]}#{n}{passage[n:]}#" for n in range(9)]
    assert_matches_brute_force(
        spark,
        list(zip(rng.sample(range(999), len(texts)), texts)),
        window,
        bucket_bytes=900,
    )


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
