import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm.near_duplicates import SimilarityConfig, near_duplicates
from shelfwright.llm.ragged import Ragged
from shelfwright.llm.shingles import band_keys, min_max_signatures, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_dataframe_rows


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_duplicates(rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (
            doc_id,
            len(shingles),
            component[doc_id],
            doc_id is not None and component[doc_id] == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def make_edge_case_corpus():
    words = generate_text(0, 300).split()
    passage = generate_text(1, 64)
    chain = [" ".join(words[i : i + 74]) for i in range(0, 100, 10)]
    threshold_cases = [" ".join(words[200:end]) for end in (244, 234)] + [
        " ".join(words[250:end]) for end in (294, 283)
    ]
    shared_passage_cases = [
        f"{generate_text(n % 7, n % 5 * 3)} {passage} {generate_text(100 + n, n % 19)}"
        for n in range(110)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  words",
        "few words",
        "É",
        "é",
        *chain,
        *threshold_cases,
        *shared_passage_cases,
    ]
    texts += [
        generate_text(2, 20_000),
        generate_text(2, 19_000),
        *[generate_text(3, 30)] * 40,
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    return [*rows, rows[25], (None, passage)]


def test_min_and_max_hashes_estimate_jaccard_similarity():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 1_000)
    signatures = min_max_signatures(
        Ragged(np.concatenate([values[:800], values[200:]]), np.array([0, 800, 1_600])),
        4_000,
        0,
    )
    assert (signatures[..., 0] == signatures[..., 1]).mean(axis=0) == pytest.approx(
        [0.6, 0.6], abs=0.03
    )


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_clusters_match_brute_force(spark, crowd):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows, "kept", "bucket", "component", "n_shingles")
    assert_dataframe_rows(
        near_duplicates(docs, SimilarityConfig(crowd=crowd)),
        brute_force_near_duplicates(rows),
    )


def test_finds_short_near_duplicates_with_no_shared_lsh_band(spark):
    texts = [
        f"{generate_text(n, 7)}{suffix}"
        for n in range(10_000)
        for suffix in ("", " more")
    ]
    shingles = shingle_sets(
        Ragged.of_bytes(pa.array(texts)), SimilarityConfig.shingle_words
    )
    signatures = min_max_signatures(
        shingles,
        SimilarityConfig.n_bands * SimilarityConfig.permutations_per_band,
        SimilarityConfig.seed,
    )
    keys = band_keys(signatures, SimilarityConfig.n_bands)
    lsh_misses = [
        texts[2 * n + offset]
        for n in np.flatnonzero((keys[::2] != keys[1::2]).all(axis=1))
        for offset in (0, 1)
    ]
    assert lsh_misses
    mixed_length_texts = [
        generate_text(f"s{size}", n + 4)
        for size in (48, 49, 64)
        for n in (size, size * 4 // 3)
    ]
    rows = list(enumerate(lsh_misses + mixed_length_texts))
    assert_dataframe_rows(
        near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
