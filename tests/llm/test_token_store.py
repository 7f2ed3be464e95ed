import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwright.llm.grammar import compress, pack_numbers, unpack_numbers
from shelfwright.llm.token_store import read_token_store, write_token_store
from shelfwright.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_dataframe_rows

VOCABULARY_FILE = "word_bpe_49k.json"


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([[0], [1], [1, 1, 1], [2, 70_000, 2], [0, 1] * 9])),
    st.data(),
)
def test_any_range_decodes_to_original_ids(phrases, data):
    ids = np.array(sum(phrases, []), np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(compress(ids).decode(start, stop), ids[start:stop])


def test_repetitive_input_compresses_to_nested_rules():
    grammar = compress(np.tile(np.arange(50), 400))
    assert (
        len(grammar.sequence) + 3 * len(grammar.rules) < 400
        and grammar.rule_lengths.max() > 1_000
    )


@given(st.lists(st.integers(0, 2**40)))
def test_pack_numbers_round_trips(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers


def test_token_store_round_trips_and_supports_range_reads(
    spark, many_partitions, tmp_path
):
    rows = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 80) for seed in range(50))]
        ),
        (99, "a"),
        (99, "a"),
        (99, "b"),
    ]
    docs = documents(spark, rows[::-1], "start", "part", "ids")
    write_token_store(
        docs,
        str(tmp_path / "store"),
        tokenizer_file(VOCABULARY_FILE),
        2,
        shard_bytes=2_000,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    corpus_ids = []
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(corpus_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        corpus_ids += ids
    assert_dataframe_rows(read_token_store(spark, str(tmp_path / "store")), expected)
    start = len(corpus_ids) - 7_001
    stop = len(corpus_ids) - 300
    range_rows = (
        read_token_store(spark, str(tmp_path / "store"), start, stop)
        .orderBy("start")
        .collect()
    )
    assert (
        np.frombuffer(b"".join(row.ids for row in range_rows), "<u4").tolist()
        == corpus_ids[start:stop]
    )


def test_empty_input(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path / "store"),
        tokenizer_file(VOCABULARY_FILE),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
