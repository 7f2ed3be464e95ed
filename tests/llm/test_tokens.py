import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shelfwright.llm.ragged import Ragged
from shelfwright.llm.tokens import CachingEncoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!<|_×÷aZéİǅßж漢😀1 \u0085̸́ \x1c",
    "'s",
    "word",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


def assert_same_ids(tokenizer, encoder, texts):
    actual = encoder.encode(
        Ragged.of_bytes(pa.array([text.encode() for text in texts], pa.binary()))
    )
    assert actual.to_lists().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(both, texts):
    assert_same_ids(*both, texts)


def test_token_ids_match_after_cache_reset(both, monkeypatch):
    monkeypatch.setattr("shelfwright.llm.tokens._CACHED_IDS", 1_000)
    for seed in range(3):
        assert_same_ids(
            *both, [generate_text(seed, 200), *filter(None, EDGE_CASE_TEXTS)]
        )


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        tokenizer, CachingEncoder(tokenizer.to_str()), ["one, two\nthree", "", "four"]
    )
