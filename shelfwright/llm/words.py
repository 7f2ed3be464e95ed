"""Split a batch of texts into dictionary-encoded words, so that Python processes each distinct word only once."""

import re
from typing import NamedTuple

import numpy as np

from shelfwright.llm.ragged import Ragged, lengths_to_offsets


class Words(NamedTuple):
    """Each text's words as `codes` into a `vocabulary`, with their start and end byte offsets in the batch."""

    codes: Ragged
    vocabulary: list[bytes]
    starts: np.ndarray
    ends: np.ndarray


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.translate(table), bool)


def split_words(texts: Ragged, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of a `byte_class`, lowercasing ASCII letters."""
    lowercased = texts.values.tobytes().lower()
    in_word = byte_class_mask(lowercased, word_bytes)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = Ragged(
        np.frombuffer(lowercased, np.uint8)[in_word], lengths_to_offsets(ends - starts)
    )
    encoded = words.to_binary().dictionary_encode()
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return Words(
        codes, encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), starts, ends
    )
