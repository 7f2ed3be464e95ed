"""Tokenization with the `tokenizers` library, cached so that each worker encodes each distinct word only once."""

import os
import re
import string
from array import array
from collections.abc import Callable
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwright.llm.ragged import ID_TYPE, Ragged, lengths_to_offsets
from shelfwright.llm.string_table import StringTable
from shelfwright.llm.words import byte_class, byte_class_mask
from shelfwright.llm.workers import cache_per_worker

_CACHED_FRAGMENTS = 1 << 21
_CACHED_IDS = 1 << 24

# Latin and Cyrillic letters, except the dotted capital I, whose lowercase form ends in a combining mark.
_ALPHABET = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-įı-ȿЀ-ѿ]", "".join(map(chr, range(0x500))))
)
# Matches a single UTF-8 word in that alphabet, with an optional leading space.
_PLAIN_WORD = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|\xC4[\x80-\xAF\xB1-\xBF]|[\xC5-\xC8\xD0\xD1][\x80-\xBF])+\z"
_GET_TOKEN_ID = attrgetter("id")
_VISIBLE_ASCII = byte_class(rb"[!-~]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_PROBE_TEXT = (
    "It's  a café, (camelCase).\nNo. 1234: \n\n x!!\n« Ωs » Éжß a"
    + "b".join(string.punctuation)
    + " "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[Ragged], Ragged]:
    """Return a function that tasks call to encode texts as token ids, appending `end_id` to each text.

    The vocabulary file is broadcast, so executors do not need a local copy.
    """
    get_encoder = cache_per_worker(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), CachingEncoder
    )

    def encode(texts: Ragged) -> Ragged:
        ids = get_encoder().encode(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    return encode


class CachingEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split into fragments at the tokenizer's own word boundaries: before whitespace that follows a word, after
    a single line feed, and between a letter and punctuation. An uncached fragment that is a single plain word is
    normalized through a per-character lookup table and passed directly to the tokenizer's model. If these fast paths
    give different ids on a probe text, whole texts are encoded instead. Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._punctuation = bytes(
            chr(byte) in set(string.punctuation).difference(*added_tokens)
            for byte in range(256)
        )
        normalized_chars = [
            self._normalized(chr(code) + "a")[:-1].encode()
            for code in range(ord(max(_ALPHABET)) + 1)
        ]
        self._spellings = Ragged.of_bytes(pa.array(normalized_chars))
        self._is_letter = np.zeros(1 << 16, bool)
        self._is_letter[[int.from_bytes(letter.encode()) for letter in _ALPHABET]] = (
            True
        )
        self._takes_shortcuts = True
        self._forget(0)
        probe = " ".join([*added_tokens, _PROBE_TEXT])
        probe_ids = self.encode(
            Ragged.of_bytes(pa.array([probe.encode()]))
        ).values.tolist()
        self._takes_shortcuts = (
            probe_ids == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )
        self._forget(0)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        boundaries = (
            self._cuts(texts) if self._takes_shortcuts else np.unique(texts.offsets)
        )
        if (
            self._fragments.size + len(boundaries) > self._fragments.capacity
            or len(self._ids) > _CACHED_IDS
        ):
            self._forget(max(_CACHED_FRAGMENTS, len(boundaries)))
        fragments = Ragged(texts.values, boundaries)
        cache_indices, new_rows = self._fragments.number(fragments)
        self._learn(fragments.take(new_rows).to_binary())
        ids = Ragged(
            np.frombuffer(self._ids, ID_TYPE), np.frombuffer(self._offsets, np.int64)
        ).take(cache_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        data = texts.values.tobytes()
        is_visible = byte_class_mask(data, _VISIBLE_ASCII).copy()
        is_line_feed = texts.values == 10
        is_letter_end = byte_class_mask(data, _ASCII_LETTER).copy()
        lead_pos = np.flatnonzero(texts.values[:-1] >= 0xC0)
        lead_pos = lead_pos[
            self._is_letter[
                texts.values[lead_pos].astype(np.intp) << 8 | texts.values[lead_pos + 1]
            ]
        ]
        is_visible[lead_pos] = is_visible[lead_pos + 1] = is_letter_end[
            lead_pos + 1
        ] = True
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (is_line_feed | (texts.values == 32))[1:]
        is_boundary[1:-1] |= is_boundary[:-2] & is_line_feed[:-1] & is_visible[1:]
        is_boundary[1:-1] |= (
            is_letter_end[:-1] & byte_class_mask(data, self._punctuation)[1:]
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, fragments: pa.Array) -> None:
        plain_mask = (
            np.asarray(pc.match_substring_regex(fragments, _PLAIN_WORD))
            & self._takes_shortcuts
        )
        words = iter(self._respelled(Ragged.of_bytes(fragments.filter(plain_mask))))
        others = (
            fragment.decode(errors="replace")
            for fragment in fragments.filter(~plain_mask).to_pylist()
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = self._ids
        for is_plain in plain_mask.tolist():
            ids.extend(
                map(_GET_TOKEN_ID, tokenize(next(words)))
                if is_plain
                else encode(next(others), add_special_tokens=False).ids
            )
            self._offsets.append(len(ids))

    def _respelled(self, words: Ragged) -> np.ndarray:
        normalized = self._spellings.take(
            np.frombuffer(words.values.tobytes().decode().encode("utf-16-le"), "<u2")
        )
        char_offsets = lengths_to_offsets(words.values & 0xC0 != 0x80)[words.offsets]
        return np.asarray(
            Ragged(normalized.values, normalized.offsets[char_offsets])
            .to_binary()
            .cast(pa.string())
        )

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _forget(self, capacity: int) -> None:
        self._fragments, self._ids, self._offsets = (
            StringTable(capacity),
            array("I"),
            array("q", [0]),
        )
