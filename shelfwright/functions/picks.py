"""Declarative extractors that define what the parsing step reads from a page.

Extractors compose: `extract_all("tr", extract_struct(name=first("th"), value=first("td")))` produces an array of
structs. They return raw values only; cleaning is left to Spark expressions.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from shelfwright.functions.markup import PageBatch, concatenated_ranges
from shelfwright.functions.selectors import parse_selector


class Extractor(NamedTuple):
    """A column's `data_type` and the `read` function that computes it for given elements of a page batch."""

    data_type: DataType
    read: Callable[[PageBatch, np.ndarray], pa.Array]


# Strip each text node and concatenate with no separator: "Slim <b>Fit</b> Tee" becomes "SlimFitTee".
TEXT = Extractor(StringType(), lambda pages, elements: pages.text(elements, str.strip))
UNSTRIPPED_TEXT = Extractor(
    StringType(), lambda pages, elements: pages.text(elements, str)
)


def attribute(name: str) -> Extractor:
    """Extract an attribute's untrimmed value, or null if it is absent."""
    return Extractor(
        StringType(),
        lambda pages, elements: pa.array(
            pages.attribute(elements, name.lower()), pa.string()
        ),
    )


def first_json_key(name: str, unless: Sequence[str] = ()) -> Extractor:
    """Extract the first key of the JSON object in an attribute.

    The result is null if there is no such key or if any attribute in `unless` is non-empty. Parsing is done in
    Python because Spark's JSON functions would also accept single quotes and trailing characters.
    """

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        values = zip(
            *(
                pages.attribute(elements, attr_name.lower())
                for attr_name in (name, *unless)
            )
        )
        return pa.array(
            [
                _first_key(text) if text and not any(others) else None
                for text, *others in values
            ],
            pa.string(),
        )

    return Extractor(StringType(), read)


def exists(selector: str) -> Extractor:
    """Check whether any element matches the selector."""
    steps = parse_selector(selector)

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        _, starts, stops = pages.select(steps, elements)
        return pa.array(starts < stops)

    return Extractor(BooleanType(), read)


def first(selector: str, extractor: Extractor = TEXT) -> Extractor:
    """Apply `extractor` to the first match in document order. The result is null if nothing matches."""
    steps = parse_selector(selector)

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        matches, starts, stops = pages.select(steps, elements)
        found = starts < stops
        return extractor.read(pages, matches[starts[found]]).take(
            pa.array(np.cumsum(found) - 1, mask=~found)
        )

    return Extractor(extractor.data_type, read)


def extract_all(selector: str, extractor: Extractor = TEXT) -> Extractor:
    """Apply `extractor` to every match, in document order."""
    steps = parse_selector(selector)

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        matches, starts, stops = pages.select(steps, elements)
        offsets, positions = concatenated_ranges(starts, stops)
        return pa.ListArray.from_arrays(
            offsets, extractor.read(pages, matches[positions])
        )

    return Extractor(ArrayType(extractor.data_type), read)


def extract_struct(**fields: Extractor) -> Extractor:
    """Apply several extractors to the same element and combine the results into a struct."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [field.read(pages, elements) for field in fields.values()], list(fields)
        )

    return Extractor(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        read,
    )


def _first_key(text: str) -> str | None:
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return None
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return (
        next(iter(value)).encode(errors="replace").decode()
        if value and isinstance(value, dict)
        else None
    )
