"""Small synthetic corpora. All generated text consists of random syllables."""

import random
from itertools import product

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_WORDS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product(["ta", "re", "mi", "sho", "ün", "él", "ko"], repeat=size)
]

# Each text is an edge case for at least one operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "É É é",
    "a\0b",
    "漢字 😀 😀",
    "ab" * 20_000,
    "one  two\n\nthree   four\x1f",
]


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def documents(spark, rows, *conflicting_cols):
    """Create a (doc_id, text) DataFrame, plus dummy columns whose names collide with those an operator uses."""
    extra_columns = "".join(f", {name} string" for name in conflicting_cols)
    return spark.createDataFrame(
        [(*row, *["junk"] * len(conflicting_cols)) for row in rows],
        DOCUMENTS_SCHEMA + extra_columns,
    )
