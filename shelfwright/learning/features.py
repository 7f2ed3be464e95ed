"""Extract product features as a set of lowercase tokens, each prefixed with its source field."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    transform,
    upper,
    when,
    zip_with,
)

from shelfwright.functions.text import NOT_AVAILABLE

# Ids are hashes, so their first character gives a deterministic pseudo-random split.
_HOLDOUT_ID_PATTERN = r"\A[012]"

# Number of feature hashing buckets. Hashing bounds the model size without dropping any tokens.
N_FEATURES = 1 << 16

COMMON_TOKEN = "product"


def is_held_out() -> Column:
    """Return whether a product is in the holdout set used for model evaluation."""
    return col("id").rlike(_HOLDOUT_ID_PATTERN)


def with_tokens(
    products: DataFrame, *extra_tokens: Column, word_pairs: bool = True
) -> DataFrame:
    """Add `tokens` from `title`, `brand`, `color`, `details` and `extra_tokens`, always including `COMMON_TOKEN`."""
    casefolded = products.withColumns(
        {name: _fold_case(col(name)) for name in ("title", "brand", "color")}
    )
    # Remove the brand from the title to avoid counting it twice.
    tokenized = casefolded.withColumn(
        "words",
        _add_prefix(lit("title"), _extract_words(replace(col("title"), col("brand")))),
    )
    words = col("words")
    base_tokens = array(
        lit(COMMON_TOKEN),
        concat(lit("brand:"), "brand"),
        concat(lit("color:"), "color"),
    )
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda word, next_word: concat(word, next_word),
    )
    details = flatten(transform(coalesce("details", array()), _detail_tokens))
    tokens = concat(
        base_tokens,
        words,
        details,
        *extra_tokens,
        *([array_compact(bigrams)] if word_pairs else []),
    )
    return tokenized.withColumn("tokens", tokens).drop("words")


def about_tokens() -> Column:
    """Return the distinct tokens of the `about` column."""
    return _add_prefix(
        lit("about"), array_distinct(_extract_words(_fold_case(col("about"))))
    )


def vectorizer() -> HashingTF:
    """Return a transformer that hashes `tokens` into binary `features`, independent of catalog size."""
    return HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=N_FEATURES
    )


def _fold_case(text: Column) -> Column:
    # Uppercase first so that "Weiß" and "WEISS" normalize to the same string.
    return when(~text.rlike(rf"(?i)\A{NOT_AVAILABLE}\z"), lower(upper(text))).otherwise(
        ""
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _add_prefix(prefix: Column, words: Column) -> Column:
    return transform(words, lambda word: concat_ws(":", prefix, word))


def _detail_tokens(entry: Column) -> Column:
    key = concat_ws(":", lit("detail"), lower(entry["attr_key"]))
    return array_append(
        _add_prefix(key, _extract_words(_fold_case(entry["attr_value"]))), key
    )
