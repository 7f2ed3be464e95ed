"""Exact deduplication by progressive refinement, using only built-in Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from shelfwright.llm.documents import coalesce_empty
from shelfwright.operators.grouping import count_by_key, join_lookup, bloom_prefilter
from shelfwright.workspace import checkpoint

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_PREFILTER_KEYS = ("_length", "_prefix_hash")


def normalized_text() -> Column:
    """Return `text` with each run of ASCII whitespace collapsed to a single space."""
    return regexp_replace(coalesce_empty(), _IRREGULAR_SPACE, " ")


def exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_chars: int = 256
) -> DataFrame:
    """Return each row's `doc_id`, the `keep_id` and `group_size` of its duplicate group, `kept`, and `extra_cols`.

    Texts are compared after `normalized_text`, and the smallest doc_id in each group is kept. Rows are grouped by
    length, and rows of equal length by the hash of their first `prefix_chars` characters. Only rows that still
    collide are re-read to compute the SHA-256 of the full text. No text is shuffled, and every grouping uses partial
    aggregation.

    Null text is treated as empty. Repeated rows each count toward `group_size` and get the same result. Rows with a
    null doc_id also count but are never kept. Other columns are ignored, and empty input gives an empty result.
    """
    extra_names = docs.select(*extra_cols).columns
    texts = docs.select(
        col("doc_id").cast("bigint"), normalized_text().alias("_text"), *extra_cols
    ).withColumns(
        {
            "_length": octet_length("_text"),
            "_prefix_hash": xxhash64(substring("_text", 1, prefix_chars)),
        }
    )
    signatures = checkpoint(texts.drop("_text"))
    same_length = join_lookup(
        signatures.select(*_PREFILTER_KEYS),
        _find_duplicate_keys(signatures, "_length"),
        ["_length"],
    )
    duplicate_keys = checkpoint(_find_duplicate_keys(same_length, *_PREFILTER_KEYS))

    unique_docs = join_lookup(signatures, duplicate_keys, _PREFILTER_KEYS, "left_anti")
    unique_docs = unique_docs.select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
        *extra_names
    )

    candidates = bloom_prefilter(
        texts,
        join_lookup(signatures, duplicate_keys, _PREFILTER_KEYS, "left_semi"),
        ["doc_id"],
    )
    hashed = candidates.withColumn("_full_hash", unhex(sha2("_text", 256))).drop(
        "_text"
    )
    hashed = join_lookup(
        checkpoint(hashed), duplicate_keys, _PREFILTER_KEYS, "left_semi"
    )
    groups = hashed.groupBy("_full_hash").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = join_lookup(hashed, groups, ["_full_hash"]).select(*unique_docs.columns)

    is_kept = coalesce(col("doc_id") == col("keep_id"), lit(False))
    return unique_docs.union(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), *extra_names
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return count_by_key(df, keys, "n_rows").filter("n_rows > 1").drop("n_rows")
