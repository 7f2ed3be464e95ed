"""Aggregation and join helpers that tolerate data skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from shelfwright.workspace import checkpoint

# The default of `spark.sql.optimizer.windowGroupLimitThreshold`.
MAX_TOP_ROWS = 1_000

_MAX_PUSHED_VALUES = 1_000
_BLOOM_WORDS = 1 << 21
_MAX_BROADCAST_BYTES = 16 << 20


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key according to `order_by`, with any extra aggregates for the group.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    return _deduplicate_by_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)), extra_aggs
    )


def get_earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key according to `order_by`; see `get_latest_per_key`."""
    return _deduplicate_by_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by)), extra_aggs
    )


def get_top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in `rank_col`.

    Spark limits each group to `k` rows per task before the shuffle (a window group limit), for `k` up to
    `MAX_TOP_ROWS`. To number entire groups, use `GroupOrder`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. Join key types must match.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits the skewed
    partitions of `df`. Splitting requires the join to have its own shuffle on each side and no downstream reuse of
    its partitioning, which rules out the common case of a lookup just aggregated by the same keys. Adding a hash of
    the keys to the join condition forces both shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    hash_condition = xxhash64(*key_aliases) == xxhash64(*key_aliases.values())
    return df.join(
        lookup.withColumnsRenamed(key_aliases), [hash_condition, *key_conditions], how
    ).drop(*key_aliases.values())


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup and add a broadcast hint if its actual size is small. Spark's estimate scales with input."""
    lookup = checkpoint(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(lookup) if size_bytes <= _MAX_BROADCAST_BYTES else lookup


def join_wide_rows(
    narrow_df: DataFrame, wide_df: DataFrame, key: str, rows_per_task: int = 10_000
) -> DataFrame:
    """Join `narrow_df`, which is read twice, to `wide_df`, which must be unique by `key` apart from exact duplicates.

    Deduplication and the join share one shuffle. This prevents AQE skew join optimization, so keys with more than
    `rows_per_task` rows are salted.
    """
    hot_keys = count_by_key(narrow_df, [key], "n_rows").filter(
        col("n_rows") > rows_per_task
    )
    salt_counts = hot_keys.select(
        xxhash64(key), ceil(col("n_rows") / rows_per_task)
    ).collect()
    n_salts = try_element_at(
        create_map(*map(lit, chain(*salt_counts))).cast("map<bigint, bigint>"),
        xxhash64(key),
    )
    n_salts = coalesce(n_salts, lit(1))
    salted_wide_df = wide_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).dropDuplicates([key, "_salt"])
    return (
        narrow_df.withColumn("_salt", pmod(xxhash64("*"), n_salts))
        .join(salted_wide_df, [key, "_salt"])
        .drop("_salt")
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`. Both sides may be skewed."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def make_value_filter(
    allowed_values: DataFrame, column: str, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps the rows whose `column` value is in `allowed_values`.

    Small value sets use a predicate that is pushed down to the scan to skip row groups. Larger sets use a semi join,
    or `bloom_prefilter` if `exact` is false, which suits wide rows when false positives are acceptable.
    """
    values = allowed_values.select(column).take(_MAX_PUSHED_VALUES + 1)
    if len(values) <= _MAX_PUSHED_VALUES:
        is_allowed = col(column).isin([value for (value,) in values])
        return lambda df: df.filter(is_allowed)
    if exact:
        return lambda df: join_lookup(
            df, allowed_values.select(column).distinct(), [column], "left_semi"
        )
    return lambda df: bloom_prefilter(df, allowed_values, [column])


def bloom_prefilter(
    df: DataFrame, allowed_keys: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop wide rows whose key is not in `allowed_keys` on the map side, before they are parsed or shuffled.

    Builds a blocked Bloom filter, a table of at most `_BLOOM_WORDS` 64-bit words regardless of the number of keys.
    False positives are possible, so an exact join must follow. `how="left_anti"` returns the dropped rows instead.
    Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 24) % _BLOOM_WORDS
    bit_positions = [
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int") for probe in range(4)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
    bloom = allowed_keys.groupBy(word_index.alias("_bloom_word")).agg(
        bit_or(bitmask).alias("_bloom_bits")
    )
    might_contain = [
        word_index == bloom["_bloom_word"],
        bloom["_bloom_bits"].bitwiseAND(bitmask) == bitmask,
    ]
    return df.join(broadcast(bloom), might_contain, how)


def count_by_key(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key in `count_col`."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    grouped = df.groupBy(*keys).agg(row_agg.alias("_row"), *extra_aggs)
    return grouped.select(
        *["_row.*" if name == "_row" else name for name in grouped.columns]
    )
