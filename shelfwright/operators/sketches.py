"""Mergeable sketches for approximate queries over very large datasets."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from shelfwright.functions.clock import utc_week
from shelfwright.operators.grouping import join_lookup
from shelfwright.sources.schemas import PRODUCT_KEY

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_QUANTILE_ACCURACY = 1_000

# Each Bloom filter block is eight 64-bit words, and a product sets one bit in each word of one block.
# At 32 products per block, this uses two bytes per product with a false positive rate of about 0.1%.
_BLOOM_WORDS = tuple(f"word_{index}" for index in range(8))
_PRODUCTS_PER_BLOCK = 32

_SKETCH_MERGE_GROUPS = 256


def build_weekly_product_sketches(product_links: DataFrame) -> DataFrame:
    """Compute the link count and a HyperLogLog `sketch` of product ids per category and UTC week."""
    return product_links.groupBy("category", utc_week("fetched_at").alias("week")).agg(
        count("*").alias("n_links"),
        hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_listed_products(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge weekly sketches to estimate distinct products per category and `period` (any expression over `week`)."""
    return sketches.groupBy("category", period.alias("period")).agg(
        F.sum("n_links").alias("n_links"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
    )


def estimate_price_quantiles(
    typed_records: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate price percentiles per category and currency, with a rank error of at most 0.1%."""
    amounts = percentile_approx(
        "amount", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    price_stats = (
        typed_records.filter(col("amount").isNotNull())
        .groupBy("category", "currency")
        .agg(count("*").alias("n_prices"), amounts.alias("approx_amount"))
    )
    quantiles = inline(arrays_zip(lit(list(percents)).alias("pct"), "approx_amount"))
    return price_stats.select("category", "currency", "n_prices", quantiles).select(
        "category", "currency", "pct", "n_prices", "approx_amount"
    )


def build_seen_filter(saved_products: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the saved (category, id) keys, with one row per non-empty block.

    Representing the filter as a table lets a plain aggregation build it, and it never has to fit on one machine.
    """
    (n_products,) = saved_products.agg(
        approx_count_distinct(xxhash64(*PRODUCT_KEY))
    ).first()
    n_blocks = lit(n_products // _PRODUCTS_PER_BLOCK + 1).cast("bigint")
    words = [bit_or(mask).alias(word) for word, mask in _bloom_bits().items()]
    return (
        saved_products.groupBy(_bloom_block(n_blocks).alias("block"))
        .agg(*words)
        .withColumn("n_blocks", n_blocks)
    )


def probe_seen_filter(products: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_seen` by probing a filter from `build_seen_filter` (no false negatives, rare false positives)."""
    first_block = bloom_filter.select("n_blocks").first()
    n_blocks = lit(first_block["n_blocks"] if first_block else 1).cast("bigint")
    probed = join_lookup(
        products.withColumn("block", _bloom_block(n_blocks)),
        bloom_filter,
        ["block"],
        "left",
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bits().items()]
    )
    return probed.select(
        *products.columns, coalesce(all_bits_set, lit(False)).alias("maybe_seen")
    )


def frequent_urls(product_pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find URLs that account for at least `min_share` of all rows. Some with over half that share may also appear.

    Each task shuffles one frequent-items sketch instead of its URLs. The sketches are merged in two stages,
    so no single task receives them all. The count error is at most `min_share` / 5 of the total row count.
    """
    n_tracked = lit(math.ceil(20 / min_share))
    n_reported = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("url"), n_tracked).alias(
        "sketch"
    )
    combined = call_function("approx_top_k_combine", col("sketch"), n_tracked).alias(
        "sketch"
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), n_reported)
    )
    partial = product_pages.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        sketch, count("*").alias("n")
    )
    # Group by a constant to handle empty input: combining zero sketches raises an error.
    merged = partial.groupBy(lit("all")).agg(combined, F.sum("n").alias("n_total"))
    url_counts = merged.select(estimates.alias("url", "approx_rows"), "n_total")
    return url_counts.filter(col("approx_rows") >= 0.75 * min_share * col("n_total"))


def _bloom_block(n_blocks: Column) -> Column:
    return pmod(xxhash64(*PRODUCT_KEY), n_blocks)


def _bloom_bits() -> dict[str, Column]:
    # A bit position within a word takes six bits, so one 64-bit hash supplies all eight positions.
    key_hash = xxhash64(lit("bits"), *PRODUCT_KEY)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_BLOOM_WORDS)
    }
