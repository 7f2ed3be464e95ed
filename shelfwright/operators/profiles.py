"""Brand and attribute profiles per category, based on the latest product records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    inline,
    lower,
    try_divide,
)

from shelfwright.functions.details import deduplicate_by_key
from shelfwright.operators.bronze import latest_records
from shelfwright.operators.grouping import count_by_key, join_lookup, get_top_k_per_key
from shelfwright.operators.silver import type_products
from shelfwright.workspace import checkpoint


def top_brands(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top `k` lowercase brands by product count, with their product share and mean rating."""
    brand_stats = (
        type_products(latest_records(bronze, "brand", "rating"))
        .filter(col("brand") != "")
        .groupBy("category", lower("brand").alias("brand"))
        .agg(
            count("*").alias("n_products"),
            try_divide(F.sum("rating").cast("double"), count("rating")).alias(
                "mean_rating"
            ),
        )
    )
    top_brands = get_top_k_per_key(
        brand_stats, ["category"], [desc("n_products"), "brand"], k, "place"
    )
    share = (col("n_products") / col("category_size")).alias("product_share")
    with_sizes = top_brands.join(_count_products_per_category(bronze), "category")
    return with_sizes.select(
        "category", "place", "brand", "n_products", share, "mean_rating"
    )


def attribute_facets(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent values per category and attribute key, with the key's count and fill rate."""
    keys = ["category", "attr_key"]
    entries = latest_records(bronze, "details").select(
        "category", inline(deduplicate_by_key(col("details")))
    )
    counts = checkpoint(
        count_by_key(
            entries.filter(col("attr_value") != ""), [*keys, "attr_value"], "n_products"
        )
    )
    facets = counts.groupBy(*keys).agg(
        F.sum("n_products").alias("n_with_key"), count("*").alias("n_distinct")
    )
    top_values = get_top_k_per_key(
        counts, keys, [desc("n_products"), "attr_value"], k, "place"
    ).join(facets, keys)
    fill_rate = (col("n_with_key") / col("category_size")).alias("fill_rate")
    with_sizes = join_lookup(
        top_values, _count_products_per_category(bronze), ["category"]
    )
    return with_sizes.select(
        *keys,
        "place",
        "attr_value",
        "n_products",
        "n_with_key",
        "n_distinct",
        fill_rate
    )


def _count_products_per_category(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("category").agg(count_distinct("id").alias("category_size"))
