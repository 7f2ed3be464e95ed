"""Jobs that compute approximate results from sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwright.operators import sketches
from shelfwright.operators.listings import extract_listed_products
from shelfwright.operators.silver import type_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import BRONZE_PRODUCTS, PRODUCT_KEY, PRODUCT_PAGES
from shelfwright.sources.sinks import replace_table
from shelfwright.sources.tables import (
    read_listing_pages,
    read_saved_products,
    read_table,
)
from shelfwright.workspace import output_folder


def approx_listed_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each category's distinct products per week and overall, from sketches stored in `weekly_sketches`."""
    weekly_sketches = sketches.build_weekly_product_sketches(
        extract_listed_products(read_listing_pages(spark, input_dir), settings)
    )
    stored_sketches = replace_table(
        weekly_sketches, f"{output_folder(spark, output_dir)}/weekly_sketches"
    )
    weekly_estimates = sketches.estimate_listed_products(
        stored_sketches, col("week").cast("string")
    )
    return weekly_estimates.unionByName(
        sketches.estimate_listed_products(stored_sketches, lit("all"))
    )


def approx_price_quantiles(
    spark: SparkSession,
    input_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate the price distribution of each category and currency over all saved records."""
    records = (
        read_table(spark, input_dir, BRONZE_PRODUCTS)
        .select("record_id", "category", "price")
        .distinct()
    )
    return sketches.estimate_price_quantiles(type_products(records), percents)


def approx_seen_filter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a Bloom filter of the saved products to `seen_filter`, and probe it with the listed products."""
    listed_products = (
        extract_listed_products(read_listing_pages(spark, input_dir), settings)
        .select(*PRODUCT_KEY)
        .distinct()
    )
    bloom_filter = sketches.build_seen_filter(read_saved_products(spark, input_dir))
    return sketches.probe_seen_filter(
        listed_products,
        replace_table(bloom_filter, f"{output_folder(spark, output_dir)}/seen_filter"),
    )


def frequent_urls(
    spark: SparkSession, input_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter URLs that account for a large share of all product captures."""
    return sketches.frequent_urls(
        read_table(spark, input_dir, PRODUCT_PAGES), min_share
    )
