"""Jobs that analyze the product assortment: prices, brands and attributes."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import prices, profiles
from shelfwright.operators.captures import get_usable_captures
from shelfwright.operators.listings import extract_listed_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import BRONZE_PRODUCTS
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_table,
)


def price_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each URL's price history as consecutive validity intervals (SCD Type 2)."""
    return prices.price_history(
        get_usable_captures(read_product_pages(spark, input_dir), ["price"], settings)
    )


def listing_prices_as_of(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each listing link to the latest price on its product page as of the listing's capture time."""
    links = extract_listed_products(read_listing_pages(spark, input_dir), settings)
    return prices.join_prices_as_of(
        links,
        get_usable_captures(read_product_pages(spark, input_dir), ["price"], settings),
    )


def misread_prices(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the captured prices that silver would misparse or drop, with the actual amount shown on the page."""
    return prices.find_misparsed_prices(read_product_pages(spark, input_dir), settings)


def category_price_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up current prices and ratings by currency, category and brand, with exact medians."""
    return prices.build_price_rollup(read_table(spark, input_dir, BRONZE_PRODUCTS))


def price_outliers(spark: SparkSession, input_dir: str, factor: int = 10) -> DataFrame:
    """Flag outliers relative to the category's median price, such as prices with a missing decimal point."""
    return prices.price_outliers(read_table(spark, input_dir, BRONZE_PRODUCTS), factor)


def top_brands(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """List each category's top `k` brands by product count, with their product share and mean rating."""
    return profiles.top_brands(read_table(spark, input_dir, BRONZE_PRODUCTS), k)


def attribute_facets(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Profile each category's attributes: the fill rate and `k` most frequent values of each key."""
    return profiles.attribute_facets(read_table(spark, input_dir, BRONZE_PRODUCTS), k)
