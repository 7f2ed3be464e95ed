"""Entity resolution jobs that link product ids to each other and to the shop's own items."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import identity
from shelfwright.operators.listings import extract_listed_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import BRONZE_PRODUCTS, IMAGE_FILES
from shelfwright.sources.tables import read_listing_pages, read_table


def collapsed_urls(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find URLs where truncation at "/ref" makes different products collide, and count the products lost."""
    return identity.collapsed_urls(
        extract_listed_products(read_listing_pages(spark, input_dir), settings)
    )


def item_aliases(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map an item's ids from different slugs, hosts and query strings to one canonical id."""
    listed_urls = extract_listed_products(
        read_listing_pages(spark, input_dir), settings
    ).select("url")
    return identity.find_item_aliases(
        listed_urls.union(read_table(spark, input_dir, BRONZE_PRODUCTS).select("url"))
    )


def product_families(
    spark: SparkSession, input_dir: str, max_ids_per_photo: int = 10
) -> DataFrame:
    """Group ids into families of aliases and variants, connected by a shared item code or photo."""
    bronze = read_table(spark, input_dir, BRONZE_PRODUCTS)
    image_files = read_table(spark, input_dir, IMAGE_FILES)
    return identity.product_families(bronze, image_files, max_ids_per_photo)


def category_overlap(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the listed products shared by each pair of categories. These products are fetched and saved twice."""
    return identity.compute_category_overlap(
        extract_listed_products(read_listing_pages(spark, input_dir), settings)
    )
