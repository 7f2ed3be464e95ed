"""Jobs that process the captured listing pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import listings
from shelfwright.operators.listings import LINK_POSITION
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    CATEGORIES,
    CRAWL_RUNS,
    LISTING_PAGE_KEY,
    LISTING_PAGES,
    CATEGORY_CRAWL_KEY,
)
from shelfwright.sources.tables import (
    read_listing_pages,
    read_saved_products,
    read_table,
)


def attach_categories(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each run's configured categories with their effective search URL and cap."""
    return listings.attach_categories(
        read_table(spark, input_dir, LISTING_PAGES),
        read_table(spark, input_dir, CATEGORIES),
        read_table(spark, input_dir, CRAWL_RUNS),
        settings,
    )


def listing_links(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract every product anchor from each listing page, with its position and raw href."""
    parsed_pages = listings.parse_listing_pages(
        read_listing_pages(spark, input_dir), settings
    )
    return listings.explode_listing_links(parsed_pages).select(
        *CATEGORY_CRAWL_KEY, *LINK_POSITION, "href"
    )


def reachable_pages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the listing pages that are reachable from page 1 by following enabled next-page links."""
    parsed_pages = listings.parse_listing_pages(
        read_listing_pages(spark, input_dir), settings
    )
    return listings.mark_reachable(parsed_pages.drop("hrefs")).select(
        *LISTING_PAGE_KEY, "has_items", "has_next", "reachable"
    )


def product_links(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the canonical URL and product id for every product link in the listings."""
    links = listings.extract_listed_products(
        read_listing_pages(spark, input_dir), settings
    )
    return links.select(*CATEGORY_CRAWL_KEY, *LINK_POSITION, "url", "id")


def new_product_links(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Queue the unsaved products for each run and category, in crawl order."""
    links = listings.new_product_links(
        read_listing_pages(spark, input_dir),
        read_table(spark, input_dir, CATEGORIES),
        read_saved_products(spark, input_dir),
        settings,
    )
    return listings.rank_within_crawl(links, "queue_pos")


def listing_rank_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track how each product's rank within a category changes between consecutive appearances."""
    return listings.compute_rank_changes(
        listings.get_reachable_products(read_listing_pages(spark, input_dir), settings)
    )
