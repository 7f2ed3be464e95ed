"""Jobs that validate captured pages and extract products from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from shelfwright.operators import captures, extraction, records
from shelfwright.operators.captures import CAPTURE_KEY
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    ASSETS,
    LISTING_PAGES,
    OTHER_SITE_PAGES,
    PRODUCT_FIELDS,
    PRODUCT_PAGE_KEY,
    PRODUCT_PAGES,
    VISIT_KEY,
)
from shelfwright.sources.sinks import replace_table
from shelfwright.sources.tables import (
    read_for_parsing,
    read_listing_pages,
    read_product_pages,
    read_table,
)
from shelfwright.workspace import checkpoint, output_folder


def read_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an inventory of all captures and write the keys of those without content to `empty_captures`."""
    pages = captures.union_captures(
        read_table(spark, input_dir, LISTING_PAGES),
        read_table(spark, input_dir, PRODUCT_PAGES),
    )
    inventory = checkpoint(captures.build_capture_inventory(pages))
    empty_captures = inventory.filter(~col("has_content")).select(*CAPTURE_KEY)
    replace_table(empty_captures, f"{output_folder(spark, output_dir)}/empty_captures")
    return inventory


def page_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every captured page as `ok`, `soft_error` or `hard_error`."""
    return captures.get_capture_statuses(_read_all_pages(spark, input_dir), settings)


def flag_interstitials(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag captures that contain the shop's continue-shopping button."""
    return extraction.flag_interstitials(
        _read_all_pages(spark, input_dir), settings
    ).distinct()


def pick_attempt(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select one capture per product page and run, and flag whether it is usable."""
    selected = captures.pick_attempt(
        read_product_pages(spark, input_dir), settings=settings
    )
    counts = captures.count_visit_attempts(read_table(spark, input_dir, PRODUCT_PAGES))
    return selected.join(counts, list(VISIT_KEY)).select(
        *PRODUCT_PAGE_KEY, "fetched_at", "status", "n_attempts", "usable"
    )


def product_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the title, price, rating, brand and colour of every captured product page."""
    return _extract_capture_fields(spark, input_dir, PRODUCT_FIELDS, settings)


def product_details(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the label-value pairs of every captured product page, with each label's attribute key."""
    return extraction.explode_detail_pairs(
        _extract_capture_fields(spark, input_dir, ["detail_pairs"], settings)
    )


def product_about(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the description bullets of every captured product page and report how the list was located."""
    bullets = col("about_list.bullets")
    return _extract_capture_fields(spark, input_dir, ["about_list"], settings).select(
        *PRODUCT_PAGE_KEY,
        "about_list.found_by",
        size(bullets).alias("n_bullets"),
        array_join(bullets, "\n").alias("about"),
    )


def product_image_url(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the main image URL of every captured product page."""
    return _extract_capture_fields(spark, input_dir, ["image_url"], settings)


def attribute_map(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the detail pairs of each usable product page to one value per attribute key."""
    return records.build_attribute_map(read_product_pages(spark, input_dir), settings)


def assemble_products(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a product record from every usable product page, with details overriding fields of the same name."""
    products = records.assemble_products(
        read_product_pages(spark, input_dir), settings=settings
    )
    return products.select(
        *VISIT_KEY,
        "id",
        "fetched_at",
        *PRODUCT_FIELDS,
        "n_attributes",
        *records.SIDECAR_FIELDS,
    )


def attach_images(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each product record to its latest successful image download, keeping unmatched records."""
    products = records.get_usable_visits(
        read_product_pages(spark, input_dir), ["image_url"], settings
    )
    joined = records.attach_images(
        products,
        read_table(spark, input_dir, ASSETS),
        *records.content_summary_columns(),
    )
    return joined.select(
        *VISIT_KEY, "id", "image_url", "image_ok", "fetch_id", "n_bytes", "content_md5"
    )


def extract_with_selectors(
    spark: SparkSession,
    input_dir: str,
    title: str = "title",
    heading: str = "article h1",
    links: str = "nav a",
) -> DataFrame:
    """Extract a title, a heading and links from another site's `pages` table using custom CSS selectors."""
    return extraction.extract_with_selectors(
        read_for_parsing(spark, input_dir, OTHER_SITE_PAGES), title, heading, links
    )


def _read_all_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    pages = captures.union_captures(
        read_listing_pages(spark, input_dir), read_product_pages(spark, input_dir)
    )
    return pages.drop("fetched_at")


def _extract_capture_fields(
    spark: SparkSession, input_dir: str, fields: Sequence[str], settings: Settings
) -> DataFrame:
    pages = read_product_pages(spark, input_dir).select(*PRODUCT_PAGE_KEY, "html")
    return extraction.extract_product_fields(pages, fields, settings).distinct()
