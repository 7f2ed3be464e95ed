"""Build product records from the fields and details of usable pages, and attach their images."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, inline, length, md5, size

from shelfwright.functions.details import deduplicate_by_key, last_value
from shelfwright.functions.urls import product_id
from shelfwright.operators.captures import pick_attempt
from shelfwright.operators.grouping import join_lookup, get_latest_per_key, anti_join
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import PRODUCT_FIELDS, VISIT_KEY

# Record fields used to populate the text and image stores.
SIDECAR_FIELDS = ("about", "image_url")

# Sort keys for a product's records and an image's downloads across all runs.
RECORD_ORDER = ("fetched_at", "run_id")
DOWNLOAD_ORDER = ("downloaded_at", "fetch_id")

HTTP_OK = 200


def get_usable_visits(
    product_pages: DataFrame, fields: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return visits whose selected capture is usable, with the product `id`, capture time and requested `fields`."""
    captures = pick_attempt(product_pages, fields, settings).filter("usable")
    return captures.select(
        *VISIT_KEY, product_id("url").alias("id"), "fetched_at", *fields
    )


def assemble_products(
    product_pages: DataFrame,
    side_fields: Sequence[str] = SIDECAR_FIELDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one record per visit whose selected capture is usable.

    A detail whose key matches the title, price, rating, brand or colour field overrides it. Other details stay in
    `details`, deduplicated by key. `id` and `url` are never overridden, since resuming depends on them.
    """
    visits = get_usable_visits(
        product_pages, [*PRODUCT_FIELDS, "details", *side_fields], settings
    )
    details = col("details")
    attributes = F.filter(
        deduplicate_by_key(details),
        lambda entry: ~entry["attr_key"].isin(*PRODUCT_FIELDS),
    )
    return visits.select(
        *VISIT_KEY,
        "id",
        "fetched_at",
        *[
            coalesce(last_value(details, name), name).alias(name)
            for name in PRODUCT_FIELDS
        ],
        attributes.alias("details"),
        *side_fields,
    ).withColumn("n_attributes", size("details"))


def build_attribute_map(
    product_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per usable visit and attribute key, with the key's last value and occurrence count."""
    details, key = col("details"), col("attr_key")
    visits = get_usable_visits(product_pages, ["details"], settings)
    entries = visits.select(
        *VISIT_KEY,
        details["attr_key"].alias("all_keys"),
        inline(deduplicate_by_key(details)),
    )
    return entries.select(
        *VISIT_KEY,
        "attr_key",
        "attr_value",
        (size("all_keys") - size(array_remove("all_keys", key))).alias("n_pairs"),
        key.isin(*PRODUCT_FIELDS).alias("overrides_core"),
    )


def download_succeeded() -> Column:
    """Return a predicate for HTTP 200 responses with a non-null body. The body is not validated as an image."""
    return (col("status") == HTTP_OK) & col("content").isNotNull()


def attach_images(
    records: DataFrame, assets: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add `image_ok`, plus `fetch_id` and `extra_cols` from the latest successful download of `image_url`.

    `extra_cols` are evaluated before the shuffle, so image bytes are shuffled only when requested.
    """
    downloads = assets.filter(download_succeeded() & (col("url") != "")).select(
        col("url").alias("image_url"),
        col("fetched_at").alias("downloaded_at"),
        "fetch_id",
        *extra_cols,
    )
    latest = get_latest_per_key(downloads, ["image_url"], DOWNLOAD_ORDER)
    return join_lookup(records, latest, ["image_url"], "left").withColumn(
        "image_ok", col("fetch_id").isNotNull()
    )


def find_failed_downloads(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the distinct (id, image_url) pairs that reference an image with no successful download."""
    expected_images = (
        records.filter(col("image_url") != "").select("id", "image_url").distinct()
    )
    successful_downloads = assets.filter(download_succeeded()).withColumnRenamed(
        "url", "image_url"
    )
    return anti_join(expected_images, successful_downloads, ["image_url"]).select(
        *expected_images.columns
    )


def content_summary_columns() -> list[Column]:
    """Return the `n_bytes` and `content_md5` expressions for the `content` column."""
    return [
        length("content").cast("bigint").alias("n_bytes"),
        md5("content").alias("content_md5"),
    ]
