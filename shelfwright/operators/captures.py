"""Capture validation: detect error pages and select the best attempt for each visit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, octet_length, when

from shelfwright.functions.status import HARD_ERROR, OK, page_status
from shelfwright.operators.extraction import extract_product_fields
from shelfwright.operators.grouping import (
    count_by_key,
    get_latest_per_key,
    get_top_k_per_key,
)
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import PRODUCT_PAGE_KEY, VISIT_KEY

CAPTURE_KEY = ("kind", "run_id", "subject", "seq")

# Sort order for the captures of a URL across all runs.
CAPTURE_ORDER = ("fetched_at", "run_id", "attempt")


def union_captures(listing_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Union listing and product pages: `subject` is the category or URL, and `seq` the page or attempt number."""

    def to_capture_schema(
        pages: DataFrame, kind: str, subject_col: str, seq_col: str
    ) -> DataFrame:
        return pages.select(
            lit(kind), "run_id", subject_col, seq_col, "fetched_at", "html"
        ).toDF(*CAPTURE_KEY, "fetched_at", "html")

    listings = to_capture_schema(listing_pages, "listing", "category", "page_no")
    return listings.unionByName(
        to_capture_schema(product_pages, "product", "url", "attempt")
    )


def build_capture_inventory(captures: DataFrame) -> DataFrame:
    """Return one row per distinct capture, with its occurrence count and the size and MD5 hash of its HTML."""
    metadata = captures.select(
        *CAPTURE_KEY,
        "fetched_at",
        octet_length("html").cast("bigint").alias("n_bytes"),
        md5("html").alias("html_md5"),
    )
    has_content = coalesce(col("n_bytes") > 0, lit(False)).alias("has_content")
    capture_counts = count_by_key(metadata, metadata.columns, "n_copies")
    return capture_counts.select(
        *CAPTURE_KEY, "fetched_at", "n_copies", "n_bytes", "html_md5", has_content
    )


def get_capture_statuses(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace `html` with the page `status` and deduplicate, without parsing the HTML."""
    return (
        pages.withColumn("status", page_status(col("html"), settings))
        .drop("html")
        .distinct()
    )


def with_status(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each page's `status` and set `html` to null for hard errors, which are not worth parsing."""
    classified = pages.withColumn("status", page_status(col("html"), settings))
    return classified.withColumn("html", when(col("status") != HARD_ERROR, col("html")))


def validate_captures(
    product_pages: DataFrame, fields: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each capture's `html` with its `status`, a `usable` flag and the requested fields.

    A capture is usable if it is not a hard error and has a title element. Duplicates are preserved.
    """
    pages = product_pages.select(*PRODUCT_PAGE_KEY, "fetched_at", "html")
    parsed = extract_product_fields(
        with_status(pages, settings), ["has_title", *fields], settings
    )
    return parsed.withColumn(
        "usable", col("has_title") & (col("status") != HARD_ERROR)
    ).drop("has_title")


def get_usable_captures(
    product_pages: DataFrame, fields: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the requested fields of every usable capture across all attempts. Duplicates are preserved."""
    return (
        validate_captures(product_pages, fields, settings)
        .filter("usable")
        .drop("status", "usable")
    )


def get_eligible_attempts(
    captures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each visit's first capture and allowed retries, deduplicated and numbered from 1 in `try_no`."""
    return get_top_k_per_key(
        captures.distinct(), VISIT_KEY, ["attempt"], settings.max_retries + 1, "try_no"
    )


def select_best_attempt(attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Select each visit's first successful attempt, falling back to its last attempt."""
    is_ok = col("status") == OK
    try_no = col("try_no")
    return get_latest_per_key(
        attempts,
        VISIT_KEY,
        [is_ok, when(is_ok, -try_no).otherwise(try_no)],
        *extra_aggs,
    )


def pick_attempt(
    product_pages: DataFrame, fields: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best capture for each visit, with its `usable` flag and the requested fields."""
    return select_best_attempt(
        get_eligible_attempts(
            validate_captures(product_pages, fields, settings), settings
        )
    ).drop("try_no")


def count_visit_attempts(product_pages: DataFrame) -> DataFrame:
    """Return each visit's distinct attempt count and latest fetch time, without reading the HTML."""
    captures = product_pages.select(*PRODUCT_PAGE_KEY, "fetched_at").distinct()
    return captures.groupBy(*VISIT_KEY).agg(
        count("*").alias("n_attempts"), F.max("fetched_at").alias("last_fetched_at")
    )
