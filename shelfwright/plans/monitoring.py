"""Jobs that monitor collector health and extraction quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import crawl_health
from shelfwright.operators.captures import union_captures, get_capture_statuses
from shelfwright.operators.listings import parse_listing_pages
from shelfwright.operators.records import assemble_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import ASSETS, CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_table,
)


def crawl_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each run's duration, page counts and longest gap between captures."""
    captures = union_captures(
        read_table(spark, input_dir, LISTING_PAGES),
        read_table(spark, input_dir, PRODUCT_PAGES),
    )
    return crawl_health.crawl_durations(
        captures, read_table(spark, input_dir, CRAWL_RUNS)
    )


def walk_endings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report pagination depth, duration and whether the last page was reached, per run and category."""
    return crawl_health.summarize_pagination(
        parse_listing_pages(read_listing_pages(spark, input_dir), settings)
    )


def download_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count image responses by day and outcome to distinguish failed downloads from invalid content."""
    return crawl_health.download_health(read_table(spark, input_dir, ASSETS))


def retry_recovery(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily recovery rate and retry count for error pages."""
    return crawl_health.retry_recovery(
        get_capture_statuses(read_product_pages(spark, input_dir), settings), settings
    )


def error_bursts(
    spark: SparkSession,
    input_dir: str,
    min_length: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find bursts of consecutive hard error pages within each run."""
    return crawl_health.error_bursts(
        get_capture_statuses(read_product_pages(spark, input_dir), settings), min_length
    )


def field_coverage(
    spark: SparkSession,
    input_dir: str,
    baseline_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each field's daily missing rate to detect layout changes that break a selector."""
    records = assemble_products(read_product_pages(spark, input_dir), settings=settings)
    return crawl_health.compute_field_coverage(records, baseline_days)
