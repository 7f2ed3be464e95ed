"""Compute expected rows for jobs with exact results, using DuckDB SQL where available and brute force otherwise."""

from pathlib import Path

import duckdb

from shelfwright.jobs import JOBS
from shelfwright.plans import (
    assortment_sql,
    bronze_sql,
    listings_sql,
    monitoring_sql,
    pages_sql,
    side_files_sql,
    silver_sql,
)
from shelfwright.streaming import captures_sql
from tests.support.brute_force import BruteForce, brute_force
from tests.support.tables import SCHEMAS

STATEMENTS = {
    "attach_categories": listings_sql.ATTACH_CATEGORIES,
    "read_pages": pages_sql.READ_PAGES,
    "page_status": pages_sql.PAGE_STATUS,
    "preview_bronze": bronze_sql.PREVIEW_BRONZE,
    "widen_attributes": bronze_sql.WIDEN_ATTRIBUTES,
    "validate_bronze": bronze_sql.VALIDATE_BRONZE,
    "compact_bronze": bronze_sql.COMPACT_BRONZE,
    "export_bronze_csv": bronze_sql.EXPORT_BRONZE_CSV,
    "type_products": silver_sql.TYPE_PRODUCTS,
    "publish_catalog": silver_sql.PUBLISH_CATALOG,
    "side_file_audit": side_files_sql.SIDE_FILE_AUDIT,
    "image_format_audit": side_files_sql.IMAGE_FORMAT_AUDIT,
    "shared_images": side_files_sql.SHARED_IMAGES,
    "stream_page_health": captures_sql.STREAM_PAGE_HEALTH,
    "crawl_durations": monitoring_sql.CRAWL_DURATIONS,
    "download_health": monitoring_sql.DOWNLOAD_HEALTH,
    "retry_recovery": monitoring_sql.RETRY_RECOVERY,
    "error_bursts": monitoring_sql.ERROR_BURSTS,
    "category_price_rollup": assortment_sql.CATEGORY_PRICE_ROLLUP,
    "price_outliers": assortment_sql.PRICE_OUTLIERS,
    "top_brands": assortment_sql.TOP_BRANDS,
    "attribute_facets": assortment_sql.ATTRIBUTE_FACETS,
}
EXACT_JOBS = [name for name in JOBS if name in STATEMENTS or hasattr(BruteForce, name)]


def compute_expected_rows(job_name, folder):
    if job_name not in STATEMENTS:
        return list(getattr(brute_force(folder), job_name)())
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(STATEMENTS[job_name]).fetchall()
