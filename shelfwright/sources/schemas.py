"""The declared schema of every table that the jobs read."""

from typing import NamedTuple

# A detail attribute overrides the product field of the same name. The core fields come first in every bronze record.
PRODUCT_FIELDS = ("title", "price", "rating", "brand", "color")
CORE_FIELDS = ("id", "url", *PRODUCT_FIELDS)

# A product is saved once per category. A category crawl is one run's pass through one category's listing, and a
# visit is one run's attempts to fetch one product URL. Rows with the same page key are exact duplicates.
PRODUCT_KEY = ("category", "id")
CATEGORY_CRAWL_KEY = ("run_id", "category")
SAVE_KEY = (*CATEGORY_CRAWL_KEY, "id")
VISIT_KEY = ("run_id", "url")
LISTING_PAGE_KEY = (*CATEGORY_CRAWL_KEY, "page_no")
PRODUCT_PAGE_KEY = (*VISIT_KEY, "attempt")

# Appended to the category to form a bronze CSV file name.
FILE_SUFFIX = "_bronze.csv"


class Table(NamedTuple):
    """A Parquet file or folder named `<name>.parquet`, with its schema as a DDL string."""

    name: str
    columns: str

    def path(self, folder: str) -> str:
        """Return the table's path under `folder`."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"


CATEGORIES = Table("categories", "category string, category_pos int, node_id string")
CRAWL_RUNS = Table(
    "crawl_runs",
    "run_id bigint, started_at timestamp, collector string, max_per_category string, base_search_url string",
)
LISTING_PAGES = Table(
    "listing_pages",
    "run_id bigint, category string, page_no int, fetched_at timestamp, html string",
)
PRODUCT_PAGES = Table(
    "product_pages",
    "run_id bigint, url string, attempt int, fetched_at timestamp, html string",
)
ASSETS = Table(
    "assets",
    "fetch_id bigint, run_id bigint, url string, fetched_at timestamp, status int, content binary",
)
BRONZE_PRODUCTS = Table(
    "bronze_products",
    "record_id bigint, saved_at timestamp, category string, id string, url string, title string, price string, "
    "rating string, brand string, color string, details array<struct<attr_key: string, attr_value: string>>",
)
BRONZE_FILES = Table(
    "bronze_files", "file_path string, modified_at timestamp, content string"
)
ABOUT_FILES = Table(
    "about_files", "file_path string, id string, written_at timestamp, about string"
)
IMAGE_FILES = Table(
    "image_files", "file_path string, id string, written_at timestamp, content binary"
)
OTHER_SITE_PAGES = Table("pages", "page_id bigint, html string")

SILVER_COLUMNS = (
    "category string, id string, url string, title string, amount decimal(12,2), currency string, "
    "rating decimal(2,1), brand string, color string"
)
