"""Storage for saved products: bronze records, plus one about text and one image per product id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64
from pyspark.sql.types import StructType

from shelfwright.operators.grouping import join_wide_rows, make_value_filter, anti_join
from shelfwright.operators.records import DOWNLOAD_ORDER, RECORD_ORDER, attach_images
from shelfwright.sources import filesystem
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.parquet import bloom_filter_options
from shelfwright.sources.schemas import (
    ABOUT_FILES,
    BRONZE_PRODUCTS,
    CATEGORIES,
    IMAGE_FILES,
    PRODUCT_KEY,
    Table,
)
from shelfwright.sources.sinks import (
    partitioned_writer,
    small_partition_writer,
    read_partitioned,
    replace_table,
)
from shelfwright.workspace import checkpoint

_WRITE_COLUMNS = (
    "written_at timestamp, taken_from string, run_id bigint, file_path string"
)
_RECORD_COLUMNS = f"{BRONZE_PRODUCTS.columns}, run_id bigint, page_no int, link_pos int, image_url string"


@dataclass(frozen=True)
class CatalogStore:
    """The bronze, text and image tables in an output folder, usable as input to the reports, models and publishing."""

    spark: SparkSession
    folder: str

    @property
    def about_texts(self) -> KeyedTable:
        """The text store, keyed by product id."""
        columns = f"id string, about string, {_WRITE_COLUMNS}"
        return KeyedTable(self.spark, f"{self.folder}/about_texts", columns, ["id"])

    @property
    def images(self) -> KeyedTable:
        """The image store, keyed by product id."""
        columns = f"id string, content binary, {_WRITE_COLUMNS}, downloaded_at timestamp, fetch_id bigint"
        return KeyedTable(self.spark, f"{self.folder}/images", columns, ["id"])

    def records(self) -> DataFrame:
        """Read the stored bronze records, each with its source run and listing position."""
        return read_partitioned(
            self.spark, BRONZE_PRODUCTS.path(self.folder), _RECORD_COLUMNS
        )

    def as_files(self, table: Table) -> DataFrame | None:
        """Read the text or image store with the schema of the given file table, or return None if no such store exists."""
        stores = {
            ABOUT_FILES: (self.about_texts, ".txt", "about"),
            IMAGE_FILES: (self.images, ".jpg", "content"),
        }
        if table not in stores or not stores[table][0].exists():
            return None
        store, extension, content_col = stores[table]
        path = coalesce(
            "file_path", concat(lit(f"{store.path}/"), "id", lit(extension))
        )
        return store.read().select(
            path.alias("file_path"), "id", "written_at", content_col
        )

    def keep_categories(self, categories: DataFrame) -> None:
        """Store the category configuration that products are saved under, since downstream jobs need it."""
        replace_table(categories, CATEGORIES.path(self.folder))

    def seen_with(self, other_bronze: DataFrame) -> DataFrame:
        """Return the union of the (category, id) keys in this store and in another bronze table."""
        return other_bronze.select(*PRODUCT_KEY).union(
            self.records().select(*PRODUCT_KEY)
        )

    def save(
        self, products: DataFrame, assets: DataFrame, partition_by_run: bool = False
    ) -> None:
        """Save products new to bronze. Records are written last, so none is visible without its text and image."""
        self.write_about_texts(products)
        self.write_images(products, assets)
        metadata_cols = {
            "record_id": xxhash64("run_id", "category", "id"),
            "saved_at": col("fetched_at"),
        }
        self.append_records(products.withColumns(metadata_cols), partition_by_run)

    def append_records(
        self, records: DataFrame, partition_by_run: bool = False
    ) -> None:
        """Append to bronze by category and run. Missing columns are null; an existing table keeps its partitioning."""
        path = BRONZE_PRODUCTS.path(self.folder)
        if category_folders := filesystem.glob_paths(self.spark, path, "category=*"):
            partition_by_run = bool(
                filesystem.glob_paths(self.spark, category_folders[0], "run_id=*")
            )
        df = records.to(StructType.fromDDL(_RECORD_COLUMNS))
        if partition_by_run:
            writer = small_partition_writer(
                df, ["category", "run_id"], sort_by=["page_no", "link_pos", "record_id"]
            )
        else:
            writer = partitioned_writer(
                df, ["category"], sort_by=["run_id", "page_no", "link_pos"]
            )
        writer.options(**bloom_filter_options("id")).mode("append").parquet(path)

    def not_yet_copied(self, other_bronze: DataFrame) -> DataFrame:
        """Return the distinct records of another bronze table that are not yet in this store."""
        return anti_join(
            other_bronze.distinct(), self.records(), ["record_id", *PRODUCT_KEY]
        )

    def write_about_texts(self, records: DataFrame) -> None:
        """Upsert the about texts of product records, including empty texts."""
        self.about_texts.upsert(_with_capture_metadata(records), _write_order())

    def write_images(self, records: DataFrame, assets: DataFrame) -> None:
        """Upsert the images of product records using downloads from any run. A failed download keeps the older image.

        The latest response for each id is selected on narrow rows, so image bytes are shuffled only once.
        """
        image_refs = records.filter(col("image_url") != "").select(
            "id", "image_url", *RECORD_ORDER
        )
        responses = assets.transform(
            make_value_filter(
                image_refs.withColumnRenamed("image_url", "url"), "url", exact=False
            )
        )
        downloaded = _with_capture_metadata(
            attach_images(image_refs, responses).filter("image_ok")
        )
        updates = checkpoint(
            self.images.newer(downloaded, _write_order(*DOWNLOAD_ORDER)).drop("content")
        )
        payloads = assets.transform(
            make_value_filter(updates, "fetch_id", exact=False)
        ).select("fetch_id", "content")
        self.images.put(join_wide_rows(updates, payloads, "fetch_id"))

    def load_about_files(self, about_files: DataFrame) -> None:
        """Upsert the readable text files that collectors wrote."""
        self.about_texts.upsert(
            _with_file_metadata(about_files, "about"), _write_order()
        )

    def load_image_files(self, image_files: DataFrame) -> None:
        """Upsert the readable image files that collectors wrote."""
        self.images.upsert(
            _with_file_metadata(image_files, "content"), _write_order(*DOWNLOAD_ORDER)
        )


def _write_order(*tiebreakers: str) -> list[Column | str]:
    # On equal timestamps, prefer a capture over a file, then the later run or the greater path.
    return [
        "written_at",
        (col("taken_from") == "capture").alias("is_capture"),
        "run_id",
        "file_path",
        *tiebreakers,
    ]


def _with_capture_metadata(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"written_at": col("fetched_at"), "taken_from": lit("capture")}
    )


def _with_file_metadata(files: DataFrame, content_col: str) -> DataFrame:
    return files.filter(col(content_col).isNotNull()).withColumn(
        "taken_from", lit("file")
    )
