"""Jobs for the sidecar files (about texts and images) stored alongside bronze."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import records, side_files
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    ABOUT_FILES,
    ASSETS,
    BRONZE_PRODUCTS,
    IMAGE_FILES,
)
from shelfwright.sources.sinks import replace_table
from shelfwright.sources.stores import CatalogStore
from shelfwright.sources.tables import read_product_pages, read_table
from shelfwright.workspace import checkpoint, output_folder


def write_about_texts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load existing text files into the `about_texts` table, upsert the captured texts, and return the table."""
    store = CatalogStore(spark, output_folder(spark, output_dir))
    visits = records.get_usable_visits(
        read_product_pages(spark, input_dir), ["about"], settings
    )
    store.load_about_files(read_table(spark, input_dir, ABOUT_FILES, required=False))
    store.write_about_texts(visits)
    return store.about_texts.read("about", "written_at", "taken_from")


def write_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load existing image files into the `images` table, upsert the downloads, and return stored image metadata.

    Products whose download failed keep their previous image and are listed in `failed_downloads`.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir))
    assets = read_table(spark, input_dir, ASSETS)
    visits = checkpoint(
        records.get_usable_visits(
            read_product_pages(spark, input_dir), ["image_url"], settings
        )
    )
    store.load_image_files(read_table(spark, input_dir, IMAGE_FILES, required=False))
    store.write_images(visits, assets)
    failed_downloads = records.find_failed_downloads(visits, assets)
    replace_table(failed_downloads, f"{store.folder}/failed_downloads")
    return store.images.read(
        *records.content_summary_columns(), "written_at", "taken_from"
    )


def side_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find records with a missing text or image, and orphaned files left by interrupted runs."""
    return side_files.side_file_audit(
        read_table(spark, input_dir, BRONZE_PRODUCTS),
        read_table(spark, input_dir, ABOUT_FILES),
        read_table(spark, input_dir, IMAGE_FILES),
    )


def image_format_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the actual format of each image file, since collectors save any successful response as .jpg."""
    return side_files.image_format_audit(read_table(spark, input_dir, IMAGE_FILES))


def shared_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find images duplicated across product ids, such as placeholders, and report the storage the duplicates use."""
    return side_files.shared_images(
        read_table(spark, input_dir, IMAGE_FILES),
        read_table(spark, input_dir, BRONZE_PRODUCTS),
    )
