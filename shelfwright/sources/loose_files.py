"""Readers that load raw files with the schemas of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_extract, substr

from shelfwright.sources import filesystem
from shelfwright.sources.schemas import ABOUT_FILES, BRONZE_FILES, IMAGE_FILES, Table
from shelfwright.sources.sinks import CSV_EXPORT, read_csv_export


def read_collector_files(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame | None:
    """Read the bronze, about or image files in a collector's folder, or return None if there are none.

    A collector writes `<category>_bronze.csv`, `about_item/<id>.txt` and `images/<id>.jpg`. The part files of a CSV
    export, in the folder or directly below it, are also read as bronze CSV files.
    """
    if table == BRONZE_FILES and filesystem.glob_paths(spark, folder, "*.csv"):
        files = _read_binary_files(
            spark, f"{filesystem.escape_glob(folder)}/*.csv", "*.csv"
        )
        return files.union(_list_empty_files(spark, folder, "*.csv")).withColumn(
            "content", _text()
        )
    for export_dir in (folder, f"{folder}/{CSV_EXPORT}"):
        if table == BRONZE_FILES and filesystem.glob_paths(
            spark, export_dir, "category=*/part=0"
        ):
            return read_csv_export(spark, export_dir).drop("category")
    if table == ABOUT_FILES and filesystem.exists(spark, f"{folder}/about_item"):
        return (
            _read_sidecar_files(spark, f"{folder}/about_item", "txt")
            .withColumn("about", _text())
            .drop("content")
        )
    if table == IMAGE_FILES and filesystem.exists(spark, f"{folder}/images"):
        return _read_sidecar_files(spark, f"{folder}/images", "jpg")
    return None


def read_html_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Replace a capture manifest's `file_name` (relative to `folder`) with the file's `html`, or null if missing."""
    relative_path = substr(
        col("file_path"), lit(len(filesystem.qualify_path(spark, folder)) + 2)
    )
    files = _read_binary_files(spark, filesystem.escape_glob(folder), "*.{html,htm}")
    pages = files.select(relative_path.alias("file_name"), _text().alias("html"))
    return manifest.join(pages, "file_name", "left").drop("file_name")


def _read_binary_files(spark: SparkSession, path_glob: str, pattern: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(path_glob)
    )
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _list_empty_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    # Spark's readers skip zero-byte files, so get them from a directory listing.
    return (
        filesystem.list_files(spark, folder, pattern)
        .filter("n_bytes = 0")
        .select("file_path", "modified_at", lit(b""))
    )


def _read_sidecar_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    product_id = regexp_extract("file_path", rf"([^/]*)\.{extension}\z", 1).alias("id")
    pattern = f"*.{extension}"
    files = _read_binary_files(spark, filesystem.escape_glob(folder), pattern).union(
        _list_empty_files(spark, folder, pattern)
    )
    return files.select(
        "file_path", product_id, col("modified_at").alias("written_at"), "content"
    )


def _text() -> Column:
    return make_valid_utf8(col("content").cast("string"))
