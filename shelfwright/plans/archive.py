"""Jobs that process the archive of bronze CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size, transform, xxhash64

from shelfwright.learning import detail_keys
from shelfwright.operators import bronze_csv
from shelfwright.operators.bronze_csv import RECORD_KEY
from shelfwright.operators.listings import filter_by_categories
from shelfwright.sources import sinks
from shelfwright.sources.schemas import (
    BRONZE_FILES,
    BRONZE_PRODUCTS,
    CATEGORIES,
    CORE_FIELDS,
    PRODUCT_KEY,
)
from shelfwright.sources.stores import CatalogStore
from shelfwright.sources.tables import read_saved_products, read_table
from shelfwright.workspace import output_folder

DEFAULT_DETAIL_NAMES = (
    "fabric_type",
    "care_instructions",
    "origin",
    "closure_type",
    "collar_style",
    "rise_style",
)


def read_bronze_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the core fields of every CSV record, flag ragged rows, and report rejected files in `unaccepted_files`."""
    files = read_table(spark, input_dir, BRONZE_FILES)
    sinks.replace_table(
        bronze_csv.get_rejected_files(files),
        f"{output_folder(spark, output_dir)}/unaccepted_files",
    )
    return bronze_csv.csv_records(files).select(
        *RECORD_KEY, "category", *CORE_FIELDS, "n_fields", "ragged"
    )


def infer_bronze_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its values to show where schema inference would be unstable."""
    return bronze_csv.infer_types(read_table(spark, input_dir, BRONZE_FILES))


def bronze_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit every CSV file for an invalid header, ragged rows and schema drift within its category."""
    return bronze_csv.detect_schema_drift(read_table(spark, input_dir, BRONZE_FILES))


def read_seen_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the products already saved in bronze or CSV for each configured category. Both sources are optional."""
    records = bronze_csv.csv_records(
        read_table(spark, input_dir, BRONZE_FILES, required=False)
    )
    seen_ids = bronze_csv.get_seen_ids(read_saved_products(spark, input_dir), records)
    return filter_by_categories(seen_ids, read_table(spark, input_dir, CATEGORIES))


def union_categories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = DEFAULT_DETAIL_NAMES,
) -> DataFrame:
    """Union CSV files with different headers into `combined_records`, aligning details by name.

    The stored table keeps all details in a map column. The result exposes those in `names` as columns.
    """
    combined = bronze_csv.union_category_files(
        read_table(spark, input_dir, BRONZE_FILES)
    )
    stored = sinks.replace_table(
        combined, f"{output_folder(spark, output_dir)}/combined_records"
    )
    detail_cols = bronze_csv.build_detail_columns(stored, names)
    return stored.select(
        *RECORD_KEY,
        *PRODUCT_KEY,
        "title",
        "ragged",
        *detail_cols,
        size("details").alias("n_details"),
    )


def import_bronze_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bronze table containing the existing records plus any new products from the CSV files.

    Malformed records go to `rejected_records`. Only records missing from the output are appended, so reruns are safe.
    Returns the outcome of every CSV record.
    """
    records = bronze_csv.csv_records(read_table(spark, input_dir, BRONZE_FILES))
    return _import_records(records, input_dir, output_dir).select(
        *RECORD_KEY, *PRODUCT_KEY, "outcome"
    )


def realign_bronze_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import CSV files like `import_bronze_csv`, but store their details under keys learned from bronze.

    Only the first record of each file takes its keys from the header. Returns every detail value with its key.
    """
    model = detail_keys.train_key_model(
        read_table(spark, input_dir, BRONZE_PRODUCTS, required=False)
    )
    labeled = detail_keys.name_details(
        bronze_csv.csv_records(read_table(spark, input_dir, BRONZE_FILES)), model
    )
    details = transform("cells", lambda cell: cell.dropFields("column_pos"))
    records = _import_records(
        labeled.withColumn("details", details),
        input_dir,
        output_dir,
        "details",
        "cells",
        "key_from",
    )
    return records.select(
        *RECORD_KEY, *PRODUCT_KEY, inline("cells"), "key_from", "outcome"
    )


def _import_records(
    csv_records: DataFrame, input_dir: str, output_dir: str | None, *extra_cols: str
) -> DataFrame:
    spark = csv_records.sparkSession
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    existing = read_table(spark, input_dir, BRONZE_PRODUCTS, required=False)
    records = bronze_csv.classify_import_records(
        csv_records, store.seen_with(existing), *extra_cols
    )
    rejected = records.filter(col("outcome") == "rejected").drop("outcome")
    sinks.replace_table(rejected, f"{store.folder}/rejected_records")
    metadata_cols = {
        "record_id": xxhash64(*RECORD_KEY, "id"),
        "saved_at": col("modified_at"),
    }
    inserted = records.filter(col("outcome") == "inserted").withColumns(metadata_cols)
    store.append_records(
        store.not_yet_copied(existing).unionByName(inserted, allowMissingColumns=True)
    )
    return records
