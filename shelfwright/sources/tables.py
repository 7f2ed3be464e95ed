"""Readers for Parquet tables with declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwright.sources import filesystem
from shelfwright.sources.loose_files import read_collector_files
from shelfwright.sources.parquet import empty_table, read_parquet
from shelfwright.sources.schemas import (
    BRONZE_PRODUCTS,
    LISTING_PAGES,
    PRODUCT_PAGES,
    Table,
)
from shelfwright.sources.stores import CatalogStore

# Stored types that the Parquet reader converts losslessly to each declared type.
_WIDENINGS = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def read_table(
    spark: SparkSession, folder: str, table: Table, required: bool = True
) -> DataFrame:
    """Read a table with its declared schema, after validating the stored schema against it.

    File tables fall back to a catalog's text and image stores, a CSV export or a collector's raw files. A missing
    table that is not `required`, such as bronze before the first run, is returned as an empty DataFrame.
    """
    if filesystem.exists(spark, table.path(folder)):
        check_schema(spark, folder, table)
        return read_parquet(spark, table.path(folder), table.columns)
    if (files := CatalogStore(spark, folder.rstrip("/")).as_files(table)) is not None:
        return files
    if (files := read_collector_files(spark, folder, table)) is not None:
        return files
    if required:
        raise FileNotFoundError(f"there is no table at {table.path(folder)}")
    return empty_table(spark, table.columns)


def read_for_parsing(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table whose rows are expensive to process.

    The table is repartitioned only if it has too few splits to use the cores; a large one is parsed without a shuffle.
    """
    df = read_table(spark, folder, table)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a plain scan would leave at least half of the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured listing pages, partitioned for parsing."""
    return read_for_parsing(spark, folder, LISTING_PAGES)


def read_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured product pages, partitioned for parsing."""
    return read_for_parsing(spark, folder, PRODUCT_PAGES)


def read_saved_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the (category, id) of every bronze record in a folder. The result is empty if bronze does not exist yet."""
    return read_table(spark, folder, BRONZE_PRODUCTS, required=False).select(
        "category", "id"
    )


def check_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise a SchemaError listing every missing or mistyped column. Spark would read a missing column as null."""
    path = table.path(folder)
    try:
        stored_types = dict(spark.read.parquet(filesystem.escape_glob(path)).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    mismatches = []
    for field in StructType.fromDDL(table.columns):
        expected_type = field.dataType.simpleString()
        actual_type = stored_types.get(field.name)
        if actual_type is None:
            mismatches.append(f"column {field.name} is missing")
        elif actual_type != expected_type and actual_type not in _WIDENINGS.get(
            expected_type, ()
        ):
            # Skip partition columns, whose types are inferred from folder names.
            if not filesystem.glob_paths(spark, path, f"{field.name}=*"):
                mismatches.append(
                    f"column {field.name} is {actual_type}, not {expected_type}"
                )
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
