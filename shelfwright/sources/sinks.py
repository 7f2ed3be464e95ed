"""Writers for plain Parquet tables and CSV exports."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, regexp_replace
from pyspark.sql.types import StructType

from shelfwright.functions.csv_text import RECORD_END
from shelfwright.sources import filesystem
from shelfwright.sources.parquet import empty_table, read_parquet
from shelfwright.sources.schemas import FILE_SUFFIX

CSV_EXPORT = "bronze_csv"


def partitioned_writer(
    df: DataFrame, by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned on `by`. Rebalancing gives small partitions one file and splits skewed ones."""
    return (
        df.hint("rebalance", *by)
        .sortWithinPartitions(*by, *sort_by)
        .write.partitionBy(*by)
    )


def small_partition_writer(
    df: DataFrame, by: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    """Return a variant of `partitioned_writer` for a large number of small partitions. It scans `df` twice.

    File creation dominates the cost, and rebalancing by size would leave it to a few tasks. Range partitioning
    distributes the output partitions evenly across tasks and splits skewed ones on `sort_by`.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n_tasks, *by, *sort_by)
        .sortWithinPartitions(*by, *sort_by)
        .write.partitionBy(*by)
    )


def read_partitioned(
    spark: SparkSession, path: str, columns: str | StructType, by: str = "category"
) -> DataFrame:
    """Read a table partitioned by a non-null string column. Return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, columns)
    # Spark reads an empty-string partition value as null.
    return read_parquet(spark, path, columns).fillna({by: ""})


def replace_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Overwrite a table that can be rebuilt from its inputs, optionally partitioned by a column, and read it back."""
    if by is None:
        df.write.mode("overwrite").parquet(path)
        return read_parquet(df.sparkSession, path, df.schema)
    partitioned_writer(df, [by]).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_partitioned(df.sparkSession, path, df.schema, by)


def replace_categories(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the category partitions present in `df`, and read the whole table back."""
    partitioned_writer(df, ["category"]).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return read_partitioned(df.sparkSession, path, df.schema)


def replace_category(df: DataFrame, path: str, category: str) -> DataFrame:
    """Overwrite one category partition with its rows in `df`, even if there are none, and read the whole table back."""
    spark = df.sparkSession
    category_df = df.filter(col("category") == category)
    if not category_df.isEmpty():
        return replace_categories(category_df, path)
    category_df.drop("category").write.mode("overwrite").parquet(
        f"{path}/{filesystem.partition_folder_name(spark, 'category', category)}"
    )
    return read_partitioned(spark, path, df.schema)


def write_csv_export(lines: DataFrame, path: str) -> None:
    """Write the lines from `render_csv` as one UTF-8 file per (category, part) partition, each with its header first."""
    sorted_lines = lines.repartition("category", "part").sortWithinPartitions(
        "category", "part", "record_id"
    )
    writer = (
        sorted_lines.select("category", "part", "line")
        .write.partitionBy("category", "part")
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(
        path, lineSep=RECORD_END
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's part files as bronze CSV files named `<category>_bronze.csv`, with a `category` column."""
    if not filesystem.glob_paths(spark, path, "category=*"):
        return empty_table(
            spark,
            "file_path string, modified_at timestamp, content string, category string",
        )
    files = spark.read.schema("category string, content string").text(
        filesystem.escape_glob(path), wholetext=True
    )
    category = coalesce("category", lit(""))
    file_path = concat(
        regexp_replace("_metadata.file_path", r"[^/]*\z", ""),
        category,
        lit(FILE_SUFFIX),
    )
    modified_at = col("_metadata.file_modification_time").alias("modified_at")
    return files.select(
        file_path.alias("file_path"), modified_at, "content", category.alias("category")
    )


def write_category_files(lines: DataFrame, categories: DataFrame, folder: str) -> None:
    """Write (category, turn, line) rows to `<category>_bronze.csv` in `turn` order, committing each file atomically.

    Each category's file is written by a single task. `write_csv_export` has no such limit.
    """
    spark = lines.sparkSession
    staging_dir = f"{folder}/_staging/{uuid.uuid4().hex}"
    sorted_lines = (
        lines.withColumn("file", md5("category"))
        .repartition("file")
        .sortWithinPartitions("file", "turn")
    )
    writer = (
        sorted_lines.select("file", "line")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(staging_dir, lineSep=RECORD_END)
    for category, category_hash in categories.select(
        "category", md5("category")
    ).toLocalIterator():
        (staged_path,) = filesystem.glob_paths(
            spark, staging_dir, f"file={category_hash}/part-*"
        )
        filesystem.commit_file(spark, staged_path, f"{folder}/{category}{FILE_SUFFIX}")
