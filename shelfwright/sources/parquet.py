"""Parquet helpers shared by all readers and writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfwright.sources import filesystem


def read_parquet(
    spark: SparkSession, path: str, columns: str | StructType
) -> DataFrame:
    """Read Parquet in the declared column order, including partition columns."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    # Column names can come from the data, so quote them to stop dots, backticks and asterisks being parsed as syntax.
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return (
        spark.read.schema(schema)
        .parquet(filesystem.escape_glob(path))
        .select(*quoted_names)
    )


def empty_table(spark: SparkSession, columns: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def bloom_filter_options(column: str) -> dict[str, bool]:
    """Return writer options that enable a Bloom filter on `column`, so selective scans can skip row groups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
