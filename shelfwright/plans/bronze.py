"""Jobs that inspect, validate, compact and export the bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from shelfwright.operators import bronze, csv_export
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources import sinks
from shelfwright.sources.schemas import BRONZE_PRODUCTS, PRODUCT_KEY, PRODUCT_PAGES
from shelfwright.sources.tables import read_product_pages, read_table
from shelfwright.workspace import checkpoint, output_folder

DEFAULT_DETAIL_KEYS = (
    "fabric_type",
    "care_instructions",
    "origin",
    "closure_type",
    "fit_",
    "category",
    "",
)


def preview_bronze(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Return the first `n` bronze records without truncation."""
    return bronze.preview(read_table(spark, input_dir, BRONZE_PRODUCTS), n)


def widen_attributes(
    spark: SparkSession,
    input_dir: str,
    keys: Sequence[str] | None = DEFAULT_DETAIL_KEYS,
) -> DataFrame:
    """Pivot detail keys into columns after the core columns. With `keys=None`, pivot every key found."""
    return bronze.widen_attributes(read_table(spark, input_dir, BRONZE_PRODUCTS), keys)


def validate_bronze(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split bronze into `clean_records` and `quarantined_records`, and return one row per rule violation."""
    target_dir = output_folder(spark, output_dir)
    validated = checkpoint(
        bronze.validate_records(read_table(spark, input_dir, BRONZE_PRODUCTS))
    )
    is_valid = size("problems") == 0
    sinks.replace_table(
        validated.filter(is_valid).drop("problems"), f"{target_dir}/clean_records"
    )
    quarantined = sinks.replace_table(
        validated.filter(~is_valid), f"{target_dir}/quarantined_records"
    )
    return quarantined.select(
        "record_id", explode("problems").alias("problem"), *PRODUCT_KEY
    )


def repair_product_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bronze table that restores the ids and URLs overwritten by a detail field.

    Repaired products count as seen again and join to their texts and images. Records that cannot be repaired are
    left unchanged and listed in `unresolved_records`.
    """
    target_dir = output_folder(spark, output_dir, apart_from=input_dir)
    records = read_table(spark, input_dir, BRONZE_PRODUCTS)
    known_urls = records.select("url").union(
        read_table(spark, input_dir, PRODUCT_PAGES, required=False).select("url")
    )
    repaired = checkpoint(bronze.repair_ids(records, known_urls))
    sinks.replace_categories(
        repaired.select(*records.columns), BRONZE_PRODUCTS.path(target_dir)
    )
    sinks.replace_table(
        repaired.filter("outcome = 'unresolved'").select(*records.columns),
        f"{target_dir}/unresolved_records",
    )
    return repaired.select("record_id", *PRODUCT_KEY, "url", "outcome", "displaced")


def compact_bronze(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated bronze table, keeping the earliest record per category and product.

    The output goes to a separate directory, so the source table stays readable even if the job fails.
    """
    target_dir = output_folder(spark, output_dir, apart_from=input_dir)
    records = read_table(spark, input_dir, BRONZE_PRODUCTS)
    deduplicated = checkpoint(bronze.compact(records))
    sinks.replace_categories(
        deduplicated.select(*records.columns), BRONZE_PRODUCTS.path(target_dir)
    )
    return deduplicated.drop("details")


def export_bronze_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    records_per_file: int = 50_000,
) -> DataFrame:
    """Export bronze to `bronze_csv` with one header per category, and return the cells as read back from the files.

    The output directory can be used as input to the jobs that read bronze CSV files.
    """
    path = f"{output_folder(spark, output_dir)}/{sinks.CSV_EXPORT}"
    sinks.write_csv_export(
        csv_export.render_csv(
            read_table(spark, input_dir, BRONZE_PRODUCTS), records_per_file
        ),
        path,
    )
    return csv_export.explode_csv_cells(sinks.read_csv_export(spark, path))


def stale_bronze_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the saved fields that differ from the latest captured page. Saved products are never refetched."""
    records = read_table(spark, input_dir, BRONZE_PRODUCTS)
    return bronze.find_stale_fields(
        records, read_product_pages(spark, input_dir), settings
    )
