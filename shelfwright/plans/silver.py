"""Jobs that build and maintain the silver layer and publish the final catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from shelfwright.operators import bronze, bronze_csv, csv_export, silver
from shelfwright.operators.listings import extract_listed_products, new_product_links
from shelfwright.operators.selection import attach_records, deduplicate_across_runs
from shelfwright.plans.archive import read_bronze_csv
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources import filesystem, sinks
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.schemas import (
    ABOUT_FILES,
    BRONZE_FILES,
    BRONZE_PRODUCTS,
    CATEGORIES,
    CORE_FIELDS,
    IMAGE_FILES,
    PRODUCT_KEY,
    SILVER_COLUMNS,
    CATEGORY_CRAWL_KEY,
)
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_table,
)
from shelfwright.workspace import checkpoint, output_folder

# On timestamp ties, a saved record takes precedence over a captured one because it has a record id.
_SILVER_VERSION_COLUMNS = ("as_of", "record_id", "run_id")


def type_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast bronze records to silver types: decimal amount with currency, decimal rating, nulls for missing values."""
    return silver.type_products(
        bronze.distinct_records(read_table(spark, input_dir, BRONZE_PRODUCTS))
    )


def bronze_to_silver(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert bronze CSV files to the typed `silver` table, overwriting only the category partitions in the input."""
    folder = output_folder(spark, output_dir)
    records = read_bronze_csv(spark, input_dir, folder).select("category", *CORE_FIELDS)
    return sinks.replace_categories(silver.type_products(records), f"{folder}/silver")


def append_bronze_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    silver_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append newly captured products to each `<category>_bronze.csv`, the file that collectors resume from.

    A missing file is seeded with the category's bronze records. Appending rewrites the whole file, so a new detail
    column is added to every row and an interrupted job leaves the file intact. Categories that fail append validation
    are written to `set_aside_categories`. The files are then converted to silver, and the job returns their records.
    """
    folder = output_folder(spark, output_dir, apart_from=input_dir)
    silver_dir = output_folder(spark, silver_dir or folder)
    saved = read_table(spark, input_dir, BRONZE_PRODUCTS, required=False)
    links = new_product_links(
        read_listing_pages(spark, input_dir),
        read_table(spark, input_dir, CATEGORIES),
        saved,
        settings,
    )
    captured = deduplicate_across_runs(
        attach_records(
            links,
            read_product_pages(spark, input_dir),
            side_fields=(),
            settings=settings,
        )
    )

    files = read_table(spark, folder, BRONZE_FILES, required=False)
    new_records = checkpoint(csv_export.get_records_to_append(files, saved, captured))
    validation_results = checkpoint(csv_export.validate_appends(new_records, files))
    appendable = validation_results.filter("reason is null").select("category")
    sinks.replace_table(
        validation_results.filter("reason is not null"),
        f"{silver_dir}/set_aside_categories",
    )
    sinks.write_category_files(
        csv_export.render_appended_files(files, new_records, appendable),
        appendable,
        folder,
    )

    if filesystem.glob_paths(spark, folder, "*.csv"):
        bronze_to_silver(spark, folder, silver_dir)
    return bronze_csv.csv_records(
        read_table(spark, folder, BRONZE_FILES, required=False)
    ).select(
        substring_index("file_path", "/", -1).alias("file_name"),
        "record_no",
        "category",
        *CORE_FIELDS,
        "n_fields",
        size(array_remove(bronze_csv.slice_detail_fields("fields"), "")).alias(
            "n_details"
        ),
    )


def refresh_silver_category(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    category: str = "trail_jackets",
) -> DataFrame:
    """Rebuild one category partition of `untyped_silver` from its CSV files, leaving other partitions untouched.

    On the first run, the table is initialized from bronze. Ten of the new records are printed before writing.
    """
    path = f"{output_folder(spark, output_dir)}/untyped_silver"
    files = bronze_csv.filter_files_by_category(
        read_table(spark, input_dir, BRONZE_FILES), category
    )
    if not filesystem.glob_paths(spark, path, "category=*"):
        saved = bronze.distinct_records(
            read_table(spark, input_dir, BRONZE_PRODUCTS, required=False)
        )
        sinks.replace_categories(
            saved.drop("record_id").withColumn("loaded_from", lit("table")), path
        )
    new_records = checkpoint(
        bronze_csv.csv_records(files).select(
            "category", *CORE_FIELDS, lit("csv").alias("loaded_from")
        )
    )
    new_records.show(10, truncate=False)
    return sinks.replace_category(new_records, path, category)


def silver_with_inferred_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    category: str = "trail_jackets",
) -> DataFrame:
    """Convert one category's CSV files to Parquet under `inferred_silver`, with every detail as a typed column.

    The types are inferred from the values, so unlike in `bronze_to_silver` the schema depends on the data. The
    values of `ragged` records have no column names and are kept in order in `unnamed_details`. A detail whose name
    collides with another column (case-insensitively) is prefixed with `attr_`.
    """
    files = bronze_csv.filter_files_by_category(
        read_table(spark, input_dir, BRONZE_FILES), category
    )
    typed_records = bronze_csv.with_inferred_columns(
        checkpoint(bronze_csv.union_category_files(files))
    )
    partition_name = filesystem.partition_folder_name(spark, "category", category)
    return sinks.replace_table(
        typed_records,
        f"{output_folder(spark, output_dir)}/inferred_silver/{partition_name}",
    )


def current_silver(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the keyed table maintained by `upsert_silver`."""
    schema_ddl = f"{SILVER_COLUMNS}, as_of timestamp, record_id bigint, run_id bigint"
    return KeyedTable(
        spark,
        f"{output_dir}/current_silver",
        schema_ddl,
        PRODUCT_KEY,
        divided_by="category",
    )


def upsert_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each product's latest saved record into `current_silver`, then merge in newer captures.

    Return the table with an `outcome` column showing whether the merge inserted, updated or kept each row.
    """
    table = current_silver(spark, output_folder(spark, output_dir))
    saved = read_table(spark, input_dir, BRONZE_PRODUCTS).withColumnRenamed(
        "saved_at", "as_of"
    )
    links = (
        extract_listed_products(read_listing_pages(spark, input_dir), settings)
        .select(*CATEGORY_CRAWL_KEY, "url")
        .distinct()
    )
    captured = attach_records(
        links, read_product_pages(spark, input_dir), side_fields=(), settings=settings
    )
    version = struct(*_SILVER_VERSION_COLUMNS)
    table.upsert(silver.type_products(saved), _SILVER_VERSION_COLUMNS)
    previous_versions = table.read().select(*PRODUCT_KEY, version.alias("before"))
    table.upsert(
        silver.type_products(captured.withColumnRenamed("fetched_at", "as_of")),
        _SILVER_VERSION_COLUMNS,
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(version > col("before"), "updated")
        .otherwise("kept")
    )
    merged = table.read().join(previous_versions, list(PRODUCT_KEY), "left")
    return merged.select(
        *PRODUCT_KEY, "url", *silver.TYPED_FIELDS, "as_of", outcome.alias("outcome")
    )


def publish_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `catalog` with one enriched row per product: typed record, categories, about text and image bytes."""
    products = silver.build_enriched_products(
        read_table(spark, input_dir, BRONZE_PRODUCTS),
        read_table(spark, input_dir, CATEGORIES),
        read_table(spark, input_dir, ABOUT_FILES),
        read_table(spark, input_dir, IMAGE_FILES),
    )
    published = sinks.replace_table(
        products, f"{output_folder(spark, output_dir)}/catalog", by="main_category"
    )
    return published.drop("image")
