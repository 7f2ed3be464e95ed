"""Streaming catalog ingestion: completed runs into bronze, listings into a fetch queue, and CSV files into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfwright.operators import bronze_csv, listings
from shelfwright.operators.bronze_csv import RECORD_KEY, WRITE_ORDER_COLUMNS
from shelfwright.operators.grouping import join_lookup, make_value_filter
from shelfwright.operators.selection import attach_records, deduplicate_across_runs
from shelfwright.operators.silver import type_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.parquet import bloom_filter_options
from shelfwright.sources.schemas import (
    ASSETS,
    BRONZE_FILES,
    CATEGORIES,
    CORE_FIELDS,
    CRAWL_RUNS,
    LISTING_PAGES,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    SILVER_COLUMNS,
    Table,
)
from shelfwright.sources.stores import CatalogStore
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_saved_products,
    read_table,
)
from shelfwright.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    stream_table,
)
from shelfwright.workspace import checkpoint, output_folder

LINK_QUEUE = Table("link_queue", "category string, id string, url string")


def ingest_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest runs as they appear in `crawl_runs`, saving every unseen product with its text and image.

    Each batch filters the captures to its own runs before parsing, and uses images downloaded by any run. Products
    are deduplicated against bronze itself, so the state never expires and replaying a batch is idempotent. The job
    returns all stored records.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    categories = read_table(spark, input_dir, CATEGORIES)
    category_filter = make_value_filter(categories, "category")
    store.keep_categories(categories)

    def ingest_batch(runs: DataFrame) -> None:
        run_filter = make_value_filter(runs, "run_id", exact=False)
        seen_keys = store.seen_with(read_saved_products(spark, input_dir))
        listing_pages = category_filter(
            run_filter(read_listing_pages(spark, input_dir))
        )
        batch_links = join_lookup(
            listings.get_reachable_products(listing_pages, settings),
            runs,
            ["run_id"],
            "left_semi",
        )
        new_links = _filter_unseen_links(batch_links, seen_keys)
        candidates = attach_records(
            new_links,
            run_filter(read_product_pages(spark, input_dir)),
            settings=settings,
        )
        store.save(
            checkpoint(deduplicate_across_runs(candidates)),
            read_table(spark, input_dir, ASSETS),
        )

    runs_stream = stream_table(spark, input_dir, CRAWL_RUNS, files_per_batch)
    process_available_batches(
        runs_stream,
        ingest_batch,
        checkpoint_dir or f"{store.folder}/_checkpoints/ingest",
    )
    return store.records().select(*PRODUCT_KEY, "url", "run_id", *PRODUCT_FIELDS)


def stream_new_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each unsaved product on incoming listing pages to `link_queue`, once per category.

    Links are deduplicated against the queue itself, so a (category, id) is never repeated, however late it reappears.
    """
    folder = output_folder(spark, output_dir)
    category_filter = make_value_filter(
        read_table(spark, input_dir, CATEGORIES), "category"
    )
    saved_keys = read_saved_products(spark, input_dir)

    def enqueue_new_links(pages: DataFrame) -> None:
        links = listings.extract_listed_products(category_filter(pages), settings)
        seen_keys = saved_keys.union(
            read_table(spark, folder, LINK_QUEUE, required=False).select(*PRODUCT_KEY)
        )
        new_links = _filter_unseen_links(
            links.select(*PRODUCT_KEY, "url").distinct(), seen_keys
        )
        new_links.write.options(**bloom_filter_options("id")).mode("append").parquet(
            LINK_QUEUE.path(folder)
        )

    pages = stream_table(spark, input_dir, LISTING_PAGES, files_per_batch, parse=True)
    process_available_batches(
        pages, enqueue_new_links, checkpoint_dir or f"{folder}/_checkpoints/link_queue"
    )
    return read_table(spark, folder, LINK_QUEUE, required=False)


def streamed_silver(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `stream_bronze_to_silver` maintains."""
    columns = (
        f"{SILVER_COLUMNS}, file_path string, modified_at timestamp, record_no int"
    )
    return KeyedTable(
        spark,
        f"{output_dir}/streamed_silver",
        columns,
        PRODUCT_KEY,
        divided_by="category",
    )


def csv_quarantine(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of records `stream_bronze_to_silver` rejected, with reasons. Record 0 denotes a whole file."""
    columns = "file_path string, record_no int, reason string, fields array<string>"
    return KeyedTable(spark, f"{output_dir}/csv_quarantine", columns, RECORD_KEY)


def stream_bronze_to_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming bronze CSV files into `streamed_silver`, keeping the latest record for each product."""
    folder = output_folder(spark, output_dir)
    silver = streamed_silver(spark, folder)
    quarantine = csv_quarantine(spark, folder)

    def upsert_batch(files: DataFrame) -> None:
        reason = col("reason")
        validated = bronze_csv.csv_records(files).withColumn(
            "reason", bronze_csv.incomplete_reason()
        )
        rejected_fields = when(reason.isNotNull(), col("fields")).alias("fields")
        records = checkpoint(
            validated.select(
                *WRITE_ORDER_COLUMNS,
                "category",
                *CORE_FIELDS,
                "reason",
                rejected_fields,
            )
        )
        rejected_files = bronze_csv.get_rejected_files(files).withColumn(
            "record_no", lit(0)
        )
        quarantine.put(
            records.filter(reason.isNotNull()).unionByName(
                rejected_files, allowMissingColumns=True
            )
        )
        silver.upsert(
            type_products(records.filter(reason.isNull())), WRITE_ORDER_COLUMNS
        )

    files = stream_table(spark, input_dir, BRONZE_FILES, files_per_batch)
    process_available_batches(
        files, upsert_batch, checkpoint_dir or f"{folder}/_checkpoints/streamed_silver"
    )
    return silver.read().drop("modified_at", "record_no")


def _filter_unseen_links(links: DataFrame, seen_keys: DataFrame) -> DataFrame:
    # A batch is small relative to the full history, so push its ids down into the scan of `seen_keys`.
    links = checkpoint(links)
    return listings.drop_seen(
        links, seen_keys.transform(make_value_filter(links, "id", exact=False))
    )
