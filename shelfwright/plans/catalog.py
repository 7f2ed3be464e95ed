"""Jobs that build the product catalog from captured pages and report on skipped links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwright.functions.images import image_format
from shelfwright.operators import listings, selection, side_files, silver
from shelfwright.operators.grouping import anti_join
from shelfwright.operators.listings import LINK_POSITION
from shelfwright.operators.records import SIDECAR_FIELDS, attach_images
from shelfwright.operators.replay import replay_runs
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    ABOUT_FILES,
    ASSETS,
    BRONZE_PRODUCTS,
    CATEGORIES,
    CRAWL_RUNS,
    IMAGE_FILES,
    LISTING_PAGES,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    SAVE_KEY,
)
from shelfwright.sources.sinks import replace_table
from shelfwright.sources.stores import CatalogStore
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_saved_products,
    read_table,
)
from shelfwright.workspace import checkpoint, output_folder

_DESCRIPTION_COLUMNS = (*PRODUCT_FIELDS, "n_attributes", *SIDECAR_FIELDS, "image_ok")


def build_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    folder_per_run: bool = True,
) -> DataFrame:
    """Save each run's first new products per category, with their about texts and images.

    Each run is deduplicated independently against the input bronze table and saves products up to its cap. Already
    seen, duplicate and failed links do not count toward the cap. The job is idempotent: a rerun writes only what is
    missing from the output. Bronze is partitioned by category and run, or by category alone if `folder_per_run` is
    false, which produces fewer, larger files.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    assets = read_table(spark, input_dir, ASSETS)
    crawl_runs = read_table(spark, input_dir, CRAWL_RUNS)
    candidates = _load_capped_candidates(
        spark, input_dir, read_saved_products(spark, input_dir), crawl_runs, settings
    )
    selected = selection.cap_per_category(
        candidates, listings.get_max_cap(crawl_runs, settings)
    )
    products = checkpoint(attach_images(selected, assets))
    store.keep_categories(read_table(spark, input_dir, CATEGORIES))
    store.save(
        checkpoint(anti_join(products, store.records(), SAVE_KEY)),
        assets,
        folder_per_run,
    )
    return products.select(*SAVE_KEY, "url", *LINK_POSITION, *_DESCRIPTION_COLUMNS)


def captures_to_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    catalog_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the end-to-end pipeline from captured pages to the published catalog.

    The stores in the output folder are seeded with the existing records, texts and images, and `build_catalog`
    appends to them. Both audit tables and `catalog` are then derived solely from the stores and written to the same
    folder by default. Each step skips completed work, so an interrupted job can safely be rerun.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    catalog_dir = output_folder(spark, catalog_dir or store.folder)
    store.load_about_files(read_table(spark, input_dir, ABOUT_FILES, required=False))
    store.load_image_files(read_table(spark, input_dir, IMAGE_FILES, required=False))
    store.append_records(
        store.not_yet_copied(
            read_table(spark, input_dir, BRONZE_PRODUCTS, required=False)
        )
    )
    build_catalog(spark, input_dir, store.folder, settings, folder_per_run=False)

    records = store.records()
    texts = store.as_files(ABOUT_FILES)
    images = store.as_files(IMAGE_FILES)
    replace_table(
        side_files.side_file_audit(records, texts, images),
        f"{catalog_dir}/side_file_audit",
    )
    replace_table(
        side_files.image_format_audit(images), f"{catalog_dir}/image_format_audit"
    )
    products = silver.build_enriched_products(
        records, read_table(spark, store.folder, CATEGORIES), texts, images, "run_id"
    )
    published = replace_table(products, f"{catalog_dir}/catalog", by="main_category")
    image = col("image")
    return published.withColumn(
        "image_format", when(image.isNotNull(), image_format(image))
    ).drop("image")


def resume_catalog_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay all runs in order, each saving only products that no earlier run has saved.

    The stored records are the only state: they determine which products have been seen and how much of its cap each
    run has used. The job can therefore resume after any interruption or when runs are added. Returns all stored records.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    assets = read_table(spark, input_dir, ASSETS)
    crawl_runs = read_table(spark, input_dir, CRAWL_RUNS)
    seen = store.seen_with(read_saved_products(spark, input_dir))
    candidates = checkpoint(
        _load_capped_candidates(spark, input_dir, seen, crawl_runs, settings)
    )
    selected = candidates.join(
        replay_runs(candidates, store.records()), list(SAVE_KEY), "left_semi"
    )
    store.keep_categories(read_table(spark, input_dir, CATEGORIES))
    store.save(checkpoint(selected), assets)
    return store.records().select(
        *PRODUCT_KEY, "run_id", "url", *LINK_POSITION, *PRODUCT_FIELDS
    )


def backfill_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill all captured products that are missing from bronze, without applying a cap.

    Each product is taken from the first run that has a usable page for it. Returns the newly added products.
    """
    store = CatalogStore(spark, output_folder(spark, output_dir, apart_from=input_dir))
    assets = read_table(spark, input_dir, ASSETS)
    seen = store.seen_with(read_saved_products(spark, input_dir))
    links = _load_new_links(spark, input_dir, seen, settings)
    candidates = selection.attach_records(
        links, read_product_pages(spark, input_dir), settings=settings
    )
    products = checkpoint(
        attach_images(selection.deduplicate_across_runs(candidates), assets)
    )
    store.keep_categories(read_table(spark, input_dir, CATEGORIES))
    store.save(products, assets)
    return products.select(
        *PRODUCT_KEY, "run_id", "url", "fetched_at", *_DESCRIPTION_COLUMNS
    )


def link_outcomes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why `build_catalog` saves or skips each distinct link in a run."""
    crawl_runs = read_table(spark, input_dir, CRAWL_RUNS)
    return selection.link_outcomes(
        _load_skip_reasons(spark, input_dir, settings), crawl_runs, settings
    )


def run_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count saved and skipped links per configured category, including categories that were not crawled."""
    return selection.summarize_runs(
        _load_skip_reasons(spark, input_dir, settings),
        read_table(spark, input_dir, LISTING_PAGES),
        read_table(spark, input_dir, CATEGORIES),
        read_table(spark, input_dir, CRAWL_RUNS),
        settings,
    )


def refetch_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write new product URLs with no usable page in any run to `refetch_queue` for collectors to retry."""
    new_links = _load_new_links(
        spark, input_dir, read_saved_products(spark, input_dir), settings
    )
    queue = selection.build_refetch_queue(
        new_links, read_product_pages(spark, input_dir), settings
    )
    return replace_table(queue, f"{output_folder(spark, output_dir)}/refetch_queue")


def _load_new_links(
    spark: SparkSession, input_dir: str, seen: DataFrame, settings: Settings
) -> DataFrame:
    categories = read_table(spark, input_dir, CATEGORIES)
    return listings.new_product_links(
        read_listing_pages(spark, input_dir), categories, seen, settings
    )


def _load_capped_candidates(
    spark: SparkSession,
    input_dir: str,
    seen: DataFrame,
    crawl_runs: DataFrame,
    settings: Settings,
) -> DataFrame:
    links = _load_new_links(spark, input_dir, seen, settings)
    eligible_links = (
        listings.attach_run_settings(links, crawl_runs, settings)
        .drop("base_search_url")
        .filter("cap > 0")
    )
    return selection.attach_records(
        eligible_links, read_product_pages(spark, input_dir), settings=settings
    )


def _load_skip_reasons(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    return selection.get_link_skip_reasons(
        read_listing_pages(spark, input_dir),
        read_product_pages(spark, input_dir),
        read_table(spark, input_dir, CATEGORIES),
        read_saved_products(spark, input_dir),
        settings,
    )
