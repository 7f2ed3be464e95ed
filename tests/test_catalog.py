"""Tests for catalog job output, failure recovery and idempotency."""

from pathlib import Path

import pytest

from shelfwright.plans import catalog, side_files, silver
from shelfwright.settings import Selectors, Settings
from shelfwright.sources.stores import CatalogStore
from shelfwright.streaming.ingest import ingest_incremental
from tests.support.brute_force import brute_force
from tests.support.pages import (
    HARD_ERROR_PAGE,
    make_bullet_list,
    make_detail_markup,
    make_product_id,
    make_listing_page,
    md5,
    make_product_path,
    make_product_page,
    make_product_url,
)
from tests.support.tables import (
    assert_dataframe_rows,
    make_timestamp,
    append_rows,
    collect_rows,
    write_tables,
)

CAP_OF_TWO = Settings(default_cap=2)


def append_crawl_run(input_dir, run_id):
    """Append a run listing a saved product, a failing one, A twice, B and C. Only A has about text and an image."""
    codes = ["SAVED", "FAILING", "A", "A", "B", "C"]
    extra_markup = {
        "A": f'<img id="imgTag" src="a.jpg"><p id="feature-bullets">{make_bullet_list("Warm")}',
        "B": "<img id=imgTag src=b.jpg>",
    }
    pages = {
        code: make_product_page(code, extra_markup.get(code, "")) for code in codes
    } | {"FAILING": HARD_ERROR_PAGE}
    append_rows(
        input_dir, "crawl_runs", [(run_id, make_timestamp(run_id), "node", None, None)]
    )
    append_rows(
        input_dir,
        "listing_pages",
        [
            (
                run_id,
                "tees",
                1,
                make_timestamp(run_id),
                make_listing_page(map(make_product_path, codes)),
            )
        ],
    )
    append_rows(
        input_dir,
        "product_pages",
        [
            (run_id, make_product_url(code), 1, make_timestamp(run_id), html)
            for code, html in pages.items()
        ],
    )
    append_rows(
        input_dir,
        "assets",
        [
            (run_id, run_id, "a.jpg", make_timestamp(run_id), 200, b"A"),
            (-run_id, run_id, "b.jpg", make_timestamp(run_id), 404, b""),
        ],
    )


@pytest.fixture
def shop(tmp_path):
    existing_record = (
        1,
        make_timestamp(0),
        "tees",
        make_product_id("SAVED"),
        make_product_url("SAVED"),
        *[None] * 6,
    )
    input_dir = write_tables(
        tmp_path / "in",
        categories=[("tees", 0, "n:1")],
        bronze_products=[existing_record],
    )
    append_crawl_run(input_dir, 1)
    return input_dir


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, str(tmp_path / "out"))


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_interrupted_build_commits_no_records_and_rerun_is_idempotent(
    spark, shop, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogStore, "write_images", stop)
        catalog.build_catalog(spark, shop, store.folder, CAP_OF_TWO)
    assert store.records().count() == 0
    for _ in range(2):
        assert catalog.build_catalog(spark, shop, store.folder, CAP_OF_TWO).count() == 2
    assert_dataframe_rows(
        store.records().select("title", "link_pos"), [("A", 2), ("B", 4)]
    )
    assert_dataframe_rows(
        store.about_texts.read().select("id", "about"),
        [(make_product_id("A"), "Warm"), (make_product_id("B"), "")],
    )
    assert_dataframe_rows(
        store.images.read().select("id", "content"), [(make_product_id("A"), b"A")]
    )


def test_replayed_run_is_idempotent_and_next_run_saves_remaining_products(
    spark, shop, store, tmp_path
):
    catalog.build_catalog(spark, shop, store.folder, CAP_OF_TWO)
    append_crawl_run(shop, 2)
    stored_df = catalog.resume_catalog_runs(spark, shop, store.folder, CAP_OF_TWO)
    assert_dataframe_rows(
        stored_df.select("run_id", "title"), [(1, "A"), (1, "B"), (2, "C")]
    )
    assert (tmp_path / "out/bronze_products.parquet/category=tees/run_id=2").is_dir()


def test_backfill_is_idempotent(spark, shop, store):
    assert [
        catalog.backfill_catalog(spark, shop, store.folder, CAP_OF_TWO).count()
        for _ in range(2)
    ] == [3, 0]
    assert store.records().count() == 3


def test_ingestion_replays_interrupted_batch_without_duplicates(
    spark, shop, store, monkeypatch
):
    original_save = CatalogStore.save
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(CatalogStore, "save", lambda *args: stop(original_save(*args)))
        ingest_incremental(spark, shop, store.folder)
    append_crawl_run(shop, 2)
    append_rows(
        shop,
        "listing_pages",
        [
            (
                2,
                "tees",
                2,
                make_timestamp(2),
                make_listing_page([make_product_path("D")]),
            )
        ],
    )
    append_rows(
        shop,
        "product_pages",
        [(2, make_product_url("D"), 1, make_timestamp(2), make_product_page("D"))],
    )
    stored_df = ingest_incremental(spark, shop, store.folder)
    assert_dataframe_rows(
        stored_df.select("run_id", "title"), [(1, "A"), (1, "B"), (1, "C"), (2, "D")]
    )
    assert (store.about_texts.read().count(), store.images.read().count()) == (4, 1)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_late_arriving_image_is_stored_at_any_batch_size(
    spark, shop, store, files_per_batch
):
    append_rows(shop, "crawl_runs", [(2, make_timestamp(2), "node", None, None)])
    append_rows(shop, "assets", [(9, 2, "b.jpg", make_timestamp(2), 200, b"B")])
    ingest_incremental(spark, shop, store.folder, files_per_batch=files_per_batch)
    assert_dataframe_rows(
        store.images.read("content"),
        [(make_product_id("A"), b"A"), (make_product_id("B"), b"B")],
    )


def test_built_catalog_can_be_audited_and_published(spark, shop, store):
    catalog.build_catalog(spark, shop, store.folder, CAP_OF_TWO)
    assert_dataframe_rows(
        side_files.side_file_audit(spark, store.folder),
        [(make_product_id("B"), "no_image", 1, 1, 0)],
    )
    assert_dataframe_rows(
        side_files.image_format_audit(spark, store.folder).select("id", "n_bytes"),
        [(make_product_id("A"), 1)],
    )
    published_df = silver.publish_catalog(spark, store.folder).select(
        "title", "about", "image_md5"
    )
    assert_dataframe_rows(published_df, [("A", "Warm", md5(b"A")), ("B", "", None)])


def test_csv_append_evolves_schema_preserves_records_and_recovers_from_interruption(
    spark, shop, store, monkeypatch
):
    append_rows(
        shop,
        "bronze_products",
        [(2, make_timestamp(0), "hats/caps", "id", "url", *[None] * 6)],
    )
    initial_rows = collect_rows(silver.append_bronze_csv(spark, shop, store.folder))
    append_rows(
        shop,
        "listing_pages",
        [
            (
                2,
                "tees",
                1,
                make_timestamp(2),
                make_listing_page([make_product_path("A"), make_product_path("D")]),
            )
        ],
    )
    append_rows(
        shop,
        "product_pages",
        [
            (
                2,
                make_product_url("D"),
                1,
                make_timestamp(2),
                make_product_page("D", make_detail_markup("Fit", 'Slim, 32"')),
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "bronze_to_silver", stop)
        silver.append_bronze_csv(spark, shop, store.folder)
    result_df = silver.append_bronze_csv(spark, shop, store.folder).select(
        "record_no", "id", "n_fields"
    )
    assert_dataframe_rows(
        result_df,
        [*((row[1], row[3], 8) for row in initial_rows), (5, make_product_id("D"), 8)],
    )
    assert (
        Path(store.folder, "tees_bronze.csv")
        .read_bytes()
        .endswith(b',"Slim, 32"""\r\n')
    )
    assert spark.read.parquet(f"{store.folder}/silver").count() == 5
    assert_dataframe_rows(
        spark.read.parquet(f"{store.folder}/set_aside_categories"),
        [("hats/caps", "no_file_name")],
    )


def test_builds_catalog_with_custom_shop_settings_and_no_bronze_table(spark, tmp_path):
    append_rows(tmp_path, "categories", [("tees", 0, None)])
    append_rows(tmp_path, "crawl_runs", [])
    append_rows(tmp_path, "assets", [])
    append_rows(
        tmp_path,
        "listing_pages",
        [(1, "tees", 1, make_timestamp(0), "<li><a href=/dp/1></a>")],
    )
    append_rows(
        tmp_path,
        "product_pages",
        [(1, "http://other.example.org/dp/1", 1, make_timestamp(0), "<h1>Tee</h1>")],
    )
    settings = Settings(
        "http://other.example.org",
        default_cap=5_000,
        selectors=Selectors(product_anchor="li > a", title="h1"),
    )
    assert_dataframe_rows(
        catalog.build_catalog(spark, str(tmp_path), settings=settings).select("title"),
        [("Tee",)],
    )


def test_repeated_silver_upsert_changes_only_the_outcome(spark, awkward_dir, tmp_path):
    initial_rows = collect_rows(silver.upsert_silver(spark, awkward_dir, str(tmp_path)))
    assert_dataframe_rows(
        silver.upsert_silver(spark, awkward_dir, str(tmp_path)),
        [(*row[:-1], "kept") for row in initial_rows],
    )


def test_write_images_is_idempotent_and_reports_failed_downloads(
    spark, awkward_dir, tmp_path
):
    initial_rows = collect_rows(
        side_files.write_images(spark, awkward_dir, str(tmp_path))
    )
    assert_dataframe_rows(
        side_files.write_images(spark, awkward_dir, str(tmp_path)), initial_rows
    )
    expected_failures = {
        (r.id, r.image_url)
        for r in brute_force(awkward_dir).records.values()
        if r.image_url and not r.image
    }
    assert_dataframe_rows(
        spark.read.parquet(f"{tmp_path}/failed_downloads"), expected_failures
    )
