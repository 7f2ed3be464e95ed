"""Test that streaming results are independent of batching, input order, restarts and replays."""

from pathlib import Path

import pytest

from shelfwright.jobs import JOBS
from shelfwright.streaming import ingest
from tests.support.awkward_shop import make_edge_case_shop
from tests.support.expected import compute_expected_rows
from tests.support.pages import make_product_page
from tests.support.tables import (
    assert_dataframe_rows,
    make_timestamp,
    append_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_bronze_to_silver": ["bronze_files"],
    "stream_page_health": ["product_pages"],
    "stream_new_links": ["listing_pages"],
    "stream_pick_attempt": ["product_pages"],
    "stream_latest_products": ["product_pages"],
    "stream_image_matches": ["product_pages", "assets"],
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_out_of_order_input_restart_and_batch_replay(
    spark, awkward_dir, tmp_path, name
):
    tables = make_edge_case_shop()
    streamed_rows = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    landing_dir = write_tables(
        tmp_path / "landing",
        **tables,
        **{table: rows[::3] for table, rows in streamed_rows.items()},
    )
    job_dirs = landing_dir, str(tmp_path / "out"), str(tmp_path / "checkpoint")
    JOBS[name](spark, *job_dirs)
    delete_last_commit(job_dirs[2])
    for table, rows in streamed_rows.items():
        append_rows(landing_dir, table, rows[1::3])
        append_rows(landing_dir, table, rows[2::3])
    assert_dataframe_rows(
        JOBS[name](spark, *job_dirs, files_per_batch=1),
        compute_expected_rows(name, awkward_dir),
    )


@pytest.mark.parametrize("name", ["stream_page_health", "stream_image_matches"])
def test_late_data_is_processed_without_state_store(spark, tmp_path, name):
    page = make_product_page("Tee", "<img id=imgTag src=a.jpg>")
    max_offset = 35 * 86_400 - 1
    landing_dir = write_tables(tmp_path / "landing")
    for page_offset, asset_offset in [(0, max_offset), (max_offset, 0)]:
        append_rows(
            landing_dir,
            "product_pages",
            [
                (1, f"url-{page_offset}", 1, make_timestamp(page_offset), page),
                (1, "copy", 1, make_timestamp(max_offset), page),
            ],
        )
        append_rows(
            landing_dir,
            "assets",
            [(asset_offset, 1, "a.jpg", make_timestamp(asset_offset + 60), 200, b"")],
        )
        result_df = JOBS[name](spark, landing_dir, str(tmp_path / "out"))
    assert_dataframe_rows(result_df, compute_expected_rows(name, landing_dir))
    assert not list((tmp_path / "out").rglob("state"))


def test_invalid_files_and_records_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.stream_bronze_to_silver(spark, awkward_dir, str(tmp_path))
    reasons = {
        row.reason
        for row in ingest.csv_quarantine(spark, str(tmp_path)).read().collect()
    }
    assert reasons == {
        "wrong_name",
        "unreadable",
        "empty",
        "wrong_header",
        "cut_off",
        "no_id",
    }
