"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from shelfwright.jobs import JOBS
from shelfwright.operators.bronze_csv import csv_lines
from shelfwright.operators.csv_export import render_csv
from shelfwright.sources.keyed_table import KeyedTable
from shelfwright.sources.schemas import ASSETS, BRONZE_FILES, BRONZE_PRODUCTS
from shelfwright.sources.stores import CatalogStore
from shelfwright.sources.tables import read_table
from tests.support.plans import get_query_plan
from tests.support.tables import make_timestamp


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Return a function that captures a job's checkpoint and result plans, with small-table repartitioning disabled."""
    monkeypatch.setattr("shelfwright.sources.tables.has_few_splits", lambda scan: False)
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    def get_job_plans(name):
        result_df = JOBS[name](spark, awkward_dir)
        return "\n".join([*plans, get_query_plan(result_df)])

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return get_job_plans


@pytest.mark.parametrize(
    ("name", "n_page_tables"),
    [
        ("build_catalog", 2),
        ("link_outcomes", 2),
        ("listing_prices_as_of", 2),
        ("pick_attempt", 1),
        ("price_history", 1),
        ("listing_rank_changes", 1),
        ("collapsed_urls", 1),
    ],
)
def test_pages_are_parsed_once_before_any_shuffle(plans_of, name, n_page_tables):
    plans = plans_of(name)
    parse_subplans = re.findall(r"(?s)MapInArrow.*?FileScan", plans)
    assert len(parse_subplans) == n_page_tables
    assert not any("Exchange" in subplan for subplan in parse_subplans)
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition",
        plans,
    )


@pytest.mark.parametrize(
    "name", ["page_status", "error_bursts", "read_bronze_csv", "category_price_rollup"]
)
def test_jobs_without_html_parsing_stay_in_the_jvm(plans_of, name):
    assert not re.search("Arrow|Python|Pandas", plans_of(name))


@pytest.mark.parametrize(
    "name", ["attach_categories", "crawl_durations", "frequent_urls"]
)
def test_capture_metadata_jobs_prune_html_column(plans_of, name):
    assert "html" not in plans_of(name)


def test_category_filter_is_pushed_down(plans_of):
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(category", plans_of("new_product_links")
    )


def get_shuffles(df):
    """Return the partitioning keys and input columns of each shuffle."""
    pattern = r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)"
    return [
        (keys, columns)
        for columns, keys in re.findall(pattern, get_query_plan(df, "formatted"))
    ]


def test_image_bytes_are_shuffled_once(spark, configure, tmp_path, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written_dfs = []
    monkeypatch.setattr(KeyedTable, "put", lambda _, df: written_dfs.append(df))
    records_df = spark.createDataFrame(
        [("a", "a.jpg", make_timestamp(0), 1)],
        ["id", "image_url", "fetched_at", "run_id"],
    )
    assets_df = spark.createDataFrame(
        [(1, 1, "a.jpg", make_timestamp(0), 200, b"A")], ASSETS.columns
    )
    CatalogStore(spark, str(tmp_path)).write_images(records_df, assets_df)
    assert (
        sum(
            "content" in columns or "first" in columns
            for _, columns in get_shuffles(*written_dfs)
        )
        == 1
    )


def test_bloom_filter_is_applied_before_page_parsing(plans_of):
    assert re.search(
        r"(?s)MapInArrow(?:(?!FileScan).)*_bloom_word(?:(?!FileScan).)*FileScan",
        plans_of("backfill_catalog"),
    )


def test_exported_records_are_not_shuffled_by_category(spark, configure, awkward_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not get_shuffles(render_csv(read_table(spark, awkward_dir, BRONZE_PRODUCTS)))


def test_detail_values_are_not_shuffled_by_position_alone(
    spark, configure, awkward_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = get_shuffles(JOBS["recover_detail_keys"](spark, awkward_dir))
    value_shuffle_keys = [keys for keys, columns in shuffles if "attr_value" in columns]
    assert value_shuffle_keys and all(
        "context" in keys or "record_no" in keys for keys in value_shuffle_keys
    )


def test_csv_records_are_shuffled_in_blocks_that_share_a_header(spark, awkward_dir):
    ((_, columns),) = get_shuffles(
        csv_lines(read_table(spark, awkward_dir, BRONZE_FILES))
    )
    assert "block" in columns and not re.search("content|records", columns)
