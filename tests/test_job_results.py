"""Tests that every job with an exact result matches its DuckDB query or brute-force reference implementation."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwright.jobs import JOBS
from shelfwright.operators.ordering import SLICE_COLUMN, GroupOrder
from tests.support.awkward_shop import make_skewed_shop
from tests.support.expected import EXACT_JOBS, compute_expected_rows
from tests.support.tables import assert_equal_rows, collect_rows, write_tables

ORDERED_JOBS = [
    "new_product_links",
    "link_outcomes",
    "listing_rank_changes",
    "crawl_durations",
    "error_bursts",
    "price_history",
    "listing_prices_as_of",
    "category_price_rollup",
    "price_outliers",
]


def run_concurrently(run_job, job_names):
    """Return a completed `run_job` future per job name. Small jobs mostly wait, so they run concurrently."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, JOBS[name]) for name in job_names}


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large inputs by disabling partition coalescing and automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_concurrently(
        lambda job: collect_rows(job(spark, sample_dir)), EXACT_JOBS
    )


@pytest.fixture(scope="module")
def awkward_results(as_if_large, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        for limit in ("grouping._MAX_PUSHED_VALUES", "selection.MAX_TOP_ROWS"):
            patch.setattr(f"shelfwright.operators.{limit}", 1)
        return run_concurrently(
            lambda job: collect_rows(job(as_if_large, awkward_dir)), EXACT_JOBS
        )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hot"), **make_skewed_shop())


@pytest.fixture(scope="module")
def hot_results(as_if_large, hot_dir):
    original_sliced = GroupOrder.sliced
    thread_state = threading.local()

    def spy_sliced(order, df):
        sliced_df = original_sliced(order, df)
        thread_state.n_slices = max(
            thread_state.n_slices, sliced_df.select(SLICE_COLUMN).distinct().count()
        )
        return sliced_df

    def run_job(job):
        thread_state.n_slices = 0
        return collect_rows(job(as_if_large, hot_dir)), thread_state.n_slices

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GroupOrder, "sliced", spy_sliced)
        return run_concurrently(run_job, ORDERED_JOBS)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_tables(sample_results, sample_dir, name):
    assert_equal_rows(
        sample_results[name].result(), compute_expected_rows(name, sample_dir)
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_edge_cases_above_size_thresholds(
    awkward_results, awkward_dir, name
):
    expected = compute_expected_rows(name, awkward_dir)
    assert expected
    assert_equal_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_matches_reference_when_skewed_group_is_split(hot_results, hot_dir, name):
    rows, n_slices = hot_results[name].result()
    assert n_slices > 2
    assert_equal_rows(rows, compute_expected_rows(name, hot_dir))


@pytest.mark.parametrize(
    "name",
    [
        "resume_catalog_runs",
        "export_bronze_csv",
        "append_bronze_csv",
        "realign_bronze_csv",
        "product_families",
        "frequent_urls",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []


def test_only_estimates_and_models_lack_an_exact_result():
    inexact_modules = {
        job.__module__
        for name, job in JOBS.items()
        if name not in [*EXACT_JOBS, "realign_bronze_csv"]
    }
    assert inexact_modules == {
        "shelfwright.plans.estimates",
        "shelfwright.plans.models",
    }
