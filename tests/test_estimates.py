"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from operator import attrgetter as by

import pytest
from pyspark.sql.functions import col, lit

from shelfwright.operators import sketches
from shelfwright.plans import estimates
from shelfwright.sources.sinks import replace_table
from tests.support.brute_force import (
    PRODUCT_FIELDS,
    PRODUCT,
    brute_force,
    group_rows,
    cast_fields,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_product_counts_are_within_five_percent(spark, folder):
    links = brute_force(folder).links
    expected_groups = group_rows(
        links,
        lambda link: (
            link.category,
            str(link.fetched_at.date() - timedelta(link.fetched_at.weekday())),
        ),
    )
    expected_groups |= group_rows(links, lambda link: (link.category, "all"))
    rows = estimates.approx_listed_products(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected_groups)
    for row in rows:
        n_products = len({link.id for link in expected_groups[row[:2]]})
        assert row.n_links == len(expected_groups[row[:2]])
        assert abs(row.approx_products - n_products) <= max(2, 0.05 * n_products)


def test_price_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    prices = [
        (record.category, *cast_fields(*by(*PRODUCT_FIELDS)(record))[1:3])
        for record in brute_force(folder).bronze
    ]
    groups = group_rows(
        [price for price in prices if price[2]], lambda price: price[::2]
    )
    rows = estimates.approx_price_quantiles(spark, folder).collect()
    assert len(rows) == 6 * len(groups)
    for row in rows:
        amounts = sorted(price[1] for price in groups[row[:2]])
        target_rank, tolerance = row.pct * len(amounts) / 100, 0.01 * len(amounts) + 1
        ranks = range(
            bisect_left(amounts, row.approx_amount) + 1,
            bisect_right(amounts, row.approx_amount) + 1,
        )
        assert row.n_prices == len(amounts) and any(
            abs(rank - target_rank) <= tolerance for rank in ranks
        )


def test_seen_filter_has_no_false_negatives(spark, folder):
    reference = brute_force(folder)
    rows = estimates.approx_seen_filter(spark, folder).collect()
    assert sorted(map(PRODUCT, rows)) == sorted(set(map(PRODUCT, reference.links)))
    assert all(row.maybe_seen for row in rows if PRODUCT(row) in reference.saved)
    false_positive_flags = [
        row.maybe_seen for row in rows if PRODUCT(row) not in reference.saved
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_large_seen_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    n_products = 300_000
    saved_df = spark.range(n_products).select(
        lit("tees").alias("category"), col("id").cast("string")
    )
    filter_df = replace_table(sketches.build_seen_filter(saved_df), str(tmp_path))
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < 3 * n_products
    assert (
        sketches.probe_seen_filter(saved_df, filter_df).filter("maybe_seen").count()
        == n_products
    )
    other_category_df = saved_df.withColumn("category", lit("hats"))
    assert (
        sketches.probe_seen_filter(other_category_df, filter_df)
        .filter("maybe_seen")
        .count()
        < 0.005 * n_products
    )


def test_empty_seen_filter_matches_nothing(spark):
    products_df = spark.createDataFrame([("tees", "a")], "category string, id string")
    assert (
        sketches.probe_seen_filter(
            products_df, sketches.build_seen_filter(products_df.limit(0))
        )
        .first()
        .maybe_seen
        is False
    )


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    counts = Counter({"third": 20_000, "just frequent": 600, "too rare": 299})
    counts.update(f"single-{i}" for i in range(60_000 - counts.total()))
    pages_df = spark.createDataFrame(zip(counts.elements()), "url string").repartition(
        8
    )
    rows = sketches.frequent_urls(pages_df).collect()
    assert {row.url for row in rows} == {"third", "just frequent"}
    assert all(
        row.n_total == 60_000 and abs(row.approx_rows - counts[row.url]) <= 300
        for row in rows
    )
