"""Tests for operators that split large groups, with thresholds lowered so that small inputs trigger a split."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    md5,
    spark_partition_id,
    when,
)

from shelfwright.operators.bronze import LEADING_COLUMNS, preview
from shelfwright.operators.bronze_csv import csv_records
from shelfwright.operators.components import connected_components
from shelfwright.operators.grouping import (
    count_by_key,
    join_wide_rows,
    join_lookup,
    make_value_filter,
    bloom_prefilter,
    get_top_k_per_key,
)
from shelfwright.operators.ordering import SLICE_COLUMN, GroupOrder
from shelfwright.operators.replay import replay_runs
from shelfwright.sources.schemas import BRONZE_FILES, CORE_FIELDS
from shelfwright.sources.sinks import small_partition_writer
from tests.support.brute_force import group_rows
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_dataframe_rows, make_timestamp

SAVES_SCHEMA = "run_id bigint, category string, id string"
CANDIDATES_SCHEMA = f"{SAVES_SCHEMA}, page_no int, link_pos int, cap int"


def test_prefix_scans_span_slices_of_skewed_group(spark, many_partitions):
    rng = random.Random(0)
    sparse_notes = ["x" * i if i % 290 < 5 else None for i in range(600)]
    rows = [
        (rng.choice("abhhhhhhz"), i, rng.randrange(9), note)
        for i, note in enumerate(sparse_notes)
    ]
    order = GroupOrder(["key"], ["turn"])
    sliced_df = order.sliced(
        spark.createDataFrame(rows, "key string, turn int, weight int, note string")
    )
    hot_key_slices = count_by_key(
        sliced_df.filter("key = 'h'"), [SLICE_COLUMN], "n"
    ).collect()
    assert max(row.n for row in hot_key_slices) < len(rows) / 5
    result_df = order.previous(
        order.running_sum(order.number(sliced_df, "n"), "sum", col("weight")),
        "last",
        col("note"),
    )
    expected = []
    for group in group_rows(rows, lambda row: row[0]).values():
        running_sums = accumulate(row[2] for row in group)
        forward_filled_notes = accumulate(
            (row[3] for row in group), lambda acc, note: acc if note is None else note
        )
        expected += zip(
            (row[1] for row in group),
            range(1, 601),
            running_sums,
            [None, *forward_filled_notes],
        )
    assert_dataframe_rows(result_df.select("turn", "n", "sum", "last"), expected)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, -1).otherwise(col("id"))
    df = spark.range(40_000).select(
        skewed_key.alias("key"), md5(col("id").cast("string")).alias("text")
    )
    joined_df = join_lookup(df, count_by_key(df, ["key"], "n"), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("text"), F.max("n"))
    )


def test_wide_row_join_distributes_hot_key_across_tasks(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    wide_df = spark.createDataFrame(
        [(0, "hot"), (0, "hot"), (1, "cold"), (2, "unwanted")],
        "key bigint, body string",
    )
    df = spark.range(400).withColumn("key", (col("id") < 5).cast("bigint"))
    joined_rows = (
        join_wide_rows(df, wide_df, "key", rows_per_task=20)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.body) for row in joined_rows) == [
        (n, "cold" if n < 5 else "hot") for n in range(400)
    ]
    assert len({row.task for row in joined_rows}) > 4


def test_csv_record_numbers_are_preserved_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.bronze_csv._RECORDS_KEPT_TOGETHER", 3)
    ids_by_path = {
        f"{n}/hats_bronze.csv": [f"id{i}" for i in range(1, n + 1)] for n in range(8)
    }
    files = [
        (path, make_timestamp(0), "\r\n".join([",".join(CORE_FIELDS), *ids]))
        for path, ids in ids_by_path.items()
    ]
    records_df = csv_records(spark.createDataFrame(files, BRONZE_FILES.columns)).select(
        "file_path", "record_no", "id"
    )
    assert_dataframe_rows(
        records_df,
        [
            (path, *record)
            for path, ids in ids_by_path.items()
            for record in enumerate(ids, 1)
        ],
    )


def test_small_and_skewed_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(400).withColumn(
        "key", greatest(lit(0), floor(col("id") / 10) - 19)
    )
    small_partition_writer(df, ["key"], ["id"]).parquet(str(tmp_path / "table"))
    part_files = group_rows(
        tmp_path.glob("table/key=*/part-*"), lambda file: file.parent.name == "key=0"
    )
    assert all(
        len({file.name.split("-")[1] for file in part_files[is_skewed]}) >= 4
        for is_skewed in (True, False)
    )
    assert_dataframe_rows(
        spark.read.parquet(str(tmp_path / "table")),
        [tuple(row) for row in df.collect()],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert ", 3, Partial" in get_executed_plan(
        get_top_k_per_key(df, ["key"], ["id"], 3, "place")
    )


@pytest.mark.parametrize("n_wanted", [0, 3, 1_500])
def test_value_filter_keeps_matching_rows_via_predicate_or_join(spark, n_wanted):
    keys_df = spark.range(n_wanted)
    assert (
        spark.range(2_000)
        .transform(make_value_filter(keys_df.union(keys_df), "id"))
        .count()
        == n_wanted
    )


@pytest.mark.parametrize("n_wanted", [0, 5, 3_000_000])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, n_wanted
):
    df = spark.range(n_wanted + 100_000)
    keys_df = spark.range(n_wanted)
    match_counts = (
        bloom_prefilter(df, keys_df, ["id"])
        .agg(count_if(col("id") < n_wanted), count("*"))
        .first()
    )
    assert n_wanted == match_counts[0] <= match_counts[1] < n_wanted + 1_000
    assert (
        bloom_prefilter(df, keys_df, ["id"], "left_anti").count()
        == df.count() - match_counts[1]
    )


def test_preview_deduplicates_before_limiting(spark):
    rows = [(record_id, *"x" * 8) for record_id in [1] * 500 + [2, 3, 4]]
    assert [
        row.record_id
        for row in preview(spark.createDataFrame(rows, LEADING_COLUMNS), 3).collect()
    ] == [1, 2, 3]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("star", f"star{n}") for n in range(200)]
    edges = [
        *chain,
        *star,
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    assignments = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    components = [
        sorted(row.node for row in rows)
        for rows in group_rows(assignments, lambda row: row.component).values()
    ]
    assert sorted(components) == [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, star, ["xyz"])
    ]


def make_overlapping_candidates():
    rng = random.Random(1)
    return [
        (run_id, category, f"p{product}", position // 4, position % 4, cap)
        for category, n_runs in [("hot", 14), ("small", 2)]
        for run_id in range(n_runs)
        for cap in [rng.choice([-1, 0, 1, 2, 2, 3, 3])]
        for position, product in enumerate(
            sorted(
                rng.sample(range(22), 14 if run_id % 6 == 1 else 6),
                key=lambda n: n + rng.random() * 4,
            )
        )
    ]


def simulate_sequential_runs(candidates):
    saved_rows = []
    for run_id, category, product_id, _, _, cap in candidates:
        is_below_cap = sum(row[:2] == (run_id, category) for row in saved_rows) < cap
        if is_below_cap and all(
            row[1:] != (category, product_id) for row in saved_rows
        ):
            saved_rows.append((run_id, category, product_id))
    return saved_rows


@pytest.mark.parametrize("stretch_rows", [13, 45, 10_000])
def test_replay_matches_sequential_runs(spark, stretch_rows):
    candidates = make_overlapping_candidates()
    saved_df = replay_runs(
        spark.createDataFrame(candidates, CANDIDATES_SCHEMA),
        spark.createDataFrame([], SAVES_SCHEMA),
        stretch_rows,
    )
    assert_dataframe_rows(saved_df, simulate_sequential_runs(candidates))


def test_replay_returns_remaining_rows_after_partial_save(spark):
    candidates = make_overlapping_candidates()
    all_rows = simulate_sequential_runs(candidates)
    remaining_df = replay_runs(
        spark.createDataFrame(candidates, CANDIDATES_SCHEMA),
        spark.createDataFrame(all_rows[1::2], SAVES_SCHEMA),
    )
    assert_dataframe_rows(remaining_df, all_rows[::2])
