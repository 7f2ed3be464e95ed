import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwright.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.tables import assert_dataframe_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_different_seeds_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        *(FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_shard_and_slot_depend_only_on_rank(spark, many_partitions):
    df = spark.range(500).selectExpr("id * 7 - 100 as doc_id").repartition(4)
    positions = FeistelPermutation(500).forward(np.arange(500)).tolist()
    assert_dataframe_rows(
        assign_shards(df, 24),
        [(n * 7 - 100, pos % 24, pos // 24) for n, pos in enumerate(positions)],
    )


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
    ]
    write_shards(
        assign_shards(documents(spark, rows, "shard", "slot"), 3),
        str(tmp_path / "shards"),
    )
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        for shard in range(3)
    ]
    assert [[row["slot"] for row in shard] for shard in shards] == [
        list(range(size)) for size in (5, 4, 4)
    ]
    assert sorted(
        ((row["doc_id"], row["text"]) for shard in shards for row in shard), key=str
    ) == sorted(rows, key=str)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
