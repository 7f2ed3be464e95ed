"""Deterministic shuffling into shards of equal row counts, using a Feistel permutation of the row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from shelfwright.llm.hashing import mix64, random_words
from shelfwright.llm.numbering import number_rows

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of `range(size)` that is computed independently for each value.

    A balanced Feistel network permutes the smallest even number of bits that covers the range. It is reapplied to
    out-of-range results (cycle walking; Black and Rogaway, 2002), at most four times on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, random_words(self.seed, _ROUNDS))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original row number for each shuffled position (`slot * n_shards + shard`)."""
        return self._walk(positions, random_words(self.seed, _ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        half_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & half_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot` in it, consecutive from 0. Shard sizes differ by at most one row.

    The result depends only on each row's rank by `order_by` and on the seed, not on the input partitioning. Nulls
    sort first. Tied rows, including duplicates, get distinct positions in an unspecified order. Existing shard and
    slot columns are replaced, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    numbered, n_rows = number_rows(df, order_by, "slot")
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = numbered.withColumn("shard", permute("slot")).drop("slot")
    return permuted.withColumns(
        {
            "shard": (col("shard") % n_shards).cast("int"),
            "slot": expr(f"shard div {n_shards}"),
        }
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
