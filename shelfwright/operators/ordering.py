"""Skew-tolerant row numbers, running sums and previous values within groups.

A window function processes each group in a single task. Here the rows are first range-partitioned by (keys, order)
into slices of roughly equal size, so a hot key spans many slices. Windows run per slice, and each group's aggregate
from earlier slices is carried into the later ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfwright.workspace import checkpoint

SLICE_COLUMN = "_slice"

_UNSLICED = -1


@dataclass(frozen=True)
class GroupOrder:
    """Window operations over rows grouped by non-null `keys` and sorted ascending by `order`.

    Call `sliced` once. The other methods take its result, or a derived DataFrame that keeps the slice column.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column. Only hot keys, those that fill a whole partition, stay split across slices."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        # Spark samples the data to choose range boundaries, so checkpoint to keep them stable.
        with_slice = checkpoint(
            partitioned.withColumn(SLICE_COLUMN, spark_partition_id())
        )
        key_hash = xxhash64(*self.keys)
        hash_ranges = (
            with_slice.groupBy(SLICE_COLUMN)
            .agg(F.min(key_hash), F.max(key_hash))
            .collect()
        )
        hot_hashes = {
            min_hash for _, min_hash, max_hash in hash_ranges if min_hash == max_hash
        }
        return with_slice.withColumn(
            SLICE_COLUMN,
            when(key_hash.isin(hot_hashes), col(SLICE_COLUMN)).otherwise(_UNSLICED),
        )

    def number(self, sliced_df: DataFrame, output_col: str) -> DataFrame:
        """Add a one-based row number within each group."""
        return self.running_sum(sliced_df, output_col, lit(1))

    def running_sum(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the group's running sum of a non-null integer or boolean `value`, including the current row."""
        value = value.cast("bigint")
        with_carry = self._with_carry(sliced_df, F.sum(value), F.sum)
        slice_sum = F.sum(value).over(
            self._in_slice().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return with_carry.withColumn(
            output_col, slice_sum + coalesce("_carry", lit(0))
        ).drop("_carry")

    def previous(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the last non-null `value` among the group's preceding rows, or null if there is none."""
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
        with_carry = self._with_carry(sliced_df, last_in_slice, _last_non_null)
        prev_in_slice = _last_non_null(value).over(
            self._in_slice().rowsBetween(Window.unboundedPreceding, -1)
        )
        return with_carry.withColumn(
            output_col, coalesce(prev_in_slice, "_carry")
        ).drop("_carry")

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _with_carry(
        self, sliced_df: DataFrame, slice_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        earlier_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_values = (
            sliced_df.filter(col(SLICE_COLUMN) != _UNSLICED)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(slice_agg.alias("_summary"))
            .select(
                *self.keys,
                SLICE_COLUMN,
                combine("_summary").over(earlier_slices).alias("_carry")
            )
            .filter(col("_carry").isNotNull())
        )
        # Safe to broadcast: only a slice's first group can start earlier, so there is at most one carry per partition.
        return sliced_df.join(
            broadcast(carry_values), [*self.keys, SLICE_COLUMN], "left"
        )


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)
