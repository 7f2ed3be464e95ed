"""Global row numbering without a single-partition window."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from shelfwright.workspace import checkpoint

# `monotonically_increasing_id` stores the position within the partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with zero-based row numbers in `output_col`, and the row count.

    Rows are numbered in `order_by` order. Ties get consecutive numbers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Spark samples the data to choose range boundaries, so checkpoint to keep the partitioning stable.
    checkpointed = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS)
    position = col(output_col) % (1 << _POSITION_BITS)
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    return checkpointed.withColumn(
        output_col, partition_offset(partition_id, sizes) + position
    ), sum(sizes.values())


def partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the total size of all partitions before `partition_id`."""
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"),
        partition_id.cast("int"),
    )
