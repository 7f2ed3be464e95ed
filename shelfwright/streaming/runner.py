"""Helpers for reading landing tables as streams and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources import filesystem
from shelfwright.sources.schemas import Table
from shelfwright.sources.tables import has_few_splits, read_table

FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int,
    parse: bool = False,
) -> DataFrame:
    """Read a table's incoming Parquet files as a stream with its declared schema.

    With `parse`, a table with too few splits is repartitioned across all cores, as in `read_for_parsing`.
    """
    static_df = read_table(spark, folder, table)
    path = filesystem.escape_glob(table.path(folder))
    if filesystem.is_file(spark, table.path(folder)):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.columns).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(path)
    return (
        stream_df.repartition(spark.sparkContext.defaultParallelism)
        if parse and has_few_splits(static_df)
        else stream_df
    )


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
) -> None:
    """Call `process_batch` on each micro-batch available since the checkpoint, then stop.

    A batch can be replayed after a restart, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
