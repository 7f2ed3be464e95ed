"""Streaming state kept in a table partitioned by event date, to avoid an unbounded state store."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence
from pyspark.sql.types import StructType

from shelfwright.functions.clock import utc_day
from shelfwright.sources import filesystem
from shelfwright.sources.parquet import empty_table
from shelfwright.sources.sinks import partitioned_writer


@dataclass(frozen=True)
class DailyLog:
    """Append-only log partitioned by the UTC date of `fetched_at`. Partitions never expire, so late data is kept."""

    spark: SparkSession
    path: str
    columns: StructType

    def append(self, df: DataFrame) -> None:
        """Append rows to the log. Not idempotent: a replayed batch writes duplicates."""
        dated_df = df.select(*self.columns.names, utc_day("fetched_at").alias("day"))
        partitioned_writer(dated_df, ["day"], sort_by=["fetched_at"]).mode(
            "append"
        ).parquet(self.path)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Other partitions are pruned before their files are listed."""
        folders = filesystem.glob_paths(self.spark, self.path, "day=*")
        if days is not None:
            folders = [
                folder
                for folder in folders
                if date.fromisoformat(folder.rpartition("=")[2]) in days
            ]
        if not folders:
            return empty_table(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(
            *map(filesystem.escape_glob, folders)
        )


def collect_fetch_dates(df: DataFrame, margin_seconds: int = 0) -> set[date]:
    """Collect the distinct UTC dates within `margin_seconds` of any row's `fetched_at`."""
    margin = make_dt_interval(secs=lit(margin_seconds))
    days = sequence(
        utc_day(col("fetched_at") - margin), utc_day(col("fetched_at") + margin)
    )
    return {day for (day,) in df.select(explode(days)).distinct().collect()}
