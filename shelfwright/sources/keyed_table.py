"""Merge-on-read upserts on plain Parquet.

Rewriting a table in place loses data if the job is interrupted, and costs a full rewrite even for a small change.
Instead, each write goes to a new `commit=N` folder with only the changed rows, and becomes visible once its marker
file exists. Nothing is ever overwritten or deleted. Commits are compacted so that a reader never merges more than
`_MAX_LIVE_COMMITS`, and each has a Bloom filter on the last key column, so point lookups skip most of the table.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct
from pyspark.sql.types import StructType

from shelfwright.operators.grouping import make_value_filter, get_latest_per_key
from shelfwright.sources import filesystem
from shelfwright.sources.parquet import empty_table, bloom_filter_options
from shelfwright.sources.sinks import partitioned_writer
from shelfwright.workspace import checkpoint

# Commit types: a full snapshot, the compacted changes since the last snapshot, or the changes from a single write.
_SNAPSHOT = "_SNAPSHOT"
_FOLDED = "_FOLDED"
_CHANGES = "_CHANGES"
_MAX_LIVE_COMMITS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per non-null `key`, optionally partitioned by the string column `divided_by`.

    Rows are conformed to the `columns` schema: extra columns are dropped, and missing ones are filled with nulls.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    divided_by: str | None = None

    def read(self, *projection: Column | str) -> DataFrame:
        """Return the current rows, or only their key and a `projection` that is evaluated before any shuffle.

        The result is a snapshot and is not affected by later commits.
        """
        return self._current(
            self._live_commits(),
            lambda df: (
                df.select(*self.key, *projection, "commit") if projection else df
            ),
        )

    def rows_for(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`, which is evaluated more than once."""
        return self._around(df).join(
            df.select(*self.key).distinct(), list(self.key), "left_semi"
        )

    def put(self, df: DataFrame) -> None:
        """Insert or replace rows by key without comparing versions. Keys in `df` must be unique."""
        commits = self._live_commits()
        commits.append(self._commit(df, _CHANGES if commits else _SNAPSHOT))
        if len(commits) >= _MAX_LIVE_COMMITS:
            snapshot_size, *change_sizes = (
                filesystem.size_in_bytes(self.spark, folder) for folder in commits
            )
            if sum(change_sizes) >= snapshot_size:
                self.compact()
            else:
                self._commit(self._current(commits[1:]), _FOLDED)

    def newer(self, df: DataFrame, version: Sequence[Column | str]) -> DataFrame:
        """Return the row with the highest `version` per key, unless the stored version is equal or higher."""
        changes = get_latest_per_key(self._conformed(df), self.key, version)
        if not self.exists():
            return changes
        changes = checkpoint(changes)
        stored_version = col("stored_version")
        existing = self._around(changes).select(
            *self.key, struct(*version).alias("stored_version")
        )
        joined = changes.join(existing, list(self.key), "left")
        return joined.filter(
            stored_version.isNull() | (struct(*version) > stored_version)
        ).drop("stored_version")

    def upsert(self, df: DataFrame, version: Sequence[Column | str]) -> None:
        """Upsert rows, keeping the highest `version` per key. Upserts are idempotent and order-independent."""
        self.put(self.newer(df, version))

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._live_commits())

    def compact(self) -> None:
        """Write the current rows as a new snapshot. Runs at the commit limit if changes reach the snapshot's size."""
        self._commit(self.read(), _SNAPSHOT)

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by a later commit, which a retention policy may delete."""
        commits = self._live_commits()
        return [
            folder
            for folder in self._all_folders()
            if commits and folder < commits[-1] and folder not in commits
        ]

    def _around(self, df: DataFrame) -> DataFrame:
        return self._current(
            self._live_commits(), make_value_filter(df, self.key[-1], exact=False)
        )

    def _current(
        self,
        commits: list[str],
        pushdown: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        base = pushdown(self._scan(commits[:1])).drop("commit")
        if len(commits) <= 1:
            return base
        changes = pushdown(self._scan(commits[1:]))
        if len(commits) > 2:
            # Keys are unique within a commit, so each window partition is bounded by the number of commits.
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            changes = changes.withColumn("age", recency_rank).filter(col("age") == 1)
        unchanged = base.join(changes.select(*self.key), list(self.key), "left_anti")
        return changes.select(*base.columns).unionByName(unchanged)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.columns))

    def _all_folders(self) -> list[str]:
        return filesystem.glob_paths(self.spark, self.path, "commit=*")

    def _live_commits(self) -> list[str]:
        commits = []
        for marker in filesystem.glob_paths(
            self.spark, self.path, f"commit=*/{{{_SNAPSHOT},{_FOLDED},{_CHANGES}}}"
        ):
            folder, _, commit_type = marker.rpartition("/")
            commits = [
                *{_SNAPSHOT: [], _FOLDED: commits[:1], _CHANGES: commits}[commit_type],
                folder,
            ]
        return commits

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.columns}, commit bigint")
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(filesystem.escape_glob, folders)).select(*schema.names)
        return df.fillna({self.divided_by: ""}) if self.divided_by else df

    def _commit(self, df: DataFrame, commit_type: str) -> str:
        # An interrupted write leaves a folder without a marker. It is skipped, and its commit id is never reused.
        commit_id = (
            max(
                (int(re.search(r"\d+\Z", folder)[0]) for folder in self._all_folders()),
                default=0,
            )
            + 1
        )
        folder = f"{self.path}/commit={commit_id:010d}"
        df = self._conformed(df)
        writer = (
            partitioned_writer(df, [self.divided_by]) if self.divided_by else df.write
        )
        writer.options(**bloom_filter_options(self.key[-1])).parquet(folder)
        filesystem.create_marker(self.spark, f"{folder}/{commit_type}")
        return folder
