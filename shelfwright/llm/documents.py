"""Read a corpus and filter it by an operator's keep flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct

from shelfwright.operators.grouping import (
    join_lookup,
    bloom_prefilter,
    get_top_k_per_key,
)
from shelfwright.sources import filesystem
from shelfwright.sources.tables import has_few_splits
from shelfwright.workspace import checkpoint_and_release


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(
        filesystem.escape_glob(f"{folder.rstrip('/')}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few splits to use all cores."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )


def coalesce_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` as UTF-8 bytes (the format tasks expect), and any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce_empty().cast("binary").alias("text"),
        *extra_cols,
    )


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose bigint `doc_id` is in `doc_ids`. A Bloom filter drops most others before the shuffle."""
    ids = doc_ids.select(col("doc_id").cast("bigint"))
    return join_lookup(
        bloom_prefilter(docs, ids, ["doc_id"]), ids.distinct(), ["doc_id"], "left_semi"
    )


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the retained documents with all their columns, given a (doc_id, kept) flag for every row.

    Rows with a null doc_id are dropped, since no result can refer to them. For a duplicate doc_id, the row with the
    smallest text is retained if any flag for that id is true. Only rows that a Bloom filter marks as possibly
    rejected or duplicated are shuffled.
    """
    per_id = keep_flags.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    ids_to_check = checkpoint_and_release(
        per_id.filter("not kept or n_rows > 1").drop("n_rows")
    )
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row")).filter(
        "doc_id is not null"
    )
    candidates = join_lookup(
        bloom_prefilter(rows, ids_to_check, ["doc_id"]),
        ids_to_check,
        ["doc_id"],
        "left",
    )
    retained = get_top_k_per_key(
        candidates.filter("kept is not false"), ["doc_id"], ["row.text"], 1, "place"
    )
    return (
        bloom_prefilter(rows, ids_to_check, ["doc_id"], "left_anti")
        .select("row.*")
        .union(retained.select("row.*"))
    )
