"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Filtering stages return the retained documents unchanged, with all their columns. They drop
rows with a null doc_id and deduplicate on doc_id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm.decontamination import decontaminate
from shelfwright.llm.documents import filter_by_keep_flags, read_corpus_table
from shelfwright.llm.exact_duplicates import exact_duplicates
from shelfwright.llm.kneser_ney import train_language_model
from shelfwright.llm.near_duplicates import near_duplicates
from shelfwright.llm.quality import classify_quality, trusted_documents
from shelfwright.llm.queries import packing_manifest
from shelfwright.workspace import scratch_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those that score poorly under a language model trained on trusted documents."""
    model = train_language_model(
        trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return filter_by_keep_flags(docs, classify_quality(docs, model))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the smallest doc_id. Null and empty texts are treated as equal."""
    return filter_by_keep_flags(docs, exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster. Texts with no words are always kept."""
    return filter_by_keep_flags(docs, near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Texts with no words are kept."""
    return filter_by_keep_flags(
        docs, decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per chunk. An empty text yields a single end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
