"""Queries that run each operator on a full input table and reduce large output columns to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfwright.llm.decontamination import decontaminate
from shelfwright.llm.documents import (
    select_text_bytes,
    read_corpus_table,
    repartition_if_small,
)
from shelfwright.llm.exact_duplicates import exact_duplicates, normalized_text
from shelfwright.llm.kneser_ney import train_language_model
from shelfwright.llm.main_text import extract_main_text
from shelfwright.llm.near_duplicates import near_duplicates
from shelfwright.llm.packing import tokenize_into_pieces, pack_pieces
from shelfwright.llm.personal_data import find_personal_data, fit_span_classifier
from shelfwright.llm.personal_kinds import BASE_KINDS
from shelfwright.llm.quality import classify_quality, trusted_documents
from shelfwright.llm.repeats import remove_repeats
from shelfwright.llm.sharding import assign_shards
from shelfwright.llm.token_store import read_token_store, write_token_store
from shelfwright.llm.tokens import tokenizer_file
from shelfwright.workspace import output_folder


def extract_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    articles = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def remove_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; return counts and a hash of the remaining text."""
    return remove_repeats(
        repartition_if_small(_read_documents(spark, input_dir))
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packing_manifest(repartition_if_small(_read_documents(spark, input_dir)))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE and return the packed pieces, each with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return pack_pieces(pieces, carried=crc32).withColumnRenamed("ids", "ids_crc32")


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its canonical document."""
    return near_duplicates(repartition_if_small(_read_documents(spark, input_dir)))


def find_exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and its canonical document."""
    return exact_duplicates(
        _read_documents(spark, input_dir),
        sha2(normalized_text(), 256).alias("text_sha256"),
    )


def report_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest for the base kinds."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    docs = _read_documents(spark, input_dir)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in BASE_KINDS],
        sha2(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def store_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the grammar-compressed `tokens` store, then read it back and checksum the token ids."""
    path = f"{output_folder(spark, output_dir)}/tokens"
    write_token_store(
        _read_documents(spark, input_dir),
        path,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return (
        read_token_store(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def shard_documents(
    spark: SparkSession, input_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard, slot and stored size (text bytes plus an 8-byte id)."""
    doc_sizes = select_text_bytes(_read_documents(spark, input_dir)).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_sizes, n_shards, ["doc_id", "text_crc32"]).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def rate_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it passes."""
    docs = _read_documents(spark, input_dir)
    trusted_docs = trusted_documents(
        docs, read_corpus_table(spark, input_dir, "labels")
    )
    return classify_quality(docs, train_language_model(trusted_docs))


def find_benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count of words that overlap a benchmark item, and a digest of the matched item ids."""
    return decontaminate(
        repartition_if_small(_read_documents(spark, input_dir)),
        read_corpus_table(spark, input_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _array_size(items: Column | str) -> Column:
    return size(items).cast("bigint")


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")
