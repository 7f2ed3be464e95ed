"""On-disk storage for token ids, with per-shard grammar compression and random access.

A store is a directory with two Parquet tables. `shards` has one row per shard of consecutive documents, with their
ids and lengths and the shard's grammar. `parts` has the token count of each write partition, used to convert a shard's
offset within its partition to a corpus offset. It is written last, so it also marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwright.llm.documents import select_text_bytes
from shelfwright.llm.grammar import Grammar, compress, pack_numbers, unpack_numbers
from shelfwright.llm.numbering import partition_offset
from shelfwright.llm.ragged import CHUNK_BYTES, Ragged, lengths_to_offsets, text_chunks
from shelfwright.llm.tokens import document_encoder
from shelfwright.sources.parquet import read_parquet

_SHARD_SCHEMA = (
    "part bigint, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths binary, "
    "n_terminals bigint, rules binary, rule_lengths binary, sequence binary"
)
_PART_SCHEMA = "part bigint, n_tokens bigint"

# Rows are large, so Parquet must check the row group size after every row.
_WRITER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = CHUNK_BYTES,
) -> None:
    """Tokenize documents and write them to a new store in ascending doc_id order, each followed by `end_id`.

    A shard holds about `shard_bytes` of text, or a single longer document. Null or empty text produces only `end_id`.
    Null ids sort first, and rows with duplicate ids are all stored, ordered by text. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    encode = document_encoder(spark, tokenizer_path, end_id)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for rows, texts in text_chunks(batches, shard_bytes):
            token_ids = encode(texts)
            grammar = compress(token_ids.values)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(token_ids.values)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "doc_lengths": [pack_numbers(token_ids.lengths)],
                    "n_terminals": [grammar.n_terminals],
                    "rules": [pack_numbers(grammar.rules.ravel())],
                    "rule_lengths": [pack_numbers(grammar.rule_lengths)],
                    "sequence": [pack_numbers(grammar.sequence)],
                }
            )
            start += len(token_ids.values)

    sorted_df = (
        select_text_bytes(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_df.mapInArrow(encode_shards, _SHARD_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/shards")
    parts_df = (
        read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts_df.write.parquet(f"{path}/parts")


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read one row per stored document: `doc_id`, its `start` offset in the corpus, `n_tokens` and its token `ids`.

    The ids are little-endian unsigned 32-bit integers. Only tokens from offset `start` to `stop` (exclusive) are
    decoded, and documents that cross either boundary are truncated to that range.
    """
    part_sizes = dict(read_parquet(spark, f"{path}/parts", _PART_SCHEMA).collect())
    stop = sum(part_sizes.values()) if stop is None else stop

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            rules, rule_lengths, sequence = (
                unpack_numbers(shard[name]) for name in Grammar._fields[1:]
            )
            grammar = Grammar(
                shard["n_terminals"], rules.reshape(-1, 2), rule_lengths, sequence
            )
            bounds = np.clip(
                lengths_to_offsets(unpack_numbers(shard["doc_lengths"]))
                + shard["start"],
                start,
                stop,
            )
            token_ids = Ragged(
                grammar.decode(bounds[0] - shard["start"], bounds[-1] - shard["start"]),
                bounds - bounds[0],
            )
            columns = [
                pa.array(shard["doc_ids"], pa.int64()),
                bounds[:-1],
                token_ids.lengths,
                token_ids.to_binary(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "n_tokens", "ids"]
            ).filter(token_ids.lengths > 0)

    part_ends = np.cumsum(
        [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)]
    )
    first_part, last_part = np.searchsorted(
        part_ends, [start, stop - 1], "right"
    ).tolist()
    shards_df = read_parquet(spark, f"{path}/shards", _SHARD_SCHEMA).filter(
        col("part").between(first_part, last_part)
    )
    shards_df = shards_df.withColumn(
        "start", partition_offset(col("part"), part_sizes) + col("start")
    )
    overlapping_df = shards_df.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    return overlapping_df.mapInArrow(
        decode_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
