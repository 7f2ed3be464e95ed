"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) per language, stored and queried as a table."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    element_at,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shelfwright.llm.byte_grams import (
    MAX_ORDER,
    cost_in_bits,
    count_grams,
    required_grams,
)
from shelfwright.llm.documents import select_text_bytes, coalesce_empty
from shelfwright.llm.ragged import Ragged, text_chunks
from shelfwright.llm.shingles import min_shingle_hashes
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.workspace import checkpoint_and_release, scratch_table

_MIN_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_CORE = 4


class LanguageModel(NamedTuple):
    """A byte n-gram model with `entries` (lang, gram, weight, backoff), trained on `trusted` (doc_id, lang, text).

    P(byte | context) = weight + backoff(context) * P(byte | lower-order context).
    """

    order: int
    entries: DataFrame
    trusted: DataFrame


def train_language_model(train_docs: DataFrame, order: int = 5) -> LanguageModel:
    """Train a byte n-gram model up to `order` on all rows (doc_id, lang, text). Null counts as a separate language."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 2 and {MAX_ORDER}, not {order}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = count_grams(
                    Ragged.of_bytes(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ),
                    order,
                )
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    partial_counts = _select_bytes_with_language(train_docs).mapInArrow(
        count_partition, "gram bigint, count bigint, lang string"
    )
    highest_order = checkpoint_and_release(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    # Lower orders use continuation counts: the number of distinct bytes that precede each n-gram.
    extensions = [
        struct(
            _gram_suffix(n).alias("gram"),
            lit(n).alias("order"),
            _gram_suffix(n + 1).alias("longer"),
        )
        for n in range(1, order)
    ]
    continuations = highest_order.select("lang", inline(array(*extensions))).distinct()
    lower_orders = count_by_key(continuations, ["lang", "gram", "order"], "count")
    counts = highest_order.withColumn("order", lit(order)).unionByName(lower_orders)

    with_discounts = join_lookup(counts, _estimate_discounts(counts), ["lang", "order"])
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    # Window partitions stay small because a context has at most one row per byte value.
    window = Window.partitionBy("lang", shiftright("gram", 8))
    total = F.sum("count").over(window)
    weight_cols = {
        "weight": (col("count") - discount) / total,
        "backoff": F.sum(discount).over(window) / total,
    }
    estimates = with_discounts.withColumns(weight_cols)
    gram_entry = struct("gram", "weight", lit(None).cast("double").alias("backoff"))
    context_entry = struct(
        shiftright("gram", 8).alias("gram"),
        lit(None).cast("double").alias("weight"),
        "backoff",
    )
    per_gram = estimates.select(
        "lang", inline(array(gram_entry, context_entry))
    ).groupBy("lang", "gram")
    entries = per_gram.agg(
        *[F.max(name).cast("float").alias(name) for name in ("weight", "backoff")]
    )
    return LanguageModel(order, checkpoint_and_release(entries), train_docs)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    block_bytes: int = 32 << 20,
    pool_untrained: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_bytes`, negative log-likelihood in `bits` and per-byte `perplexity`.

    Also returns `family`, a hash shared by duplicates and most near-duplicates, so statistics can count them once.

    The model is never collected or broadcast. Documents are hash-partitioned into single-language blocks of about
    `block_bytes`. Each block joins its distinct n-grams to the model table and is scored with the matching entries,
    so a frequent n-gram is looked up once per block. Empty text has null perplexity. A language without a model uses
    a uniform byte distribution, or a model pooled over all training text if `pool_untrained` is set.
    """
    order = model.order

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        grams = required_grams(Ragged.of_bytes(block["text"]), order)
        return pa.table(
            {
                **{
                    name: pa.repeat(block[name][0], len(grams))
                    for name in ("lang", "block")
                },
                "gram": grams,
            }
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        texts = Ragged.of_bytes(block["text"])
        columns = [
            block["doc_id"],
            block["lang"],
            texts.lengths,
            cost_in_bits(texts, order, entries),
        ]
        min_hashes = [
            min_shingle_hashes(chunk)
            for _, chunk in text_chunks(block.to_batches(), _MIN_BLOCK_BYTES)
        ]
        return pa.table(
            [*columns, np.concatenate(min_hashes)],
            ["doc_id", "lang", "n_bytes", "bits", "family"],
        )

    texts = _select_bytes_with_language(docs)
    sizes = checkpoint_and_release(
        texts.groupBy("lang").agg(F.sum(octet_length("text") + 16).alias("n_bytes"))
    )
    block_id = pmod(xxhash64("doc_id"), _n_blocks(sizes, block_bytes))
    blocks = texts.withColumn("block", block_id).groupBy("lang", "block")
    lookup_keys = blocks.applyInArrow(
        build_lookup_keys, "lang string, block bigint, gram bigint"
    )
    block_entries = (
        _lookup_pooled_entries(lookup_keys, model, sizes)
        if pool_untrained
        else lookup_keys.join(model.entries, ["lang", "gram"])
    )
    scored = blocks.cogroup(block_entries.groupBy("lang", "block")).applyInArrow(
        score_block,
        "doc_id bigint, lang string, n_bytes bigint, bits double, family bigint",
    )
    return scored.withColumn("perplexity", F.pow(2, try_divide("bits", "n_bytes")))


def _lookup_pooled_entries(
    lookup_keys: DataFrame, model: LanguageModel, languages: DataFrame
) -> DataFrame:
    trained = model.entries.select("lang").distinct()
    untrained = scratch_table(
        languages.select("lang").join(trained, "lang", "left_anti")
    )
    if untrained.isEmpty():
        return lookup_keys.join(model.entries, ["lang", "gram"])
    # Key the pooled model by one of the untrained languages so it cannot collide with an existing model.
    pooled_key = lit(untrained.agg(F.min(col("lang").cast("binary"))).first()[0]).cast(
        "string"
    )
    pooled_model = train_language_model(
        model.trusted.withColumn("lang", pooled_key), model.order
    )
    with_model = join_lookup(
        lookup_keys, untrained.withColumn("model", pooled_key), ["lang"], "left"
    )
    entries = model.entries.union(pooled_model.entries).withColumnRenamed(
        "lang", "model"
    )
    return (
        with_model.withColumn("model", coalesce("model", "lang"))
        .join(entries, ["model", "gram"])
        .drop("model")
    )


def _select_bytes_with_language(docs: DataFrame) -> DataFrame:
    return select_text_bytes(docs, coalesce_empty("lang").alias("lang"))


def _gram_suffix(order: int) -> Column:
    return col("gram") % (1 << 8 * order) + (1 << 8 * order)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def compute_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        # Fall back to count / 2 when there are too few distinct n-grams for a valid estimate.
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("lang", "order").agg(
        array(*map(compute_discount, (1, 2, 3))).alias("discounts")
    )


def _n_blocks(sizes: DataFrame, block_bytes: int) -> Column:
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    target_bytes = total_bytes // (
        _BLOCKS_PER_CORE * sizes.sparkSession.sparkContext.defaultParallelism
    )
    block_bytes = min(block_bytes, max(target_bytes, _MIN_BLOCK_BYTES))
    # The collect is bounded: there are fewer multi-block languages than blocks.
    counts = sizes.select("lang", ceil(col("n_bytes") / block_bytes).alias("n_blocks"))
    multi_block_langs = counts.filter("n_blocks > 1").collect()
    blocks_per_lang = create_map(*map(lit, chain(*multi_block_langs))).cast(
        "map<string, bigint>"
    )
    return coalesce(try_element_at(blocks_per_lang, "lang"), lit(1))
