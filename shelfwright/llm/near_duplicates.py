"""Near-duplicate clustering with min-max hash LSH, verifying every match against the full shingle sets.

The algorithm avoids both all-pairs expansion and bucket truncation:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by LSH band key.
3. Documents in oversized buckets, caused by boilerplate or many near-copies, are bucketed by their rarest shingles
   instead. This is the exact prefix filter (Xiao, Wang, Lin and Yu, 2008), which yields no candidates for a document
   with enough unique text. Documents with few shingles always use it, since LSH recall is lower for them.
4. Each bucket's members are compared with one hub member, and the matches are grouped into connected components.
5. Members of a bucket are compared pairwise only if they are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
)

from shelfwright.llm.documents import select_text_bytes, filter_by_doc_ids
from shelfwright.llm.ragged import Ragged, lengths_to_offsets, text_chunks
from shelfwright.llm.shingles import band_keys, min_max_signatures, shingle_sets
from shelfwright.operators.components import connected_components
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.workspace import checkpoint_and_release, scratch_table

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match threshold and candidate generation settings.

    percent: minimum Jaccard similarity for a match, as a percentage.
    n_bands, permutations_per_band: with the defaults each band has six values, and the false negative rate for long
        documents at exactly 75 percent similarity is about 2 in 100,000.
    crowd: maximum LSH bucket size before falling back to the prefix filter. Affects cost without losing matches.
    few_shingles: matches between sets up to this size are never missed. The min and max hashes of a small set are
        correlated, so LSH only achieves the rate above from about this size on.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 56
    permutations_per_band: int = 3
    crowd: int = 8
    seed: int = 0
    few_shingles: int = 64


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum doc_id) and `kept` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Null text and text without words never match. Rows that
    share a doc_id form one node with the edges of all their texts. Rows with a null doc_id have no component and are
    not kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_text_bytes(docs)
    signatures = checkpoint_and_release(_compute_signatures(texts, config))
    eligible = signatures.filter("doc_id is not null and n_shingles > 0")
    exact_groups = eligible.groupBy("set_hash").agg(
        F.min("doc_id").alias("representative")
    )
    with_representative = join_lookup(eligible, exact_groups, ["set_hash"])
    exact_edges = with_representative.select(
        col("representative").alias("a"), col("doc_id").alias("b")
    )

    representatives = with_representative.filter("doc_id = representative")
    short_ids = scratch_table(
        representatives.filter(col("n_shingles") <= config.few_shingles).select(
            "doc_id"
        )
    )
    can_match_long_doc = 100 * col("n_shingles") >= config.percent * (
        config.few_shingles + 1
    )
    banded = representatives.filter(can_match_long_doc).select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    banded = checkpoint_and_release(_drop_singleton_buckets(banded))
    sets = checkpoint_and_release(
        _compute_shingle_sets(
            filter_by_doc_ids(texts, short_ids.union(banded.select("doc_id"))), config
        )
    )
    is_oversized = col("n_members") > config.crowd
    band_members = banded.filter(~is_oversized).select(
        "bucket", _member_struct(col("n_shingles"))
    )
    fallback_ids = banded.filter(is_oversized).select("doc_id")
    prefix_members = _apply_prefix_filter(
        filter_by_doc_ids(sets, short_ids.union(fallback_ids)), config
    )
    members = scratch_table(band_members.union(prefix_members))
    members = scratch_table(
        join_lookup(
            members,
            members.groupBy("bucket").agg(F.min("member").alias("hub")),
            ["bucket"],
        )
    )

    hub_edges = _verify_pairs(members.select("hub", "member"), sets, config)
    components = scratch_table(connected_components(hub_edges.union(exact_edges)))
    non_hubs = members.filter("member != hub").select(
        "bucket", "member", col("member.doc_id").alias("component")
    )
    cross_edges = _verify_pairs(
        _generate_candidate_pairs(
            _map_to_components(non_hubs, "component", components), config
        ),
        sets,
        config,
    )
    merged = connected_components(
        _map_to_components(
            _map_to_components(cross_edges, "a", components), "b", components
        )
    )

    labelled = signatures.select(
        "doc_id", "n_shingles", col("doc_id").alias("component")
    )
    labelled = _map_to_components(
        _map_to_components(labelled, "component", components), "component", merged
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    is_canonical = coalesce(col("doc_id") == col("component_id"), lit(False))
    return (
        join_lookup(labelled, component_ids, ["component"], "left")
        .drop("component")
        .withColumn("kept", is_canonical)
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, _CHUNK_BYTES):
            sets = shingle_sets(chunk, config.shingle_words)
            signatures = min_max_signatures(
                sets, config.n_bands * config.permutations_per_band, config.seed
            )
            bands = Ragged(
                band_keys(signatures, config.n_bands).ravel(),
                lengths_to_offsets(np.full(len(rows), config.n_bands)),
            )
            set_hashes = [
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(sets.values, sets.offsets[1:-1])
            ]
            yield pa.record_batch(
                [rows["doc_id"], sets.lengths, set_hashes, bands.to_lists()],
                ["doc_id", "n_shingles", "set_hash", "bands"],
            )

    return texts.mapInArrow(
        hash_partition,
        "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in text_chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shingles": shingle_sets(chunk, config.shingle_words).to_lists(),
                }
            )

    return texts.mapInArrow(shingle_partition, "doc_id bigint, shingles array<bigint>")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    return join_lookup(
        entries,
        count_by_key(entries, ["bucket"], "n_members").filter("n_members > 1"),
        ["bucket"],
    )


def _member_struct(max_overlap: Column) -> Column:
    # `max_overlap` bounds the overlap of any pair whose first shared bucket is this one. The member with the fewest
    # skipped shingles sorts first and becomes the hub.
    return struct(
        (col("n_shingles") - max_overlap).alias("passed"),
        "doc_id",
        "n_shingles",
        max_overlap.alias("reach"),
    ).alias("member")


def _apply_prefix_filter(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    entries = sets.select(
        "doc_id",
        size("shingles").cast("bigint").alias("n_shingles"),
        explode("shingles").alias("bucket"),
    )
    # Unshared shingles rank last by descending frequency, so dropping them does not change the other ranks.
    frequency_window = Window.partitionBy("doc_id", "n_shingles").orderBy(
        desc("n_members"), "bucket"
    )
    ranked = _drop_singleton_buckets(entries).withColumn(
        "reach", dense_rank().over(frequency_window).cast("bigint")
    )
    in_prefix = 100 * col("reach") >= config.percent * col("n_shingles")
    return ranked.filter(in_prefix).select("bucket", _member_struct(col("reach")))


def _generate_candidate_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    component_sizes = count_by_key(
        members, ["bucket", "component"], "n_members"
    ).groupBy("bucket")
    bucket_stats = component_sizes.agg(
        F.max(struct("n_members", "component"))["component"].alias("main"),
        count("*").alias("n_components"),
    )
    members = join_lookup(members, bucket_stats.filter("n_components > 1"), ["bucket"])
    members = scratch_table(
        members.select(
            "bucket",
            "member",
            "component",
            (col("component") == col("main")).alias("in_main"),
        )
    )
    # The smaller set of a matching pair must also be able to meet the threshold against a set of its own size.
    probes = members.filter(
        _meets_jaccard_threshold(
            col("member.reach"), 2 * col("member.n_shingles"), config
        )
    )
    # Members of a bucket's largest component join only to probes outside it, so no pairs are generated within it.
    join_key = explode(array_distinct(array(lit(False), ~col("in_main")))).alias(
        "in_main"
    )
    targets = members.select(
        "bucket",
        join_key,
        col("member").alias("other"),
        col("component").alias("other_component"),
    )
    pairs = probes.join(targets, ["bucket", "in_main"])
    pairs = pairs.filter(
        "component != other_component and member.n_shingles <= other.n_shingles"
    )
    return pairs.select(least("member", "other"), greatest("member", "other"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = pairs.toDF("a", "b").filter("a.doc_id != b.doc_id")
    can_match = _meets_jaccard_threshold(
        least("a.reach", "b.reach"), col("a.n_shingles") + col("b.n_shingles"), config
    )
    pairs = (
        pairs.filter(can_match)
        .select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))
        .distinct()
    )
    for side in ("b", "a"):
        pairs = join_lookup(pairs, sets.toDF(side, f"set_{side}"), [side])
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return pairs.filter(_meets_jaccard_threshold(overlap, total_size, config)).select(
        "a", "b"
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, config: SimilarityConfig
) -> Column:
    return (100 + config.percent) * overlap >= config.percent * total_size


def _map_to_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    joined = join_lookup(df, components.toDF(node_col, "renamed"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("renamed", node_col)).drop("renamed")
