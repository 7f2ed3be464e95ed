"""Determine which run saves each product when every run resumes from the runs before it.

A run saves its first candidates that no earlier run saved, up to its cap. This is the stable matching in which
every product prefers the earliest run, so deferred acceptance (Gale and Shapley, 1962) finds it in parallel.
Each category is split once into chunks of consecutive runs (the `stretch` column), which are replayed in parallel.
Only chunks that lost a product to an earlier chunk are replayed again, excluding products now claimed by earlier runs.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from shelfwright.operators.grouping import count_by_key, join_lookup, anti_join
from shelfwright.operators.listings import LINK_POSITION, rank_within_crawl
from shelfwright.operators.ordering import GroupOrder
from shelfwright.sources.schemas import PRODUCT_KEY, SAVE_KEY, CATEGORY_CRAWL_KEY
from shelfwright.workspace import checkpoint, scratch_table

_RUN_ORDER = GroupOrder(["category"], ["run_id"])
_CHUNK_KEY = ("category", "stretch")
_CLAIM_COLUMNS = (*SAVE_KEY, "stretch")


def replay_runs(
    candidates: DataFrame, already_saved: DataFrame, chunk_size: int = 200_000
) -> DataFrame:
    """Return the (run_id, category, id) rows saved in addition to `already_saved`, which has the same columns.

    `candidates` has one row per run and product that the run could save, with its position and the run's `cap`.
    Products a run has already saved count against its cap. No task replays more than twice `chunk_size` candidates.
    """
    pending = _assign_chunks(
        _get_pending_candidates(candidates, already_saved), chunk_size
    )
    has_large_crawls = not pending.filter("stretch < 0").isEmpty()
    claims = scratch_table(_compute_claims(pending, has_large_crawls))
    while True:
        owners = claims.groupBy(*PRODUCT_KEY).agg(F.min("run_id").alias("holder"))
        stale_chunks = (
            join_lookup(claims, owners, PRODUCT_KEY)
            .filter("run_id > holder")
            .select(*_CHUNK_KEY)
        )
        if stale_chunks.isEmpty():
            return claims.select(*SAVE_KEY)
        stale_chunks = scratch_table(stale_chunks.distinct())
        to_replay = join_lookup(
            join_lookup(pending, stale_chunks, _CHUNK_KEY, "left_semi"),
            owners,
            PRODUCT_KEY,
            "left",
        )
        new_claims = _compute_claims(
            to_replay.filter("holder is null or run_id <= holder").drop("holder"),
            has_large_crawls,
        )
        claims = scratch_table(
            anti_join(claims, stale_chunks, _CHUNK_KEY).union(new_claims)
        )


def _get_pending_candidates(candidates: DataFrame, saved: DataFrame) -> DataFrame:
    unsaved = anti_join(candidates, saved, PRODUCT_KEY)
    with_usage = join_lookup(
        unsaved,
        count_by_key(saved, CATEGORY_CRAWL_KEY, "used"),
        CATEGORY_CRAWL_KEY,
        "left",
    )
    remaining_capacity = (col("cap") - coalesce("used", lit(0))).alias("room")
    return checkpoint(
        with_usage.select(*SAVE_KEY, *LINK_POSITION, remaining_capacity).filter(
            "room > 0"
        )
    )


def _assign_chunks(pending: DataFrame, chunk_size: int) -> DataFrame:
    size, end_offset = col("size"), col("end")
    crawls = _RUN_ORDER.running_sum(
        _RUN_ORDER.sliced(count_by_key(pending, CATEGORY_CRAWL_KEY, "size")),
        "end",
        size,
    )
    # A crawl too large for one task gets its own chunk, marked by a negative id.
    chunk_id = when(size > chunk_size, -end_offset).otherwise(
        floor((end_offset - size) / chunk_size)
    )
    return checkpoint(
        join_lookup(
            pending,
            crawls.select(*CATEGORY_CRAWL_KEY, chunk_id.alias("stretch")),
            CATEGORY_CRAWL_KEY,
        )
    )


def _compute_claims(pending: DataFrame, has_large_crawls: bool) -> DataFrame:
    chunks = pending.filter("stretch >= 0").groupBy(*_CHUNK_KEY)
    claims = chunks.applyInArrow(
        _replay_chunk, pending.select(*_CLAIM_COLUMNS).schema.toNullable()
    )
    if not has_large_crawls:
        return claims
    # A single crawl has no internal conflicts, so it claims its first candidates up to its remaining capacity.
    ranked = rank_within_crawl(pending.filter("stretch < 0"), "place")
    return claims.union(ranked.filter("place <= room").select(*_CLAIM_COLUMNS))


def _replay_chunk(stretch: pa.Table) -> pa.Table:
    stretch = stretch.sort_by(
        [(name, "ascending") for name in ("run_id", *LINK_POSITION)]
    )
    claimed_ids = set()
    remaining_capacity = {}
    is_saved = []
    for run_id, product_id, capacity in zip(
        *(stretch[name].to_pylist() for name in ("run_id", "id", "room"))
    ):
        is_saved.append(
            remaining_capacity.setdefault(run_id, capacity) > 0
            and product_id not in claimed_ids
        )
        if is_saved[-1]:
            claimed_ids.add(product_id)
            remaining_capacity[run_id] -= 1
    return stretch.select(_CLAIM_COLUMNS).filter(is_saved)
