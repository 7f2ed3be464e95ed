"""Select the links to save from each crawl, and report why the others are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from shelfwright.functions.status import HARD_ERROR
from shelfwright.functions.urls import product_id
from shelfwright.operators import listings
from shelfwright.operators.captures import pick_attempt, count_visit_attempts
from shelfwright.operators.grouping import (
    MAX_TOP_ROWS,
    count_by_key,
    get_earliest_per_key,
    join_lookup,
    bloom_prefilter,
    get_top_k_per_key,
)
from shelfwright.operators.listings import LINK_POSITION, CATEGORY_CRAWL_ORDER
from shelfwright.operators.records import SIDECAR_FIELDS, assemble_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import PRODUCT_KEY, VISIT_KEY, CATEGORY_CRAWL_KEY
from shelfwright.workspace import checkpoint

# Reasons a link is skipped regardless of the cap, in evaluation order.
SKIP_REASONS = (
    "unreachable",
    "not_product",
    "already_seen",
    "page_missing",
    "error_page",
    "no_title",
)


def attach_records(
    links: DataFrame,
    product_pages: DataFrame,
    side_fields: Sequence[str] = SIDECAR_FIELDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Inner-join links, which must be unique per crawl, to the product records from the same run's usable pages."""
    links = checkpoint(links)
    records = assemble_products(
        bloom_prefilter(product_pages, links, VISIT_KEY), side_fields, settings
    )
    # A visit has at most one link per category, and the join reuses the partitioning from capture selection.
    return links.drop("id").join(records, list(VISIT_KEY))


def cap_per_category(candidates: DataFrame, max_cap: int) -> DataFrame:
    """Keep the first `cap` rows of each crawl. The `cap` column must not exceed `max_cap`."""
    if max_cap <= MAX_TOP_ROWS:
        ranked = get_top_k_per_key(
            candidates, CATEGORY_CRAWL_KEY, LINK_POSITION, max_cap, "place"
        )
    else:
        ranked = listings.rank_within_crawl(candidates, "place")
    return ranked.filter(col("place") <= col("cap")).drop("place")


def deduplicate_across_runs(candidates: DataFrame) -> DataFrame:
    """Keep one row per category and product, from the earliest run that could save it."""
    return get_earliest_per_key(candidates, PRODUCT_KEY, ["run_id"])


def get_link_skip_reasons(
    listing_pages: DataFrame,
    product_pages: DataFrame,
    categories: DataFrame,
    seen: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each crawl's distinct links, with `obstacle` set to the first match in `SKIP_REASONS`, or null."""
    pages = listings.parse_listing_pages(
        listings.filter_by_categories(listing_pages, categories), settings
    )
    anchors = listings.identify_products(
        listings.explode_listing_links(listings.mark_reachable(pages)), settings
    )
    non_product_href = when(col("id").isNull(), col("href")).alias("other_href")
    links = get_earliest_per_key(
        anchors.select(
            *CATEGORY_CRAWL_KEY, "id", non_product_href, "reachable", *LINK_POSITION
        ),
        [*CATEGORY_CRAWL_KEY, "id", "other_href"],
        [~col("reachable"), *LINK_POSITION],
    )
    seen_keys = seen.select(*PRODUCT_KEY).distinct().withColumn("seen", lit(True))
    captures = pick_attempt(product_pages, settings=settings).select(
        "run_id", product_id("url").alias("id"), "status", "usable"
    )
    enriched_links = join_lookup(
        join_lookup(links, seen_keys, PRODUCT_KEY, "left"),
        captures,
        ["run_id", "id"],
        "left",
    )
    skip_reason = (
        when(~col("reachable"), "unreachable")
        .when(col("id").isNull(), "not_product")
        .when(col("seen"), "already_seen")
        .when(col("status").isNull(), "page_missing")
        .when(col("status") == HARD_ERROR, "error_page")
        .when(~col("usable"), "no_title")
    )
    return enriched_links.select(
        *CATEGORY_CRAWL_KEY, *LINK_POSITION, "id", skip_reason.alias("obstacle")
    )


def link_outcomes(
    skip_reasons: DataFrame, crawl_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each link's `outcome`: its skip reason if any, else `saved` up to the crawl's cap and then `over_cap`."""
    ranked = CATEGORY_CRAWL_ORDER.running_sum(
        CATEGORY_CRAWL_ORDER.sliced(skip_reasons), "place", col("obstacle").isNull()
    )
    cap_outcome = when(col("place") <= col("cap"), "saved").otherwise("over_cap")
    with_cap = listings.attach_run_settings(ranked, crawl_runs, settings)
    return with_cap.select(
        *CATEGORY_CRAWL_KEY,
        *LINK_POSITION,
        "id",
        coalesce("obstacle", cap_outcome).alias("outcome"),
    )


def summarize_runs(
    skip_reasons: DataFrame,
    listing_pages: DataFrame,
    categories: DataFrame,
    crawl_runs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count links by outcome for each configured category. Caps are applied to the counts, so no sort is needed."""
    n_links = col("n_links")
    skip_reason = col("obstacle")
    crawl_counts = listings.attach_run_settings(
        count_by_key(skip_reasons, [*CATEGORY_CRAWL_KEY, "obstacle"], "n_links"),
        crawl_runs,
        settings,
    )
    n_saved = least(n_links, greatest("cap", lit(0)))
    count_exprs = {
        "n_links": n_links,
        **{f"n_{name}": when(skip_reason == name, n_links) for name in SKIP_REASONS},
        "n_over_cap": when(skip_reason.isNull(), n_links - n_saved),
        "n_saved": when(skip_reason.isNull(), n_saved),
    }
    totals = crawl_counts.groupBy("category").agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
    )
    run_counts = listing_pages.groupBy("category").agg(
        count_distinct("run_id").alias("n_runs")
    )
    summary = (
        categories.drop("node_id")
        .join(run_counts, "category", "left")
        .join(totals, "category", "left")
    )
    return summary.fillna(0, ["n_runs", *count_exprs])


def build_refetch_queue(
    new_links: DataFrame, product_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the URLs in `new_links` with no usable page in any run, with the latest run's failure `reason`."""
    candidate_urls = new_links.groupBy("url", "id").agg(
        count_distinct("run_id").alias("n_runs_wanted"),
        count_distinct("category").alias("n_categories"),
    )
    visits = pick_attempt(product_pages, settings=settings).join(
        count_visit_attempts(product_pages), list(VISIT_KEY)
    )
    fetch_stats = visits.groupBy("url").agg(
        bool_or("usable").alias("obtained"),
        F.sum("n_attempts").alias("n_captures"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        max_by(col("status") == HARD_ERROR, "run_id").alias("failed_last"),
    )
    never_captured = col("obtained").isNull()
    reason = (
        when(never_captured, "page_missing")
        .when(col("failed_last"), "error_page")
        .otherwise("no_title")
    )
    return (
        candidate_urls.join(fetch_stats, "url", "left")
        .filter(~col("obtained").eqNullSafe(True))
        .select(
            *candidate_urls.columns,
            "n_captures",
            "last_fetched_at",
            reason.alias("reason"),
        )
        .fillna({"n_captures": 0})
    )
