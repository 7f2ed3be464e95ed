"""From captured listing pages to the product links that a walk through them meets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
)

from shelfwright.functions.picks import attribute, extract_all, exists
from shelfwright.functions.urls import PRODUCT_MARKER, canonical_url, product_id
from shelfwright.operators.grouping import join_lookup, make_value_filter, anti_join
from shelfwright.operators.ordering import GroupOrder
from shelfwright.operators.parsing import parse_pages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    LISTING_PAGE_KEY,
    PRODUCT_KEY,
    CATEGORY_CRAWL_KEY,
)
from shelfwright.workspace import checkpoint

LINK_POSITION = ("page_no", "link_pos")
CATEGORY_CRAWL_ORDER = GroupOrder(CATEGORY_CRAWL_KEY, LINK_POSITION)


def filter_by_categories(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """The rows of the configured categories."""
    return rows.transform(make_value_filter(categories, "category"))


def attach_run_settings(
    rows: DataFrame, crawl_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the `cap` and `base_search_url` of each row's run: its override if that is readable, else the default."""
    overrides = crawl_runs.select(
        "run_id", "base_search_url", _cap_override().alias("cap")
    )
    defaults = {
        "cap": settings.default_cap,
        "base_search_url": settings.base_search_url,
    }
    return join_lookup(rows, overrides, ["run_id"], "left").fillna(defaults)


def get_max_cap(crawl_runs: DataFrame, settings: Settings = DEFAULTS) -> int:
    """A bound on the cap of any run."""
    return crawl_runs.agg(
        greatest(F.max(_cap_override()), lit(settings.default_cap))
    ).first()[0]


def attach_categories(
    listing_pages: DataFrame,
    categories: DataFrame,
    crawl_runs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One row per walk through a configured category, with its search address, its cap and its number of pages."""
    walks = listing_pages.groupBy(*CATEGORY_CRAWL_KEY).agg(
        count_distinct("page_no").alias("n_pages")
    )
    configured = attach_run_settings(
        join_lookup(walks, categories, ["category"]), crawl_runs, settings
    )
    search_url = concat("base_search_url", "node_id").alias("search_url")
    return configured.select(
        *CATEGORY_CRAWL_KEY, "category_pos", search_url, "cap", "n_pages"
    )


def parse_listing_pages(
    listing_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per distinct page, with the `hrefs` of its product anchors, `has_items` and `has_next`."""
    parsed = parse_pages(
        listing_pages.select(*LISTING_PAGE_KEY, "fetched_at", "html"),
        hrefs=extract_all(settings.selectors.product_anchor, attribute("href")),
        has_next=exists(settings.selectors.next_page),
    )
    return parsed.distinct().withColumn("has_items", size("hrefs") > 0)


def mark_reachable(page_facts: DataFrame) -> DataFrame:
    """Add `reachable`, whether a walk from page 1 gets to the page, and that walk's `end_page_no`.

    A walk ends at the first page number that is missing, has no items or has no enabled next link. That number is
    found by aggregation, as the lowest one that something leads to and that does not lead on.
    """
    pages = checkpoint(page_facts)
    page_no = col("page_no").cast("bigint")
    leads_on = col("has_items") & col("has_next")
    numbers = array(
        struct(page_no.alias("number"), leads_on.alias("leads_on")),
        struct((page_no + 1).alias("number"), lit(False).alias("leads_on")),
        struct(lit(1).cast("bigint").alias("number"), lit(False).alias("leads_on")),
    )
    walk_ends = (
        pages.filter(page_no >= 1)
        .select(*CATEGORY_CRAWL_KEY, inline(numbers))
        .groupBy(*CATEGORY_CRAWL_KEY, "number")
        .agg(bool_or("leads_on").alias("leads_on"))
        .filter(~col("leads_on"))
        .groupBy(*CATEGORY_CRAWL_KEY)
        .agg(F.min("number").alias("end_page_no"))
    )
    reachable = page_no.between(1, col("end_page_no"))
    return join_lookup(pages, walk_ends, CATEGORY_CRAWL_KEY, "left").withColumn(
        "reachable", reachable
    )


def explode_listing_links(page_facts: DataFrame) -> DataFrame:
    """One row per product anchor: the columns of its page, `link_pos` from 0 and the raw `href`."""
    return page_facts.select("*", posexplode("hrefs").alias("link_pos", "href")).drop(
        "hrefs"
    )


def identify_products(links: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the canonical `url` and the `id`. Both are null unless the link is a product link that can be resolved."""
    href = col("href")
    url = when(href.contains(PRODUCT_MARKER), canonical_url(href, settings.origin))
    # A generator keeps later filters from being pushed below it, where each would resolve the address again.
    return links.withColumn("url", explode(array(url))).withColumn(
        "id", product_id("url")
    )


def get_product_links(
    page_facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The anchors that lead to a product, with its `url` and `id`. Repeated links stay."""
    return identify_products(explode_listing_links(page_facts), settings).filter(
        col("url").isNotNull()
    )


def extract_listed_products(
    listing_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The `product_links` of captured pages, whether a walk reaches them or not."""
    return get_product_links(parse_listing_pages(listing_pages, settings), settings)


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Each product of a walk once, at its first position, with its number of links in `n_links`."""
    # As one number, a position can be aggregated in a hash table instead of by sorting.
    position = shiftleft(col("page_no").cast("bigint"), 32) + col("link_pos")
    firsts = links.groupBy(*CATEGORY_CRAWL_KEY, "url").agg(
        F.min(position).alias("first"), count("*").alias("n_links")
    )
    return firsts.select(
        *CATEGORY_CRAWL_KEY,
        product_id("url").alias("id"),
        "url",
        shiftright("first", 32).cast("int").alias("page_no"),
        col("first").bitwiseAND(0xFFFFFFFF).cast("int").alias("link_pos"),
        "n_links",
    )


def get_reachable_products(
    listing_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The first occurrence of every product on the pages that a walk reaches."""
    pages = mark_reachable(parse_listing_pages(listing_pages, settings)).filter(
        "reachable"
    )
    return deduplicate_links(get_product_links(pages, settings))


def drop_seen(links: DataFrame, seen: DataFrame) -> DataFrame:
    """The links whose product is not yet saved in their own category."""
    return anti_join(links, seen, PRODUCT_KEY)


def new_product_links(
    listing_pages: DataFrame,
    categories: DataFrame,
    seen: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The products that each walk through a configured category meets and that are still to be saved."""
    return drop_seen(
        get_reachable_products(
            filter_by_categories(listing_pages, categories), settings
        ),
        seen,
    )


def rank_within_crawl(links: DataFrame, name: str) -> DataFrame:
    """Number each walk's rows from 1, by page and position on the page."""
    numbered = CATEGORY_CRAWL_ORDER.number(CATEGORY_CRAWL_ORDER.sliced(links), name)
    return numbered.select(*links.columns, col(name).cast("int"))


def compute_rank_changes(walked: DataFrame) -> DataFrame:
    """Each product's place in a walk, against its place the last time that the category showed it."""
    appearances = GroupOrder(PRODUCT_KEY, ["run_id"])
    places = rank_within_crawl(
        walked.select(*CATEGORY_CRAWL_KEY, "id", *LINK_POSITION), "place"
    ).drop(*LINK_POSITION)
    return appearances.previous(
        appearances.sliced(places), "before", struct("run_id", "place")
    ).select(
        *CATEGORY_CRAWL_KEY,
        "id",
        "place",
        col("before.run_id").alias("prev_run_id"),
        col("before.place").alias("prev_place"),
        (col("before.place") - col("place")).alias("moved"),
    )


def _cap_override() -> Column:
    return regexp_extract(
        "max_per_category", r"\A *+([+-]?[0-9]{1,9}) *+\z", 1
    ).try_cast("int")
