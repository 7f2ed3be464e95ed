"""Price history from page captures, and catalog-wide price statistics from bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfwright.functions.numbers import price_amount
from shelfwright.operators.bronze import latest_records
from shelfwright.operators.captures import CAPTURE_ORDER
from shelfwright.operators.grouping import broadcast_if_small, count_by_key, join_lookup
from shelfwright.operators.listings import LINK_POSITION
from shelfwright.operators.ordering import GroupOrder
from shelfwright.operators.records import get_usable_visits
from shelfwright.operators.silver import type_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import PRODUCT_KEY, VISIT_KEY, CATEGORY_CRAWL_KEY
from shelfwright.workspace import checkpoint

_ROLLUP_ALL = "*"


def price_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of `price` per URL from usable captures. A null price counts as its own value."""
    timeline = GroupOrder(["url"], CAPTURE_ORDER)
    sliced_df = timeline.sliced(
        observations.select("url", *CAPTURE_ORDER, "price").distinct()
    )
    with_previous = timeline.previous(sliced_df, "before", struct("price"))
    with_change_flag = with_previous.withColumn(
        "starts", ~col("before").eqNullSafe(struct("price"))
    )
    versioned = timeline.running_sum(with_change_flag, "own_version", col("starts"))
    # The observation that starts a version is also assigned to the previous version to set its `valid_to`.
    own_version = col("own_version")
    fetched_at = col("fetched_at")
    min_version = when(col("starts") & (own_version > 1), own_version - 1).otherwise(
        own_version
    )
    exploded = versioned.withColumn(
        "version_no", explode(sequence(min_version, own_version).cast("array<int>"))
    )
    is_own_version = col("version_no") == own_version
    price = when(is_own_version, col("price")).otherwise(col("before.price"))
    return exploded.groupBy("url", "version_no", price.alias("price")).agg(
        F.min(fetched_at).alias("valid_from"),
        F.max(when(~is_own_version, fetched_at)).alias("valid_to"),
        count_if(is_own_version).alias("n_observations"),
    )


def join_prices_as_of(product_links: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each link to the latest price seen on its product page at or before the listing's capture time.

    Links and prices are unioned into one timeline per URL, which avoids the fan-out of a range join.
    """
    links = product_links.select(
        *CATEGORY_CRAWL_KEY,
        *LINK_POSITION,
        "url",
        "fetched_at",
        lit(True).alias("is_link"),
    )
    prices = (
        observations.filter(col("price").isNotNull())
        .select("url", *CAPTURE_ORDER, "price")
        .distinct()
    )
    events = links.unionByName(
        prices.withColumn("is_link", lit(False)), allowMissingColumns=True
    )
    timeline = GroupOrder(
        ["url"],
        ["fetched_at", "is_link", "run_id", "attempt", "category", *LINK_POSITION],
    )
    price_struct = when(
        ~col("is_link"), struct("price", col("fetched_at").alias("priced_at"))
    )
    priced = timeline.previous(timeline.sliced(events), "quote", price_struct).filter(
        "is_link"
    )
    return priced.select(
        *CATEGORY_CRAWL_KEY,
        *LINK_POSITION,
        "url",
        col("fetched_at").alias("listed_at"),
        "quote.*",
    )


def find_misparsed_prices(
    product_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return usable visits whose price text does not parse to the displayed amount, along with the correct amount.

    The text concatenates the price's parts verbatim. The problem is `unreadable` if they use a decimal comma, and
    `lost_point` if the page conveys the decimal point only through styling.
    """
    visits = get_usable_visits(product_pages, ["price", "shown_price"], settings)
    parsed_amount = price_amount(col("price"))
    displayed_amount = col("shown_price.amount")
    has_price = displayed_amount.isNotNull() & (col("shown_price.currency") != "")
    return visits.filter(
        has_price & ~displayed_amount.eqNullSafe(parsed_amount)
    ).select(
        *VISIT_KEY,
        "id",
        "price",
        when(parsed_amount.isNull(), "unreadable")
        .otherwise("lost_point")
        .alias("problem"),
        "shown_price.*",
    )


def compute_exact_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size `n_amounts` and exact decimal `median` from rows of (keys, amount, n_products)."""
    amount_order = GroupOrder(keys, ["amount"])
    sliced_df = amount_order.sliced(histogram.select(*keys, "amount", "n_products"))
    group_sizes = sliced_df.groupBy(*keys).agg(F.sum("n_products").alias("n_amounts"))
    cumulative = join_lookup(
        amount_order.running_sum(sliced_df, "n_up_to", col("n_products")),
        group_sizes,
        keys,
    )
    amount = col("amount")
    midpoint_offset = 2 * col("n_up_to") - col("n_amounts")
    lower = F.min(when(midpoint_offset >= 0, amount))
    upper = F.min(when(midpoint_offset > 0, amount))
    return cumulative.groupBy(*keys, "n_amounts").agg(
        ((lower + upper) / 2).alias("median")
    )


def build_price_rollup(bronze: DataFrame) -> DataFrame:
    """Roll up the latest prices and ratings at three nested grains: currency, category and lowercase brand."""
    priced = type_products(latest_records(bronze, "price", "rating", "brand")).filter(
        col("amount").isNotNull()
    )
    category = col("category")
    brand = coalesce(F.lower("brand"), lit(""))
    wildcard = lit(_ROLLUP_ALL)
    grains = {
        "brand": (category, brand),
        "category": (category, wildcard),
        "currency": (wildcard, wildcard),
    }
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            category_col.alias("category"),
            brand_col.alias("brand"),
        )
        for grain, (category_col, brand_col) in grains.items()
    ]
    keys = ["grain", "currency", "category", "brand"]
    histogram = checkpoint(
        priced.select(inline(array(*grouping_sets)), "currency", "amount", "rating")
        .groupBy(*keys, "amount")
        .agg(
            count("*").alias("n_products"),
            F.sum("rating").alias("rating_sum"),
            count("rating").alias("n_ratings"),
        )
    )
    n_products = F.sum("n_products")
    summary = histogram.groupBy(*keys).agg(
        n_products.alias("n_products"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum(col("amount") * col("n_products")).cast("double") / n_products).alias(
            "mean_amount"
        ),
        try_divide(F.sum("rating_sum").cast("double"), F.sum("n_ratings")).alias(
            "mean_rating"
        ),
    )
    return summary.join(compute_exact_medians(histogram, keys), keys).select(
        *summary.drop("mean_rating").columns,
        col("median").cast("double").alias("median_amount"),
        "mean_rating",
    )


def price_outliers(bronze: DataFrame, factor: int = 10) -> DataFrame:
    """Find current prices more than `factor` times above or below the median for their category and currency."""
    keys = ["category", "currency"]
    latest_prices = latest_records(bronze, "price").select(
        *PRODUCT_KEY, "price", col("price").alias("price_text")
    )
    priced = checkpoint(type_products(latest_prices)).filter(col("amount").isNotNull())
    medians = compute_exact_medians(
        count_by_key(priced, [*keys, "amount"], "n_products"), keys
    )
    amount, median = col("amount"), col("median")
    outliers = join_lookup(priced, broadcast_if_small(medians), keys).filter(
        (amount > median * factor) | (amount * factor < median)
    )
    return outliers.select(
        *PRODUCT_KEY,
        col("price_text").alias("price"),
        "amount",
        "currency",
        median.cast("double").alias("median_amount"),
        col("n_amounts").alias("n_peers"),
    )
