"""Transformations on the bronze table, which holds raw text records, including duplicate and invalid ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from shelfwright.functions.details import (
    column_name,
    make_detail,
    detail_keys,
    deduplicate_by_key,
)
from shelfwright.functions.numbers import price_amount, rating_value
from shelfwright.functions.text import null_if_missing
from shelfwright.functions.urls import id_matches_url, product_id
from shelfwright.operators.grouping import (
    count_by_key,
    get_earliest_per_key,
    join_lookup,
    get_latest_per_key,
    bloom_prefilter,
)
from shelfwright.operators.records import RECORD_ORDER, assemble_products
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import CORE_FIELDS, PRODUCT_FIELDS, PRODUCT_KEY
from shelfwright.workspace import checkpoint

# Columns that sort records in the order they were saved.
SAVE_ORDER_COLUMNS = ("saved_at", "record_id")
LEADING_COLUMNS = ("record_id", "category", *CORE_FIELDS)

_MAX_RATING = 5
_PREVIEW_ROWS_PER_RECORD = 20


def distinct_records(bronze_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct records with their id, category, core fields and any extra columns."""
    return bronze_df.select(*LEADING_COLUMNS, *extra_columns).distinct()


def latest_records(
    bronze_df: DataFrame, *columns: str, per: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return the given columns of the latest record for each product, with its `saved_at` and `record_id`."""
    return get_latest_per_key(
        bronze_df.select(*per, *SAVE_ORDER_COLUMNS, *columns), per, SAVE_ORDER_COLUMNS
    )


def preview(bronze_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` distinct records, ordered by category and id."""
    sort_columns = [*PRODUCT_KEY, "record_id"]
    records_df = bronze_df.select(*LEADING_COLUMNS)
    # Taking the top rows avoids a shuffle. Deduplicate the full table only if they contain too few distinct records.
    top_df = checkpoint(
        records_df.orderBy(*sort_columns).limit(n * _PREVIEW_ROWS_PER_RECORD).distinct()
    )
    return (
        (top_df if top_df.count() >= n else records_df.distinct())
        .orderBy(*sort_columns)
        .limit(n)
    )


def widen_attributes(
    bronze_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Pivot details into one column per key, by default all keys in sorted order. `n_other` counts remaining keys."""
    details = col("details")
    if keys is None:
        keys = sorted(
            key
            for (key,) in bronze_df.select(explode(detail_keys(details)))
            .distinct()
            .collect()
        )
    keys = list(dict.fromkeys(keys))
    records_df = distinct_records(bronze_df, "details").withColumn(
        "by_key", map_from_entries(deduplicate_by_key(details))
    )
    details_map = col("by_key")
    return records_df.select(
        *LEADING_COLUMNS,
        *[details_map[key].alias(column_name(key, LEADING_COLUMNS)) for key in keys],
        size(array_except(detail_keys(details), lit(keys))).alias("n_other"),
    )


def validate_records(bronze_df: DataFrame) -> DataFrame:
    """Return distinct records with all their columns and a `problems` array of failed validation rules."""
    save_order = struct(*SAVE_ORDER_COLUMNS)
    first_saves_df = bronze_df.groupBy(*PRODUCT_KEY).agg(
        F.min(save_order).alias("first_save")
    )
    price, rating = col("price"), col("rating")
    rules = {
        "bad_id": ~id_matches_url(),
        "no_title": null_if_missing(col("title")).isNull(),
        "bad_price": null_if_missing(price).isNotNull() & price_amount(price).isNull(),
        "bad_rating": null_if_missing(rating).isNotNull()
        & ~(rating_value(rating) <= _MAX_RATING).eqNullSafe(True),
        "saved_before": save_order > col("first_save"),
    }
    problems = array_compact(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return join_lookup(bronze_df.distinct(), first_saves_df, PRODUCT_KEY).select(
        *bronze_df.columns, problems.alias("problems")
    )


def repair_ids(bronze_df: DataFrame, known_urls_df: DataFrame) -> DataFrame:
    """Deduplicate records and restore any id or URL overwritten by a detail, adding `outcome` and `displaced` columns.

    If the id is the hash of a known URL, that URL is restored. Otherwise, if the URL is HTTP(S) and the id does not
    look like a hash, the id is recomputed from the URL. The displaced value is appended to the record's details.
    """
    invalid_ids_df = bronze_df.filter(~id_matches_url()).select("id")
    hashed_urls_df = bloom_prefilter(
        known_urls_df.select(product_id("url").alias("id"), "url"),
        invalid_ids_df,
        ["id"],
    )
    url_lookup_df = hashed_urls_df.groupBy("id").agg(F.min("url").alias("known_url"))
    outcome = (
        when(id_matches_url(), "sound")
        .when(col("known_url").isNotNull(), "url_restored")
        .when(
            col("url").rlike(r"\Ahttps?://") & ~col("id").rlike(r"\A[0-9a-f]{32}\z"),
            "id_restored",
        )
        .otherwise("unresolved")
    )
    classified_df = join_lookup(
        bronze_df.distinct(), url_lookup_df, ["id"], "left"
    ).withColumn("outcome", outcome)
    url_restored = col("outcome") == "url_restored"
    id_restored = col("outcome") == "id_restored"
    displaced = when(url_restored, make_detail(lit("url"), col("url"))).when(
        id_restored, make_detail(lit("id"), col("id"))
    )
    updated_details = array_append(coalesce("details", array()), displaced)
    return classified_df.withColumns(
        {
            "id": when(id_restored, product_id("url")).otherwise(col("id")),
            "url": when(url_restored, col("known_url")).otherwise(col("url")),
            "details": when(url_restored | id_restored, updated_details).otherwise(
                col("details")
            ),
            "displaced": displaced["attr_value"],
        }
    ).drop("known_url")


def compact(bronze_df: DataFrame) -> DataFrame:
    """Return the earliest record for each product, with the product's record count, row count and latest save time."""
    return get_earliest_per_key(
        count_by_key(bronze_df, bronze_df.columns, "n_copies"),
        PRODUCT_KEY,
        SAVE_ORDER_COLUMNS,
        count("*").alias("n_records"),
        F.sum("n_copies").alias("n_rows"),
        F.max("saved_at").alias("last_saved_at"),
    ).drop("n_copies")


def find_stale_fields(
    bronze_df: DataFrame, product_pages_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per saved product field that differs in a later page capture. All missing values compare equal."""
    pages_df = bloom_prefilter(
        product_pages_df.withColumn("id", product_id("url")), bronze_df, ["id"]
    )
    records_df = assemble_products(pages_df, side_fields=(), settings=settings)
    latest_df = get_latest_per_key(
        records_df.select("id", *RECORD_ORDER, struct(*PRODUCT_FIELDS).alias("page")),
        ["id"],
        RECORD_ORDER,
    )
    joined_df = join_lookup(
        latest_records(bronze_df, *PRODUCT_FIELDS), latest_df, ["id"]
    ).filter("fetched_at > saved_at")
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            null_if_missing(col(name)).alias("old_value"),
            null_if_missing(col("page")[name]).alias("new_value"),
        )
        for name in PRODUCT_FIELDS
    ]
    comparisons_df = joined_df.select(
        *PRODUCT_KEY, inline(array(*comparisons)), "saved_at", "fetched_at"
    )
    return comparisons_df.filter(~col("old_value").eqNullSafe(col("new_value")))
