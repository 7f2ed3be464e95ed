"""Silver layer: bronze records cast to a fixed schema, with placeholder values converted to nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, struct

from shelfwright.functions.numbers import price_amount, price_currency, rating_value
from shelfwright.functions.text import null_if_not_available
from shelfwright.operators.grouping import join_lookup, get_latest_per_key
from shelfwright.operators.side_files import get_latest_files
from shelfwright.sources.schemas import PRODUCT_FIELDS, PRODUCT_KEY

TYPED_FIELDS = ("title", "amount", "currency", "rating", "brand", "color")


def type_products(records: DataFrame) -> DataFrame:
    """Cast any product fields present, preserving column order. `price` is split into `amount` and `currency`."""

    def cast_field(name: str) -> list[Column | str]:
        if name == "price":
            return [
                price_amount(col(name)).alias("amount"),
                price_currency(col(name)).alias("currency"),
            ]
        if name == "rating":
            return [rating_value(col(name)).alias(name)]
        return [
            null_if_not_available(name).alias(name) if name in PRODUCT_FIELDS else name
        ]

    return records.select(
        *[column for name in records.columns for column in cast_field(name)]
    )


def build_enriched_products(
    bronze: DataFrame,
    categories: DataFrame,
    about_files: DataFrame,
    image_files: DataFrame,
    *lineage_cols: str
) -> DataFrame:
    """Return the latest typed record per id in the configured categories, enriched with categories, text and image.

    `lineage_cols` break ties between records with the same `saved_at` and are included in the output.
    """
    order_cols = ["saved_at", *lineage_cols, "record_id"]
    latest = get_latest_per_key(
        bronze.select(*PRODUCT_KEY, *order_cols, "url", *PRODUCT_FIELDS),
        PRODUCT_KEY,
        order_cols,
    )
    products = get_latest_per_key(
        join_lookup(
            latest, categories.select("category", "category_pos"), ["category"]
        ),
        ["id"],
        order_cols,
        count("*").alias("n_categories"),
        F.min(struct("category_pos", "category"))["category"].alias("main_category"),
    )
    typed = type_products(
        products.select(
            "id", "url", *PRODUCT_FIELDS, "n_categories", "main_category", *lineage_cols
        )
    )
    # All three join inputs have one row per id and are already partitioned by id.
    texts = get_latest_files(about_files, "about")
    images = get_latest_files(image_files, "content")
    enriched = typed.join(texts, "id", "left").join(
        images.withColumnRenamed("content", "image"), "id", "left"
    )
    return enriched.select(
        *enriched.drop(*lineage_cols).columns,
        md5("image").alias("image_md5"),
        *lineage_cols
    )
