"""ML jobs that train models on the saved catalog."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, concat, size, struct

from shelfwright.learning import categories, detail_keys, prices
from shelfwright.learning.features import COMMON_TOKEN, is_held_out
from shelfwright.operators.bronze_csv import csv_records
from shelfwright.operators.listings import filter_by_categories, extract_listed_products
from shelfwright.operators.records import assemble_products
from shelfwright.operators.side_files import get_product_photos
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.schemas import (
    ABOUT_FILES,
    BRONZE_FILES,
    BRONZE_PRODUCTS,
    CATEGORIES,
    IMAGE_FILES,
)
from shelfwright.sources.sinks import replace_table
from shelfwright.sources.tables import (
    read_listing_pages,
    read_product_pages,
    read_table,
)
from shelfwright.workspace import checkpoint, output_folder


def classify_category(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the category classifier, save it as `category_model`, and score the holdout set with the saved model.

    Overall and per-category accuracy is written to `category_accuracy`.
    """
    folder = output_folder(spark, output_dir)
    examples = _load_examples(spark, input_dir)
    model = categories.train_classifier(examples.filter(~is_held_out()))
    if model is not None:
        model.write().overwrite().save(f"{folder}/category_model")
        model = PipelineModel.load(f"{folder}/category_model")
    predictions = checkpoint(categories.classify(examples.filter(is_held_out()), model))
    replace_table(
        categories.accuracy_report(predictions), f"{folder}/category_accuracy"
    )
    return predictions


def classify_captured_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict a category for each captured product missing from bronze and write it to `predicted_categories`.

    Listings are not a model input; they are only used to check whether they agree with the predictions.
    """
    model = categories.train_classifier(_load_examples(spark, input_dir))
    records = assemble_products(
        read_product_pages(spark, input_dir), ["about"], settings
    )
    predictions = categories.classify(
        categories.unsaved_products(
            records, read_table(spark, input_dir, BRONZE_PRODUCTS)
        ),
        model,
    )
    listing_pages = filter_by_categories(
        read_listing_pages(spark, input_dir), read_table(spark, input_dir, CATEGORIES)
    )
    comparison = categories.compare_with_listings(
        predictions, extract_listed_products(listing_pages, settings)
    )
    return replace_table(
        comparison, f"{output_folder(spark, output_dir)}/predicted_categories"
    )


def classify_from_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify holdout products with one model that combines their text with features of products sharing their photo.

    Variants and aliases share photos, which helps most when a description is sparse. `predicted_without_text` is
    the prediction with the text tokens removed. Images are not decoded.
    """
    photos = get_product_photos(read_table(spark, input_dir, IMAGE_FILES))
    photo_examples = categories.with_photo_tokens(
        _load_examples(spark, input_dir), photos, may_teach=~is_held_out()
    )
    examples = checkpoint(
        photo_examples.withColumn("tokens", concat("tokens", "photo_tokens"))
    )
    model = categories.train_classifier(examples.filter(~is_held_out()))
    predictions = categories.classify(examples.filter(is_held_out()), model)
    result = struct(
        "id",
        "category",
        "predicted",
        "confidence",
        (size("photo_tokens") > 0).alias("photo_known"),
    )
    no_text = predictions.select(
        result.alias("answer"),
        array_append("photo_tokens", COMMON_TOKEN).alias("tokens"),
    )
    return categories.classify(no_text, model).select(
        "answer.*", col("predicted").alias("predicted_without_text")
    )


def recover_detail_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the attribute name of each CSV detail value, since a file's header only matches its first record."""
    model = detail_keys.train_key_model(read_table(spark, input_dir, BRONZE_PRODUCTS))
    return detail_keys.predict_keys(
        csv_records(read_table(spark, input_dir, BRONZE_FILES)), model
    )


def estimate_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate dollar prices for products without one and for the holdout set. Write holdout error to `price_error`."""
    examples = checkpoint(
        prices.price_examples(read_table(spark, input_dir, BRONZE_PRODUCTS))
    )
    usage = col("usage")
    model = prices.train_price_model(examples.filter(usage == "train"))
    estimates = checkpoint(
        prices.estimate_prices(examples.filter(usage != "train"), model)
    )
    report = prices.error_report(estimates.filter(usage == "holdout"), model)
    replace_table(report, f"{output_folder(spark, output_dir)}/price_error")
    return estimates


def _load_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    examples = categories.labelled_examples(
        read_table(spark, input_dir, BRONZE_PRODUCTS),
        read_table(spark, input_dir, ABOUT_FILES),
        read_table(spark, input_dir, CATEGORIES),
    )
    return checkpoint(examples)
