"""Classify products into the configured categories.

The model is complement naive Bayes (Rennie et al., 2003). It trains in one aggregation, scores without a shuffle
and is robust to class imbalance.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from shelfwright.functions.text import null_if_missing
from shelfwright.learning.features import about_tokens, vectorizer, with_tokens
from shelfwright.operators.bronze import latest_records
from shelfwright.operators.grouping import join_lookup, get_latest_per_key, anti_join
from shelfwright.operators.listings import filter_by_categories
from shelfwright.operators.records import RECORD_ORDER


def labelled_examples(
    bronze: DataFrame, about_files: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build (id, category, tokens) from each product's latest record in a configured category and latest about text."""
    filtered_bronze = filter_by_categories(bronze, categories)
    records = latest_records(
        filtered_bronze, "category", "title", "brand", "color", "details", per=["id"]
    )
    texts = get_latest_per_key(
        about_files.filter(null_if_missing(col("about")).isNotNull()),
        ["id"],
        ["written_at", "file_path"],
    )
    return with_tokens(records.join(texts, "id", "left"), about_tokens()).select(
        "id", "category", "tokens"
    )


def unsaved_products(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Build (id, url, tokens) from the latest record of each captured product that is missing from bronze."""
    product_records = records.select(
        "id", "url", *RECORD_ORDER, "title", "brand", "color", "details", "about"
    )
    unsaved = anti_join(
        get_latest_per_key(product_records, ["id"], RECORD_ORDER), bronze, ["id"]
    )
    return with_tokens(unsaved, about_tokens()).select("id", "url", "tokens")


def train_classifier(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier that predicts `category` from `tokens`. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return Pipeline(
        stages=[
            indexer,
            vectorizer(),
            NaiveBayes(modelType="complement"),
            label_decoder,
        ]
    ).fit(examples)


def classify(products: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace `tokens` with the `predicted` category and its `confidence`. Both are null if `model` is None."""
    keep_cols = [name for name in products.columns if name != "tokens"]
    if model is None:
        return products.select(
            *keep_cols,
            lit(None).cast("string").alias("predicted"),
            lit(None).cast("double").alias("confidence"),
        )
    # Expose only the tokens to the model. Skip its first stage, which only indexes labels for training.
    scored = PipelineModel(model.stages[1:]).transform(
        products.select(struct(*keep_cols).alias("kept"), "tokens")
    )
    return scored.select(
        "kept.*",
        "predicted",
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per category, plus overall accuracy in the row with a null category."""
    is_correct = col("predicted").eqNullSafe(col("category")).cast("int")
    outcomes = predictions.select("category", is_correct.alias("right"))
    return outcomes.rollup("category").agg(
        count("*").alias("n_products"), avg("right").alias("accuracy")
    )


def compare_with_listings(
    predictions: DataFrame, product_links: DataFrame
) -> DataFrame:
    """Add the number of categories each product is listed in, and whether they include the predicted category."""
    listed_categories = product_links.groupBy("id").agg(
        collect_set("category").alias("listed_in")
    )
    return predictions.join(listed_categories, "id", "left").select(
        *predictions.columns,
        coalesce(array_size("listed_in"), lit(0)).cast("bigint").alias("n_listed"),
        array_contains("listed_in", col("predicted")).alias("agrees"),
    )


def with_photo_tokens(
    examples: DataFrame, photos: DataFrame, may_teach: Column
) -> DataFrame:
    """Add `photo_tokens`: the categories of other examples that share a photo and satisfy `may_teach`.

    The raw photo digest is not used as a token because so few products share it that its signal would be lost in
    the hashed features of a large catalog. `photos` comes from `get_product_photos`, which limits the ids per photo.
    """
    photo_labels = join_lookup(
        photos,
        examples.select("id", when(may_teach, col("category")).alias("shown")),
        ["id"],
    )
    by_photo = photo_labels.groupBy("photo").agg(
        collect_list(struct("id", "shown")).alias("holders")
    )
    other_labels = F.filter("holders", lambda product: product["id"] != col("id"))[
        "shown"
    ]
    exploded = by_photo.withColumn("id", explode("holders.id")).select(
        "id", explode(other_labels).alias("shown")
    )
    tokens = exploded.groupBy("id").agg(
        collect_set(concat(lit("photo:"), "shown")).alias("photo_tokens")
    )
    return examples.join(tokens, "id", "left").withColumn(
        "photo_tokens", coalesce("photo_tokens", array())
    )
