"""Estimate dollar prices from product descriptions.

The log price is modelled as the category median plus a ridge regression on the product's tokens.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from shelfwright.learning.features import is_held_out, vectorizer, with_tokens
from shelfwright.operators.bronze import latest_records
from shelfwright.operators.grouping import broadcast_if_small, join_lookup
from shelfwright.operators.silver import type_products
from shelfwright.sources.schemas import PRODUCT_FIELDS

# Outliers are down-weighted rather than dropped. An example this far from its category median gets half weight,
# and one that is off by 100x (e.g. a missing decimal point) gets almost none.
_HALF_WEIGHT_DEVIATION = math.log(4)
_MAX_ITERATIONS = 15


@dataclass(frozen=True)
class PriceModel:
    """The overall and per-category median log prices of the training set, and a model of the residuals."""

    overall_level: float
    category_levels: DataFrame
    deviation: PipelineModel


def price_examples(bronze: DataFrame) -> DataFrame:
    """Return the latest record per id as (id, usage, amount, category, tokens).

    `usage` is `train`, `holdout` or `missing`.
    """
    records = type_products(
        latest_records(bronze, "category", *PRODUCT_FIELDS, "details", per=["id"])
    )
    amount = col("amount")
    split = (
        when(amount.isNull(), "missing")
        .when(is_held_out(), "holdout")
        .otherwise("train")
    )
    eligible = records.filter(
        amount.isNull() | ((col("currency") == "$") & (amount > 0))
    )
    tokenized = with_tokens(
        eligible, array(concat(lit("category:"), "category")), word_pairs=False
    )
    return tokenized.select("id", split.alias("usage"), "amount", "category", "tokens")


def train_price_model(examples: DataFrame) -> PriceModel | None:
    """Train a model that predicts `amount` from `category` and `tokens`. Return None if there are no examples."""
    median = percentile_approx(log("amount"), 0.5).alias("level")
    n_examples, overall_median = examples.agg(count("*"), median).first()
    if not n_examples:
        return None
    category_medians = broadcast_if_small(examples.groupBy("category").agg(median))
    labelled = join_lookup(examples, category_medians, ["category"]).select(
        "tokens", (log("amount") - col("level")).alias("label")
    )
    weighted = labelled.withColumn(
        "weight", 1 / (1 + F.pow(col("label") / _HALF_WEIGHT_DEVIATION, 6))
    )
    # Spark averages the loss over the examples, so this penalty has the weight of a single example.
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        regParam=1 / n_examples,
        standardization=False,
    )
    return PriceModel(
        overall_median,
        category_medians,
        Pipeline(stages=[vectorizer(), ridge.setWeightCol("weight")]).fit(weighted),
    )


def estimate_prices(products: DataFrame, model: PriceModel | None) -> DataFrame:
    """Replace `category` and `tokens` with a positive dollar `estimate`, which is null if `model` is None."""
    passthrough_cols = [
        name for name in products.columns if name not in ("category", "tokens")
    ]
    if model is None:
        return products.select(
            *passthrough_cols, lit(None).cast("double").alias("estimate")
        )
    with_medians = join_lookup(
        products, model.category_levels, ["category"], "left"
    ).fillna({"level": model.overall_level})
    estimate = exp(col("level") + col("prediction"))
    return model.deviation.transform(with_medians).select(
        *passthrough_cols, estimate.alias("estimate")
    )


def error_report(holdout: DataFrame, model: PriceModel | None) -> DataFrame:
    """Return the median of abs(ln(estimate / amount)) for the model and for a constant training-median baseline."""
    baseline = lit(model and model.overall_level).cast("double")
    return holdout.agg(
        count("*").alias("n_products"),
        percentile_approx(F.abs(log("estimate") - log("amount")), 0.5).alias(
            "model_error"
        ),
        percentile_approx(F.abs(baseline - log("amount")), 0.5).alias("constant_error"),
    )
