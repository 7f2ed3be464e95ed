"""Quality filtering by perplexity under a language model trained on trusted text."""

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    greatest,
    length,
    lit,
    percentile,
    pmod,
    regexp_replace,
    substr,
    try_divide,
    xxhash64,
)

from shelfwright.llm.documents import filter_by_doc_ids, coalesce_empty
from shelfwright.llm.kneser_ney import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.workspace import checkpoint_and_release, scratch_table

# Matches a word and its trailing whitespace when the same word follows twice more.
_REPEATED_WORD = r"(?<!\S)(\S++)\s(?=\1\s\1(?!\S))"
# The ASCII substitute character, which does not occur in normal text.
_UNKNOWN_MARKER = "\x1a"


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, lang, text) for documents with a row in `labels` that is marked good and not marked toxic.

    Duplicate texts keep only the smallest such doc_id, since the model would otherwise overfit to them.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "lang", "text")
    trusted_ids = (
        labels.filter("quality = 1 and toxic is distinct from 1")
        .select(col("doc_id").cast("bigint"))
        .distinct()
    )
    digests = join_lookup(
        texts.select("doc_id", "lang", xxhash64("text").alias("digest")),
        trusted_ids,
        ["doc_id"],
    )
    deduplicated = digests.groupBy("lang", "digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    return filter_by_doc_ids(texts, scratch_table(deduplicated.select("doc_id")))


def classify_quality(
    docs: DataFrame,
    model: LanguageModel,
    quantile: float = 0.5,
    tolerance: float = 1.5,
    trusted_quantile: float | None = 0.99,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_bytes`, `perplexity`, `threshold` and `kept` (perplexity <= threshold) per row.

    The threshold is `tolerance` times the per-language perplexity `quantile`, so a clean corpus does not lose a fixed
    fraction of its rows. A single address or number can skew a short text's score, so the threshold is raised per
    power-of-two length bucket until the `trusted_quantile` of held-out trusted documents passes. This adjustment is
    pooled across languages, since each has few short documents. With a tolerance of 1 and no `trusted_quantile`, the
    threshold is the quantile itself. Each family of exact and near duplicates contributes only its mean to the
    quantile, so it cannot dominate the threshold. The n-grams are too short to detect a repeated word, so the
    whitespace in such a run is scored as unknown bytes.

    Null or empty text has no perplexity and is rejected. A null language is treated as the empty string. A language
    without trusted text falls back to a model of all trusted text but uses its own quantile, so its low-quality
    documents pass if they are the majority. Each row is a separate document, even if its doc_id is null or
    duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    # Score the held-out folds first so their shuffle files are released before the full corpus is shuffled.
    held_out = None if trusted_quantile is None else _held_out_scores(model)
    scores = checkpoint_and_release(
        score_documents(_mark_repeated_words(docs), model, pool_untrained=True)
    )
    limits = _compute_rate_quantiles(scores, ["lang"], quantile).select(
        "lang", (col("rate") + log2(tolerance)).alias("limit")
    )
    with_limits = join_lookup(scores, limits, ["lang"])
    if held_out is not None:
        excess_columns = {
            "bits": col("bits") - col("limit") * col("n_bytes"),
            "band": _length_bucket(),
        }
        adjustments = _compute_rate_quantiles(
            join_lookup(held_out, limits, ["lang"]).withColumns(excess_columns),
            ["band"],
            trusted_quantile,
        )
        with_limits = join_lookup(
            with_limits.withColumn("band", _length_bucket()),
            broadcast(adjustments),
            ["band"],
            "left",
        )
        with_limits = with_limits.withColumn(
            "limit", col("limit") + greatest("rate", lit(0))
        )
    threshold = F.pow(2, "limit")
    passes_filter = (col("n_bytes") > 0) & (col("perplexity") <= threshold)
    return with_limits.select(
        "doc_id",
        "lang",
        "n_bytes",
        "perplexity",
        threshold.alias("threshold"),
        passes_filter.alias("kept"),
    )


def _held_out_scores(model: LanguageModel) -> DataFrame:
    # Two-fold cross-validation: each fold of a language is trained as a separate language and scores the other fold.
    def assign_folds(shift: int) -> DataFrame:
        fold = pmod(pmod(xxhash64("text"), 2) + shift, 2).cast("string")
        return model.trusted.select(
            "doc_id", concat(fold, coalesce_empty("lang")).alias("lang"), "text"
        )

    fold_model = train_language_model(assign_folds(0), model.order)
    scores = score_documents(_mark_repeated_words(assign_folds(1)), fold_model)
    # A fold with no training text gives all bytes equal probability, so drop its uninformative scores.
    scores = join_lookup(
        scores, fold_model.entries.select("lang").distinct(), ["lang"], "left_semi"
    )
    return scratch_table(scores.withColumn("lang", substr("lang", lit(2))))


def _mark_repeated_words(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "lang",
        regexp_replace(coalesce_empty(), _REPEATED_WORD, f"$1{_UNKNOWN_MARKER}").alias(
            "text"
        ),
    )


def _length_bucket() -> Column:
    return length(F.bin("n_bytes"))


def _compute_rate_quantiles(
    scores: DataFrame, keys: list[str], quantile: float
) -> DataFrame:
    family_rates = scores.groupBy(*keys, "family").agg(
        try_divide(F.sum("bits"), F.sum("n_bytes")).alias("rate")
    )
    # Rounding to 0.001 bits limits each language to a few thousand distinct rates, regardless of document count.
    rate_counts = count_by_key(
        family_rates.withColumn("rate", F.round("rate", 3)), [*keys, "rate"], "n_docs"
    )
    return rate_counts.groupBy(*keys).agg(
        percentile("rate", quantile, col("n_docs")).alias("rate")
    )
