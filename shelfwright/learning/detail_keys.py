"""Predict the detail keys missing from CSV records, using records that still have their keys as training data.

Each value has context features ranging from specific (the value and the preceding value) to general (its character
pattern). The model is a lookup table of the most frequent key per context, and a value gets the key of its
highest-ranked known context. Training and scoring each consist of an aggregation and a join, so neither limits the
number of keys. A value with no known context falls back to its position, and then to the most frequent key overall.
These fallbacks would be hot keys in the join, so they are applied after it.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwright.operators.bronze_csv import RECORD_KEY, slice_detail_fields
from shelfwright.operators.grouping import (
    broadcast_if_small,
    count_by_key,
    join_lookup,
    get_latest_per_key,
)
from shelfwright.sources.schemas import CORE_FIELDS
from shelfwright.workspace import checkpoint

# Added to each context's count to lower the precision of contexts seen only once or twice.
_SMOOTHING = 2


class KeyModel(NamedTuple):
    """The most frequent `key` per `context` with its smoothed `precision`, and key counts per position."""

    contexts: DataFrame
    positions: DataFrame

    def commonest_keys(self, n: int) -> Column:
        """Return the `n` most frequent keys as an array column."""
        totals = self.positions.groupBy("key").agg(
            F.sum("n_entries").alias("n_entries")
        )
        return lit(
            [row.key for row in totals.orderBy(desc("n_entries"), "key").take(n)]
        ).cast("array<string>")


def train_key_model(bronze: DataFrame) -> KeyModel:
    """Train the model on detail entries that have both a key and a value."""
    records = bronze.select("record_id", "category", "details").distinct()
    entries = _explode_with_neighbours(
        records, col("details.attr_value"), col("details.attr_key"), "category"
    )
    entries = checkpoint(
        entries.withColumnRenamed("name", "key").filter("key is not null")
    )
    counts = count_by_key(
        entries.select(inline(_context_features()), "key"),
        ["context", "key"],
        "n_entries",
    )
    top_keys = get_latest_per_key(
        counts, ["context"], ["n_entries", "key"], F.sum("n_entries").alias("n_total")
    )
    precision = (col("n_entries") / (col("n_total") + _SMOOTHING)).alias("precision")
    return KeyModel(
        top_keys.select("context", "key", precision),
        count_by_key(entries, ["position", "key"], "n_entries"),
    )


def predict_keys(csv_records: DataFrame, model: KeyModel) -> DataFrame:
    """Return one row per non-empty detail field, with its header key and its predicted key."""
    predicted = coalesce(array_max("guesses")["key"], get(model.commonest_keys(1), 0))
    return (
        _predict_candidate_keys(csv_records, model)
        .withColumn("predicted_key", predicted)
        .drop("guesses")
    )


def name_details(csv_records: DataFrame, model: KeyModel) -> DataFrame:
    """Add non-empty details as `cells` (column_pos, attr_key, attr_value), and the source of the keys as `key_from`.

    A first record that matches its header's field count uses the header's names. For all other records, candidate
    keys are assigned greedily in descending order of confidence, using each value and each key at most once.
    Unassigned values get the most frequent unused keys.
    """

    def assign_candidate(acc: Column, candidate: Column) -> Column:
        has_conflict = array_contains(acc["key"], candidate["key"]) | array_contains(
            acc["column_pos"], candidate["column_pos"]
        )
        return when(has_conflict, acc).otherwise(array_append(acc, candidate))

    def recover_key(position: Column) -> Column:
        assigned = get(
            "granted.key",
            array_position("granted.column_pos", position).cast("int") - 1,
        )
        return coalesce(
            assigned,
            get("spare_keys", array_position("left_over", position).cast("int") - 1),
        )

    def build_cell(position: Column) -> Column:
        key = when(has_header, get("header", position)).otherwise(recover_key(position))
        return struct(
            position.alias("column_pos"),
            key.alias("attr_key"),
            get("fields", position).alias("attr_value"),
        )

    records = checkpoint(csv_records)
    has_header = (col("record_no") == 1) & ~col("ragged")
    per_record = _predict_candidate_keys(records.filter(~has_header), model).groupBy(
        *RECORD_KEY
    )
    candidates = per_record.agg(
        sort_array(flatten(collect_list("guesses")), asc=False).alias("guesses")
    )
    assignments = aggregate(
        "guesses",
        array().cast(candidates.schema["guesses"].dataType.simpleString()),
        assign_candidate,
    )
    positions = transform(
        "fields",
        lambda value, idx: when((idx >= len(CORE_FIELDS)) & (value != ""), idx),
    )
    top_keys = model.commonest_keys(records.agg(F.max("n_fields")).first()[0] or 0)
    return (
        records.join(candidates, list(RECORD_KEY), "left")
        .withColumns({"granted": assignments, "filled": array_compact(positions)})
        .withColumn("spare_keys", array_except(top_keys, "granted.key"))
        .withColumn("left_over", array_except("filled", "granted.column_pos"))
        .select(*records.columns, transform("filled", build_cell).alias("cells"))
        .withColumn("key_from", when(has_header, "header").otherwise("recovered"))
    )


def _predict_candidate_keys(csv_records: DataFrame, model: KeyModel) -> DataFrame:
    def build_candidate(specificity: Column, precision: Column) -> Column:
        rank_fields = [specificity.alias("specificity"), precision.alias("precision")]
        return when(col("key").isNotNull(), struct(*rank_fields, "key", column_pos))

    column_pos = (col("position") + len(CORE_FIELDS)).alias("column_pos")
    cell_cols = [*RECORD_KEY, "position", "attr_value", "name"]
    cells = _explode_with_neighbours(
        csv_records,
        slice_detail_fields("fields"),
        slice_detail_fields("header"),
        *RECORD_KEY,
        "category"
    )
    joined = join_lookup(
        cells.select(*cell_cols, inline(_context_features())),
        model.contexts,
        ["context"],
        "left",
    )
    by_context = joined.groupBy(*cell_cols).agg(
        collect_list(build_candidate(col("specificity"), col("precision"))).alias(
            "guesses"
        )
    )
    by_position = broadcast_if_small(
        get_latest_per_key(model.positions, ["position"], ["n_entries", "key"])
    )
    candidates = array_compact(
        concat("guesses", array(build_candidate(lit(0), lit(0.0))))
    )
    return join_lookup(by_context, by_position, ["position"], "left").select(
        *RECORD_KEY,
        column_pos,
        "attr_value",
        col("name").alias("header_key"),
        candidates.alias("guesses")
    )


def _explode_with_neighbours(
    records: DataFrame, values: Column, names: Column, *passthrough_cols: str
) -> DataFrame:
    shifted = array_prepend(values, lit(""))
    zipped = arrays_zip(
        values.alias("attr_value"), shifted.alias("preceding"), names.alias("name")
    )
    exploded = records.select(
        *passthrough_cols, posexplode(zipped).alias("position", "entry")
    )
    entries = exploded.select(*passthrough_cols, "position", "entry.*")
    return entries.filter(col("attr_value") != "")


def _context_features() -> Column:
    digits_masked = regexp_replace("attr_value", r"\d", "9")
    value_pattern = regexp_replace(
        regexp_replace("attr_value", r"\d+", "9"), r"\p{L}+", "a"
    )
    contexts = [
        (3, ["attr_value", regexp_replace("preceding", r"\d+", "9")]),
        (3, ["attr_value", "category"]),
        (3, ["attr_value"]),
        (2, [digits_masked]),
        (1, [value_pattern, "position"]),
    ]
    return array(
        *[
            struct(
                lit(specificity).alias("specificity"),
                xxhash64(lit(feature_id), *cols).alias("context"),
            )
            for feature_id, (specificity, cols) in enumerate(contexts)
        ]
    )
