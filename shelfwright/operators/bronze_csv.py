"""Operators for bronze CSV files, given as a DataFrame of (file_path, modified_at, content).

A collector derives a file's header from its first record but writes each record with its own detail fields.
As a result, only the seven core fields are guaranteed to align with the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shelfwright.functions import csv_text
from shelfwright.functions.details import (
    column_name,
    make_detail,
    resolve_name_collisions,
    deduplicate_by_key,
)
from shelfwright.functions.numbers import inferred_type
from shelfwright.functions.text import null_if_empty
from shelfwright.functions.urls import id_matches_url
from shelfwright.operators.grouping import count_by_key, join_lookup
from shelfwright.sources.schemas import CORE_FIELDS, FILE_SUFFIX, PRODUCT_KEY
from shelfwright.workspace import checkpoint

RECORD_KEY = ("file_path", "record_no")

# The order in which CSV records were written.
WRITE_ORDER_COLUMNS = ("modified_at", *RECORD_KEY)

_RECORDS_KEPT_TOGETHER = 2_000


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's `category`, `header` and rejection `reason` (null for valid files)."""
    file_name = substring_index("file_path", "/", -1)
    reason = (
        when(~file_name.endswith(FILE_SUFFIX), "wrong_name")
        .when(col("content").isNull(), "unreadable")
        .when(col("content") == "", "empty")
        .when(
            F.slice("header", 1, len(CORE_FIELDS)) != lit(list(CORE_FIELDS)),
            "wrong_header",
        )
    )
    category = left(file_name, length(file_name) - len(FILE_SUFFIX))
    header = csv_text.split_fields(csv_text.first_record("content"))
    return files.withColumns({"category": category, "header": header}).withColumn(
        "reason", reason
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection reason."""
    return (
        inspect_files(files)
        .filter(col("reason").isNotNull())
        .select("file_path", "modified_at", "reason")
    )


def filter_files_by_category(files: DataFrame, category: str) -> DataFrame:
    """Return the files whose name matches the category exactly."""
    path = col("file_path")
    file_name = category + FILE_SUFFIX
    return files.filter(
        path.endswith(file_name) & (substring_index(path, "/", -1) == file_name)
    )


def csv_lines(files: DataFrame) -> DataFrame:
    """Parse valid files into one row per record, with its `fields` and the file's `header` (also record 0)."""

    def build_block(offset: Column) -> Column:
        return struct(
            offset.alias("first_no"),
            F.slice("records", offset + 1, _RECORDS_KEPT_TOGETHER).alias("block"),
        )

    file_cols = ["file_path", "modified_at", "category", "header"]
    valid_files = inspect_files(files).filter(col("reason").isNull())
    with_records = valid_files.withColumn("records", csv_text.split_records("content"))
    # Splitting a file into records is cheap. Repartition by block to parallelize the remaining work on large files
    # while shuffling the path and header only once per block.
    offsets = sequence(lit(0), size("records") - 1, lit(_RECORDS_KEPT_TOGETHER))
    blocks = with_records.select(
        *file_cols, inline(transform(offsets, build_block))
    ).repartition("file_path", "first_no")
    lines = blocks.select(
        *file_cols, "first_no", posexplode("block").alias("place", "record")
    )
    # The explode blocks predicate pushdown, which would make each downstream filter parse the record again.
    fields = explode(array(csv_text.split_fields("record"))).alias("fields")
    return lines.select(
        *file_cols, (col("first_no") + col("place")).alias("record_no"), fields
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Return the data rows of `csv_lines` with core fields (null if empty or missing), `n_fields` and `ragged`."""
    core_cols = {
        name: null_if_empty(get("fields", position))
        for position, name in enumerate(CORE_FIELDS)
    }
    shape_cols = {
        "n_fields": size("fields"),
        "ragged": size("fields") != size("header"),
    }
    return (
        csv_lines(files)
        .filter(col("record_no") > 0)
        .withColumns({**core_cols, **shape_cols})
    )


def incomplete_reason() -> Column:
    """Return the rejection reason for a `csv_records` row that is truncated or has no ID, and null otherwise."""
    return when(col("n_fields") < len(CORE_FIELDS), "cut_off").when(
        col("id").isNull(), "no_id"
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each column of each file."""
    value = col("value")
    is_header = col("record_no") == 0
    exploded_fields = posexplode(F.slice("fields", 1, size("header"))).alias(
        "column_pos", "value"
    )
    cells = (
        csv_lines(files)
        .select(*RECORD_KEY, exploded_fields)
        .filter(is_header | (value != ""))
    )
    return cells.groupBy("file_path", "column_pos").agg(
        collect_list(when(is_header, value))[0].alias("column_name"),
        count_if(~is_header).alias("n_values"),
        inferred_type(when(~is_header, value)).alias("inferred_type"),
    )


def union_category_files(files: DataFrame) -> DataFrame:
    """Combine all records into one DataFrame, with non-empty `details` as a map keyed by header name.

    The remaining non-empty detail values go to `unnamed_details`: all those of a ragged record, since the header
    does not apply to it, and those whose column name appears again later in the header.
    """
    details_start = len(CORE_FIELDS) + 1
    n_named = when(col("ragged"), 0).otherwise(col("n_fields"))
    named_details = zip_with(
        F.slice("header", details_start, n_named),
        F.slice("fields", details_start, n_named),
        make_detail,
    )
    non_empty_details = F.filter(
        deduplicate_by_key(col("named")), lambda entry: entry["attr_value"] != ""
    )

    def is_unnamed(value: Column, position: Column) -> Column:
        is_duplicate_name = array_contains(
            F.slice("header", position + 2, size("header")), get("header", position)
        )
        return (
            (position >= len(CORE_FIELDS))
            & (value != "")
            & (col("ragged") | is_duplicate_name)
        )

    detail_cols = [
        map_from_entries(non_empty_details).alias("details"),
        F.filter("fields", is_unnamed).alias("unnamed_details"),
    ]
    return (
        csv_records(files)
        .withColumn("named", named_details)
        .select(*RECORD_KEY, "category", *CORE_FIELDS, "ragged", *detail_cols)
    )


def slice_detail_fields(column: str) -> Column:
    """Return the elements after the core fields in a record's `fields` or `header` array."""
    return F.slice(column, len(CORE_FIELDS) + 1, size(column))


def build_detail_columns(records: DataFrame, names: Sequence[str]) -> list[Column]:
    """Build one column per requested detail name from the output of `union_category_files`."""
    return [
        try_element_at("details", lit(name)).alias(column_name(name, records.columns))
        for name in names
    ]


def with_inferred_columns(records: DataFrame) -> DataFrame:
    """Flatten `union_category_files` output to one column per core field and detail, cast to its inferred type."""
    cells = records.select(explode("details").alias("name", "value"))
    types_by_name = cells.groupBy("name").agg(inferred_type(col("value")))
    detail_types = dict(sorted(types_by_name.collect()))
    core_types = records.agg(
        *[inferred_type(col(name)) for name in CORE_FIELDS]
    ).first()
    detail_cols = [try_element_at("details", lit(name)) for name in detail_types]
    cols_with_types = zip(
        [*map(col, CORE_FIELDS), *detail_cols], [*core_types, *detail_types.values()]
    )
    typed_cols = [column.cast(data_type) for column, data_type in cols_with_types]
    detail_names = [column_name(name, records.columns) for name in detail_types]
    passthrough_cols = ["ragged", "unnamed_details"]
    return records.select(*typed_cols, *passthrough_cols).toDF(
        *CORE_FIELDS,
        *resolve_name_collisions(detail_names, [*CORE_FIELDS, *passthrough_cols]),
        *passthrough_cols,
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each file's ragged record counts and how common its header is within its category."""
    field_count_diff = size("fields") - size("header")
    file_stats = checkpoint(
        csv_lines(files)
        .groupBy("file_path", "category", "header")
        .agg(
            size("header").alias("n_columns"),
            count_if(col("record_no") > 0).alias("n_records"),
            count_if(field_count_diff < 0).alias("n_short"),
            count_if(field_count_diff > 0).alias("n_long"),
        )
    )
    header_counts = count_by_key(file_stats, ["category", "header"], "n_same_header")
    max_header_counts = header_counts.groupBy("category").agg(
        F.max("n_same_header").alias("n_commonest")
    )
    enriched_stats = join_lookup(
        file_stats,
        join_lookup(header_counts, max_header_counts, ["category"]),
        ["category", "header"],
    )
    report = files.select("file_path").join(enriched_stats, "file_path", "left")
    return report.select(
        "file_path",
        col("category").isNotNull().alias("accepted"),
        *file_stats.drop("file_path", "header").columns,
        "n_same_header",
        (col("n_same_header") == col("n_commonest")).alias("usual_header"),
    )


def get_seen_ids(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return each (category, id) in the existing table or the CSV records, with an `in_table` flag and file count."""
    file_keys = (
        records.filter(col("id").isNotNull())
        .select(*PRODUCT_KEY, "file_path")
        .distinct()
    )
    all_keys = existing.select(*PRODUCT_KEY).unionByName(
        file_keys, allowMissingColumns=True
    )
    return all_keys.groupBy(*PRODUCT_KEY).agg(
        bool_or(col("file_path").isNull()).alias("in_table"),
        count("file_path").alias("n_files"),
    )


def classify_import_records(
    records: DataFrame, existing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Label each CSV record with its import `outcome`: rejected (with a `reason`), known, duplicate or inserted."""
    reason = (
        incomplete_reason()
        .when(col("url").isNull(), "no_url")
        .when(~id_matches_url(), "bad_id")
    )
    validated = checkpoint(
        records.select(
            *WRITE_ORDER_COLUMNS,
            "category",
            *CORE_FIELDS,
            *extra_cols,
            reason.alias("reason"),
        )
    )
    write_order = struct(*WRITE_ORDER_COLUMNS)
    valid_records = validated.filter(col("reason").isNull())
    first_writes = valid_records.groupBy(*PRODUCT_KEY).agg(
        F.min(write_order).alias("first_write")
    )
    new_products = first_writes.join(
        existing.select(*PRODUCT_KEY).distinct(), list(PRODUCT_KEY), "left_anti"
    )
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("first_write").isNull(), "known")
        .when(write_order > col("first_write"), "duplicate")
        .otherwise("inserted")
    )
    return join_lookup(validated, new_products, PRODUCT_KEY, "left").select(
        *validated.columns, outcome.alias("outcome")
    )
