"""Export bronze as CSV with aligned columns. Each category has its own header, but all share one query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    lit,
    map_from_entries,
    nullif,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from shelfwright.functions import csv_text
from shelfwright.functions.details import (
    key_to_column_name,
    make_detail,
    detail_keys,
    column_name_to_key,
    deduplicate_by_key,
)
from shelfwright.operators import bronze_csv
from shelfwright.operators.bronze import LEADING_COLUMNS, distinct_records
from shelfwright.operators.grouping import broadcast_if_small, join_lookup, anti_join
from shelfwright.sources.schemas import CORE_FIELDS, FILE_SUFFIX, PRODUCT_KEY
from shelfwright.workspace import checkpoint

# Hadoop paths cannot contain a colon, and Spark skips files whose names start with a dot or an underscore.
_VALID_FILE_NAME_PATTERN = r"\A(?![._])[^/:\x00-\x1f]++\z"
_MAX_NAME_BYTES = 255


def render_csv(bronze: DataFrame, records_per_file: int = 50_000) -> DataFrame:
    """Render the export as (category, part, record_id, line) rows. Header rows have a null `record_id`.

    Each category is hash-partitioned into parts based on its record count and `records_per_file`.
    """
    records = checkpoint(distinct_records(bronze, "details"))
    layouts = broadcast_if_small(_get_category_layouts(records))
    n_parts = ceil(col("n_records") / records_per_file)
    headers = layouts.select(
        "category", explode(sequence(lit(0), n_parts - 1)).alias("part"), _header_line()
    )
    part = pmod(xxhash64("record_id"), n_parts).alias("part")
    lines = _with_csv_lines(records, layouts).select(
        "category", part, "record_id", "line"
    )
    return lines.unionByName(headers, allowMissingColumns=True)


def get_records_to_append(
    files: DataFrame, bronze: DataFrame, captured_products: DataFrame
) -> DataFrame:
    """Return the records missing from the category files, with their sort key in `turn`.

    A category without a file is backfilled from bronze first. Captured products follow in run order.
    """
    valid_files = bronze_csv.inspect_files(files).filter("reason is null")
    backfill_records = anti_join(
        distinct_records(bronze, "saved_at", "details"), valid_files, ["category"]
    )
    new_records = anti_join(
        captured_products, bronze_csv.csv_records(files), PRODUCT_KEY
    )
    return _with_sort_key(
        backfill_records, 1, unix_micros("saved_at"), "record_id"
    ).union(_with_sort_key(new_records, 2, "run_id", "page_no", "link_pos"))


def validate_appends(new_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each category in `new_records` with a rejection `reason`, which is null if the append is valid."""
    invalid_files = bronze_csv.inspect_files(files).filter(
        "reason in ('unreadable', 'wrong_header')"
    )
    # Rewriting a ragged record under a new header would assign its values to the wrong columns.
    ragged_records = (
        bronze_csv.csv_records(files)
        .filter("ragged")
        .withColumn("reason", lit("ragged_file"))
    )
    errors = (
        invalid_files.select("category", "reason")
        .union(ragged_records.select("category", "reason"))
        .distinct()
    )
    is_valid_name = col("category").rlike(_VALID_FILE_NAME_PATTERN) & (
        octet_length("category") + len(FILE_SUFFIX) <= _MAX_NAME_BYTES
    )
    validated = (
        new_records.select("category").distinct().join(errors, "category", "left")
    )
    return validated.withColumn(
        "reason", when(is_valid_name, col("reason")).otherwise("no_file_name")
    )


def render_appended_files(
    files: DataFrame, new_records: DataFrame, categories: DataFrame
) -> DataFrame:
    """Render the header, existing records and new records of the given categories as (category, turn, line)."""
    names, values = map(bronze_csv.slice_detail_fields, ("header", "fields"))
    details = zip_with(
        names, values, lambda name, value: make_detail(column_name_to_key(name), value)
    )
    existing_records = _with_sort_key(
        bronze_csv.csv_records(files).withColumn("details", details), 0, "record_no"
    )
    records = checkpoint(
        existing_records.union(new_records).join(
            broadcast_if_small(categories), "category", "left_semi"
        )
    )
    layouts = broadcast_if_small(_get_category_layouts(records))
    lines = _with_csv_lines(records, layouts).select("category", "turn", "line")
    return lines.unionByName(
        layouts.select("category", _header_line()), allowMissingColumns=True
    )


def explode_csv_cells(files: DataFrame) -> DataFrame:
    """Explode exported (category, content) files into one row per non-empty cell, with its column name."""
    with_header = files.withColumn(
        "header", csv_text.split_fields(csv_text.first_record("content"))
    )
    lines = with_header.select(
        "category",
        "header",
        posexplode(csv_text.split_records("content")).alias("line_no", "line"),
    )
    records = lines.filter(col("line_no") > 0).withColumn(
        "fields", csv_text.split_fields("line")
    )
    cells = records.withColumn("id", nullif(get("fields", 0), lit(""))).select(
        "category", "id", "header", posexplode("fields").alias("column_pos", "cell")
    )
    column_name = get("header", "column_pos").alias("column_name")
    return cells.filter(col("cell") != "").select(
        "category", "id", "column_pos", column_name, "cell"
    )


def _with_sort_key(
    records: DataFrame, source_rank: int, *order_by: Column | str
) -> DataFrame:
    return records.select(
        "category",
        *CORE_FIELDS,
        "details",
        array(lit(source_rank), *order_by).cast("array<bigint>").alias("turn"),
    )


def _header_line() -> Column:
    return csv_text.join_fields(concat(lit(list(CORE_FIELDS)), "columns.name")).alias(
        "line"
    )


def _with_csv_lines(records: DataFrame, layouts: DataFrame) -> DataFrame:
    with_detail_map = records.withColumn(
        "details", map_from_entries(deduplicate_by_key(col("details")))
    )
    cells = concat(
        array(*CORE_FIELDS),
        transform("columns", lambda column: try_element_at("details", column["key"])),
    )
    return join_lookup(with_detail_map, layouts, ["category"]).withColumn(
        "line", csv_text.join_fields(cells)
    )


def _get_category_layouts(records: DataFrame) -> DataFrame:
    key = col("key")
    keys = records.select(
        "category",
        posexplode_outer(detail_keys(col("details"))).alias("position", "key"),
    )
    keys_by_category = keys.groupBy("category").agg(
        collect_set(key).alias("keys"),
        count_if(coalesce("position", lit(0)) == 0).alias("n_records"),
    )
    columns = transform(
        "keys",
        lambda key: struct(
            key_to_column_name(key, LEADING_COLUMNS).alias("name"), key.alias("key")
        ),
    )
    return keys_by_category.select(
        "category", sort_array(columns).alias("columns"), "n_records"
    )
